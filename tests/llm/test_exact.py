from collections import Counter, defaultdict

import pytest

from revloom.llm import exact
from revloom.llm.exact import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_blanks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, executed_plan, prose


def skewed_rows() -> list[tuple]:
    """Return rows where half have identical text and the rest have that text as a prefix."""
    prefix = prose(30, 1)
    return [(i, prefix if i % 2 else f"{prefix} {i // 6}") for i in range(100, 2_100)]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_group_by_text(spark, keep, best):
    long_text = prose(100_000, 2)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text, f"{long_text} "]),
        *skewed_rows(),
        (None, "x"),
        (None, "no id"),
        (3, "x"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        keep_id = best((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        )
    docs = documents(spark, rows)
    assert (
        Counter(map(tuple, find_exact_duplicates(docs, keep=keep).collect()))
        == expected
    )

    deduped = drop_exact_duplicates(docs, keep=keep).select("doc_id", "text").collect()
    assert sorted(text or "" for _, text in deduped) == sorted(groups)
    assert Counter(doc_id for doc_id, _ in deduped) == Counter(
        doc_id for doc_id, *_, is_kept in expected.elements() if is_kept
    )


def test_skewed_group_is_split_across_ranges_without_python_udfs(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        exact, "materialize", lambda df, label: materialized.append(df) or df
    )
    find_exact_duplicates(documents(spark, skewed_rows()))
    (runs,) = materialized
    assert (
        max(count for _, count in runs.groupBy("range").count().collect())
        < len(skewed_rows()) / 4
    )
    assert "Python" not in executed_plan(runs) and "Arrow" not in executed_plan(runs)


def test_deduplication_preserves_retained_rows(spark):
    docs = documents(
        spark,
        [
            (1, " One  TEXT\n"),
            (2, "one text"),
            (3, None),
            (4, ""),
            (5, "other"),
            (5, "other"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs, fold_case_and_blanks)
    assert deduped_df.dtypes == docs.dtypes
    assert "Python" not in executed_plan(deduped_df) and "Arrow" not in executed_plan(
        deduped_df
    )
    assert sorted((row.doc_id, row.text, row.kept) for row in deduped_df.collect()) == [
        (1, " One  TEXT\n", "kept"),
        (3, None, "kept"),
        (5, "other", "kept"),
    ]
