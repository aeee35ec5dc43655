import random

import pytest

from revloom.llm import queries
from revloom.llm.licenses import ROWS_PER_BAND, plan_scales, scan_licenses
from revloom.llm.notices import NOTICES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    prose,
    read_rows,
    words,
)


def test_each_notice_matches_only_its_own_license(spark):
    rows = [
        (i, f"{prose(i, 1)}\n{text.upper()} {prose(9, 2)}")
        for i, (_, text) in enumerate(NOTICES)
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert "Python" not in executed_plan(matches_df) and "Arrow" not in executed_plan(
        matches_df
    )
    assert sorted(
        (row.doc_id, row.license, row.containment, row.start)
        for row in matches_df.collect()
    ) == [(i, name, 1.0, i) for i, (name, _) in enumerate(NOTICES)]


def test_license_scan_matches_brute_force(spark):
    rng = random.Random(3)
    templates = {
        f"terms-{size}": words(size, seed=size) for size in (3, 5, 12, 17, 30, 70)
    }
    texts = []
    for i in range(150):
        passage = list(rng.choice(list(templates.values())))
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = "changed"
        texts.append(
            words(rng.randrange(90), 1_000 + i)
            + passage
            + words(rng.randrange(9), 2_000 + i)
        )

    def shingles(text: list[str]) -> set:
        return set(zip(text, text[1:], text[2:]))

    containment = {
        (doc_id, name): len(shingles(text) & shingles(template))
        / len(shingles(template))
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    matches = scan_licenses(
        docs, [(name, " ".join(text)) for name, text in templates.items()]
    ).collect()
    expected = {key: score for key, score in containment.items() if score >= 0.8}
    assert {(row.doc_id, row.license): row.containment for row in matches} == expected
    assert any(score < 1 for score in expected.values()) and any(
        0.6 < score < 0.8 for score in containment.values()
    )


def test_band_count_bounds_miss_probability_at_min_similarity():
    (scale,) = plan_scales([10], min_containment=0.8, miss_probability=1e-6)
    similarity = 8 / (2 * scale.stride + 2)
    assert (scale.stride, scale.fewest_shared) == (16, 8)
    assert (1 - similarity**ROWS_PER_BAND) ** scale.bands <= 1e-6


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (50, notice),
        (50, notice),
        (51, f"{prose(60_000, 1)} {notice}"),
    ]
    matches_df = scan_licenses(documents(spark, rows)).select("doc_id", "start", "end")
    assert sorted(matches_df.collect()) == [(50, 0, 3), (51, 60_000, 60_003)]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("short", "MIT License")])


def test_detects_licenses_in_sample_documents(spark, samples):
    phrases = {
        "MIT": "the mit license",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license, version 3",
    }
    rows = read_rows(samples["sf0.01"], "documents")
    expected = {
        (row["doc_id"], name)
        for row in rows
        for name, phrase in phrases.items()
        if phrase in row["text"].lower()
    }
    matches = queries.license_notices(spark, samples["sf0.01"]).collect()
    assert (
        expected
        and {(row.doc_id, row.license) for row in matches if row.license in phrases}
        == expected
    )
