from itertools import combinations

import pytest

from revloom.llm import phrase_index
from revloom.llm.decontamination import drop_contaminated, find_contamination
from revloom.llm.phrase_index import build_index, search
from revloom.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def ngrams(tokens: list[str], size: int) -> set[tuple]:
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    return [words(i % 23, i, vocabulary=5) for i in range(120)]


@pytest.fixture(scope="module")
def index(spark, texts):
    return build_index(documents(spark, enumerate(map(" ".join, texts))))


def test_multi_block_phrase_search_matches_full_scan(spark, texts, index, monkeypatch):
    monkeypatch.setattr(phrase_index, "QUERY_BLOCK_BYTES", 100)
    items = [words(i % 9, 500 + i, vocabulary=6) for i in range(20)]
    expected = [
        (str(item_id), doc_id, start, start + len(phrase))
        for item_id, item in enumerate(items)
        for phrase in ngrams(item, 4)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if tuple(text[start : start + len(phrase)]) == phrase
    ]
    matches_df = search(
        index, benchmark(spark, list(enumerate(map(" ".join, items)))), window_words=4
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_proximity_search_matches_brute_force(spark, texts, index):
    items = [tuple(words(4, 700 + i, vocabulary=5)) for i in range(12)]
    matches = search(
        index,
        benchmark(spark, list(enumerate(map(" ".join, items)))),
        window_words=4,
        slop=2,
    ).collect()
    for match in matches:
        assert match.end - match.start <= 6
        assert items[int(match.item_id)] in combinations(
            texts[match.doc_id][match.start : match.end], 4
        )
    assert {(int(match.item_id), match.doc_id) for match in matches} == {
        (item_id, doc_id)
        for item_id, item in enumerate(items)
        for doc_id, text in enumerate(texts)
        if any(
            item in combinations(text[start : start + 6], 4)
            for start in range(len(text))
        )
    }


def test_handles_edge_case_rows(spark):
    passage = prose(14, 1)
    leaked = f"{prose(80_000, 2)} {passage.upper().replace(' ', ', ')}"
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, passage),
            (20, leaked),
            (4, "Two Words"),
            (21, prose(9, 1)),
        ],
    )
    items = benchmark(
        spark,
        [
            (10, passage),
            (10, passage),
            (9, prose(11, 1)),
            (None, "two-words"),
            (1, None),
            (2, "?!"),
        ],
    )

    results = find_contamination(docs, items).collect()
    assert len(results) == len(EDGE_CASE_TEXTS) + 3
    assert sorted(row[:4] for row in results if row.n_hit) == [
        (4, 2, 2, []),
        (4, 2, 2, []),
        (20, 80_014, 14, ["10", "9"]),
    ]

    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        row.doc_id for row in results if not row.n_hit
    )


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "some words")]])
def test_null_text_has_no_contamination(spark, items):
    result_df = find_contamination(
        documents(spark, [(1, None)]), benchmark(spark, items)
    )
    assert result_df.collect() == [(1, 0, 0, [], [])]
