import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revloom.llm.automaton import SuffixAutomaton
from revloom.llm.batches import select_texts_with_id
from revloom.llm.stretches import find_candidate_passages
from revloom.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words


def windows(tokens: list, size: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def covered(tokens: list, counts: Counter, size: int) -> set[int]:
    starts = (
        start
        for start, window in enumerate(windows(tokens, size))
        if counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(size)}


word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


@settings(max_examples=400)
@given(
    st.lists(st.tuples(word_lists, st.sampled_from([1, 1, 1, 2])), max_size=4),
    word_lists,
    st.integers(1, 5),
)
def test_suffix_automaton_finds_repeated_spans(passages, tokens, size):
    counts = Counter(
        window
        for passage, occurrences in passages
        for window in windows(passage, size) * occurrences
    )
    spans = SuffixAutomaton(passages).repeated_spans(tokens, size)
    assert [
        position for start, end in spans for position in range(start, end)
    ] == sorted(covered(tokens, counts, size))


def corpus_with_duplicates(size: int) -> list[tuple]:
    """Build rows with exact and near duplicates, boilerplate, repeated words, threshold-length repeats and edge cases."""
    rng = random.Random(size)
    base_words = words(300, 1)
    long_doc_words = words(9_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        "\n".join(long_doc_words[1_000:6_000]),
        "echo " * 5_000,
        "tick tock " * size,
    ]
    texts += [
        prose(size, 3),
        f"a {prose(size, 3)} b",
        prose(size - 1, 4),
        prose(size - 1, 4),
        "solo " * size,
    ]
    texts += [f"{prose(size, 5)} between {prose(size, 5)}", prose(size, 5).upper()]
    for i in range(100):
        edited_words = [
            word if rng.random() > 0.01 else f"edit{i}" for word in base_words
        ]
        texts += [
            " ".join(edited_words),
            f"{prose(50, 100 + i)} {prose(size - 2, 6)} {prose(50, 300 + i, 3)}",
        ]
    return [*enumerate(texts), (900, prose(80, 7)), (900, prose(80, 7))]


@pytest.mark.parametrize(
    ("size", "broadcast_bytes"), [(35, 0), (35, 1 << 21), (35, 20_000), (4, 5_000)]
)
def test_substring_removal_matches_brute_force(spark, size, broadcast_bytes):
    rows = corpus_with_duplicates(size)
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(
        window for _, tokens in tokenized_rows for window in windows(tokens, size)
    )
    expected = []
    for doc_id, tokens in tokenized_rows:
        removed_positions = covered(tokens, counts, size)
        kept_text = b" ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                sorted(removed_positions),
                kept_text.decode(),
            )
        )

    actual = remove_duplicate_substrings(
        documents(spark, [*rows, (None, "solo " * size)]), size, broadcast_bytes
    ).collect()
    assert sorted(
        (
            *row[:3],
            [position for start, end in row.spans for position in range(start, end)],
            row.kept_text,
        )
        for row in actual
    ) == sorted(expected)


def test_common_phrase_does_not_cause_shard_skew(spark):
    texts = [
        f"{prose(40, seed)} {prose(20, -1)} {prose(40, 10_000 + seed)}"
        for seed in range(2, 2_002)
    ]
    passages_df = find_candidate_passages(
        select_texts_with_id(documents(spark, enumerate(texts))), 35
    )
    (max_shard_size,) = passages_df.groupBy("home").count().agg(F.max("count")).first()
    assert (max_shard_size or 0) < len(texts) / 10
