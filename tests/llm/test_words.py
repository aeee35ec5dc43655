import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from revloom.llm.arrays import bounded_slices, ngram_hashes, sliding_min
from revloom.llm.words import ASCII_WHITESPACE, NON_ALPHANUMERICS, split_words
from tests.llm.corpus import as_bytes


def to_word_lists(words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@settings(max_examples=200)
@given(st.lists(st.text("aB1 \n,é漢\x00", max_size=12), max_size=6))
def test_batch_split_matches_per_text_split(texts):
    batch = as_bytes(["left out", *texts])[1:]
    assert to_word_lists(split_words(batch, ASCII_WHITESPACE)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    expected_terms = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("B", "b"))
        for text in texts
    ]
    assert (
        to_word_lists(split_words(batch, NON_ALPHANUMERICS, lower=True))
        == expected_terms
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 12))
def test_sliding_min_and_ngram_hashes_match_explicit_windows(values, size):
    windows = [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]
    array = np.array(values, np.uint64)
    assert sliding_min(array, size).tolist() == [min(window) for window in windows]
    hashes = ngram_hashes(array, size).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_bounded_slices_split_at_size_limit_and_cover_all_items():
    assert list(bounded_slices(np.array([2, 3, 9, 0, 1, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
