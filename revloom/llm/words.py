"""Split batches of UTF-8 texts into words and hash them without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revloom.llm.arrays import (
    sizes_to_offsets,
    ngram_hashes,
    parent_indices,
    concat_ranges,
    mix64,
)

# Sets of separator bytes. All are ASCII, so multi-byte characters are never split.
ASCII_WHITESPACE = b" \t\n\v\f\r"
NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by ``vocabulary_mask``."""
        word_mask = vocabulary_mask[self.codes]
        return Words(
            self.vocabulary,
            self.codes[word_mask],
            sizes_to_offsets(word_mask)[self.bounds],
        )


def raw_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def dictionary_encode_slices(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split UTF-8 ``data`` at ``offsets`` and return the distinct slices and each slice's dictionary code."""
    slices = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
    encoded = slices.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
    """Split texts into non-empty words on ``separators``, optionally lowercasing A-Z."""
    data, text_offsets = raw_bytes(texts)
    if lower:
        data = data.lower()
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    vocabulary, codes = dictionary_encode_slices(
        data.translate(None, separators), sizes_to_offsets(ends - starts)
    )
    return Words(vocabulary, codes, np.searchsorted(starts, text_offsets))


class WordCharacters:
    """The code points of non-empty words, used to hash whole words, character n-grams and affixes."""

    def __init__(self, words: pa.StringArray):
        data, _ = raw_bytes(words)
        self._characters = np.frombuffer(
            data.decode().encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        self._lengths = pc.utf8_length(words).to_numpy()
        self._bounds = sizes_to_offsets(self._lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        positions = concat_ranges(1, self._lengths).astype(np.uint64)
        return np.add.reduceat(
            mix64(self._characters | positions << 32), self._bounds[:-1]
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every character n-gram of length ``size``."""
        counts = np.maximum(self._lengths - size + 1, 0)
        return (
            parent_indices(counts),
            ngram_hashes(self._characters, size)[
                concat_ranges(self._bounds[:-1], counts)
            ],
        )

    def affixes(self, size: int, is_suffix: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each prefix or suffix of length ``size``, hashed differently from ``grams``."""
        word_indices = np.flatnonzero(self._lengths >= size)
        starts = (
            self._bounds[word_indices + 1] - size
            if is_suffix
            else self._bounds[word_indices]
        )
        hashes = np.full(len(word_indices), (1 + is_suffix) << 32, np.uint64)
        for offset in range(size):
            hashes = mix64(hashes + self._characters[starts + offset])
        return word_indices, hashes
