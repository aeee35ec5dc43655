"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each row is a segment that covers a few megabytes of documents
and stores the sorted positions of every term. As a result, indexing needs no shuffle, posting lists do
not grow with the corpus, and segments are searched in parallel.

Terms are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from revloom.llm.batches import (
    Columns,
    select_texts_with_id,
    map_batches,
    map_texts,
    text_bytes,
)
from revloom.llm.words import NON_ALPHANUMERICS, Words, split_words
from revloom.sources.literals import create_local_df
from revloom.sources.scratch import materialize, new_folder

QUERY_BLOCK_BYTES = 2 << 20

_SEGMENT_COLUMNS = "doc_ids array<long>, n_words array<long>, terms array<string>, postings array<array<int>>"
_MATCH_COLUMNS = "item_id string, doc_id long, start long, end long"
_CANDIDATE_BATCH_SIZE = 1 << 20

# Each segment is one large row, so flush row groups after a few rows. Sorted positions suit delta encoding.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.writer.version": "v2",
}


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store the index as Parquet in a new folder, by default below ``spark.checkpoint.dir``, and open it.

    Every word of every row with an id is indexed. A stored index can be searched for any later benchmark.
    """
    path = path or new_folder(docs.sparkSession, "index")
    segments = map_texts(
        select_texts_with_id(docs), _build_index_segment, _SEGMENT_COLUMNS
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(segments.schema).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of each indexed row."""
    return index.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
        "doc_id", "n_words"
    )


def search(
    index: DataFrame, items: DataFrame, window_words: int, slop: int = 0
) -> DataFrame:
    """Return phrase matches as ``item_id`` (a string), ``doc_id`` and word offsets ``start`` and ``end``.

    An item's phrases are the n-grams of ``window_words`` words in its ``text``, or the whole text if it
    is shorter. A match contains the phrase's words in order, with at most ``slop`` intervening words in
    total. The shortest match is returned for each occurrence of the phrase's rarest word.
    Items are broadcast in size-limited blocks, with one index scan per block. Matches are
    materialized, so using the result does not rescan the index.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be at least 1 and slop at least 0")
    rows = items.select(F.col("item_id").cast("string"), text_bytes()).toLocalIterator()
    block_matches = (
        _search_block(index, _Phrases.of(block, window_words), slop)
        for block in _iter_blocks(rows)
    )
    return reduce(
        DataFrame.union,
        block_matches,
        create_local_df(index.sparkSession, [], _MATCH_COLUMNS),
    )


def _terms(texts: pa.Array) -> Words:
    return split_words(texts, NON_ALPHANUMERICS, lower=True)


def _build_index_segment(chunk: pa.RecordBatch) -> Columns:
    words = _terms(chunk["text"])
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    postings = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(words.codes)), sorted_keys.astype(np.int32)
    )
    columns = chunk["doc_id"], pa.array(words.counts), words.vocabulary, postings
    return [pa.ListArray.from_arrays([0, len(values)], values) for values in columns]


def _iter_blocks(items: Iterable) -> Iterator[list]:
    block, size = [], 0
    for item in items:
        if block and size + len(item.text) > QUERY_BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    if block:
        yield block


@dataclass(frozen=True)
class _Phrases:
    """The distinct phrases of each item. Each row of ``terms`` holds indices into ``vocabulary``, padded with -1."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray

    @classmethod
    def of(cls, items: list, window_words: int) -> "_Phrases":
        words = _terms(pa.array([bytes(item.text) for item in items], pa.binary()))
        widths = np.minimum(words.counts, window_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item = parent_indices(counts)
        offsets = np.arange(max(1, widths.max()))
        idx = np.where(
            offsets < widths[item, None],
            concat_ranges(words.bounds[:-1], counts)[:, None] + offsets,
            -1,
        )
        distinct = np.unique(
            np.column_stack([item, np.append(words.codes, -1)[idx]]).astype(np.int32),
            axis=0,
        )
        item_ids = pa.array([item.item_id for item in items], pa.string())
        return cls(item_ids.take(distinct[:, 0]), words.vocabulary, distinct[:, 1:])


def _search_block(index: DataFrame, phrases: _Phrases, slop: int) -> DataFrame:
    phrases_bc = index.sparkSession.sparkContext.broadcast(phrases)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _Segment(
                    *(column[row].values for column in batch.columns)
                ).search(phrases_bc.value, slop)

    segments = index.select("doc_ids", "n_words", "terms", "postings")
    matches = materialize(
        map_batches(segments, search_segments, _MATCH_COLUMNS), "matches"
    )
    phrases_bc.unpersist()
    return matches


class _Segment:
    """One index row. Keys are packed as ``term_id << 32 | position``, so one sorted array holds all posting lists."""

    def __init__(
        self,
        doc_ids: pa.Array,
        n_words: pa.Array,
        terms: pa.Array,
        postings: pa.ListArray,
    ):
        self._doc_ids = doc_ids
        self._doc_bounds = sizes_to_offsets(n_words.to_numpy())
        self._terms = terms
        self._frequencies = postings.value_lengths().to_numpy()
        self._list_starts = sizes_to_offsets(self._frequencies)
        self._positions = postings.flatten().to_numpy().astype(np.int64)
        keys = parent_indices(self._frequencies) << 32 | self._positions
        self._keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])

    def search(self, phrases: _Phrases, slop: int) -> Iterator[Columns]:
        local_ids = (
            pc.index_in(phrases.vocabulary, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        padding = np.iinfo(np.int64).max
        frequencies = np.append(np.append(self._frequencies, 0)[local_ids], padding)[
            phrases.terms
        ]
        candidates = np.flatnonzero(frequencies.min(axis=1) > 0)
        frequencies = frequencies[candidates]
        terms = np.append(local_ids, -1)[phrases.terms[candidates]]
        rarest_first = np.argsort(frequencies, axis=1, kind="stable")

        for batch in bounded_slices(frequencies.min(axis=1), _CANDIDATE_BATCH_SIZE):
            phrase, position = self._intersect(terms[batch], rarest_first[batch], slop)
            pivot = rarest_first[batch][phrase, 0]
            widths = (terms[batch] >= 0).sum(axis=1)[phrase]
            start, end = self._tightest(terms[batch], phrase, pivot, position)
            doc = np.searchsorted(self._doc_bounds, position, "right") - 1
            doc_start = self._doc_bounds[doc]
            valid = (
                (end - start <= widths + slop)
                & (start >= doc_start)
                & (end <= self._doc_bounds[doc + 1])
            )
            item_ids = phrases.item_ids.take(candidates[batch][phrase[valid]])
            yield item_ids, self._doc_ids.take(doc[valid]), (start - doc_start)[
                valid
            ], (end - doc_start)[valid]

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return postings of each phrase's rarest term where all other terms are within ``slop`` of their offsets."""
        rarest = terms[np.arange(len(terms)), rarest_first[:, 0]]
        phrase = parent_indices(self._frequencies[rarest])
        position = self._positions[
            concat_ranges(self._list_starts[rarest], self._frequencies[rarest])
        ]
        for rank in range(1, terms.shape[1]):
            offset = rarest_first[phrase, rank]
            term = terms[phrase, offset]
            expected = position + offset - rarest_first[phrase, 0]
            mask = (term < 0) | (self._next(term, expected - slop) <= expected + slop)
            phrase, position = phrase[mask], position[mask]
        return phrase, position

    def _tightest(
        self,
        terms: np.ndarray,
        phrase: np.ndarray,
        pivot: np.ndarray,
        position: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span containing a phrase's terms in order, with the ``pivot`` term at ``position``."""
        first, last = position.copy(), position.copy()
        for offset in range(terms.shape[1]):
            after_pivot = (offset > pivot) & (terms[phrase, offset] >= 0)
            last[after_pivot] = self._next(
                terms[phrase[after_pivot], offset], last[after_pivot] + 1
            )
        for offset in reversed(range(terms.shape[1])):
            before_pivot = offset < pivot
            first[before_pivot] = self._previous(
                terms[phrase[before_pivot], offset], first[before_pivot] - 1
            )
        return first, last + 1

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after ``position``, or a value far past the segment if none."""
        return self._keys[np.searchsorted(self._keys[:-1], (term << 32) + position)] - (
            term << 32
        )

    def _previous(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's last posting at or before ``position``, or a large negative value if none."""
        return self._keys[
            np.searchsorted(self._keys[1:], (term << 32) + position, "right")
        ] - (term << 32)
