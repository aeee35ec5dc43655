"""Find candidate duplicate passages in a corpus, bucketed so that identical windows are co-located.

A window is a fixed number of consecutive words, and its seed is its minimizer: the minimum hash of its
short word n-grams. Identical windows have the same seed, so a window whose seed occurs once is unique.
Adjacent windows usually share a seed, which makes this filter much smaller than a list of all windows.

Each repeated seed is assigned a bucket (``home``): one of the text blocks in which it occurs. Adjacent
windows in the same bucket form a passage. A common phrase would cause skew by sending all its contexts
to one bucket, so windows with a hot seed use the hash of the whole window as their seed instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.arrays import (
    isin_sorted,
    ngram_hashes,
    concat_ranges,
    run_offsets,
    sliding_min,
)
from revloom.llm.batches import Columns, map_texts
from revloom.llm.words import ASCII_WHITESPACE, WordCharacters, split_words
from revloom.operators.joins import salted_join
from revloom.sources.scratch import materialize, materialize_with_count

SEED_WORDS = 8
BLOCK_WORDS = 2_048
HOT_SEED_THRESHOLD = 64
MAX_HOT_SEEDS = 2_000_000

_SEED_COLUMNS = "seed long, doc_id long, first int, last int, block int"


def find_candidate_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``home`` and ``passage`` (the space-joined words beginning at ``start``).

    Each occurrence of a repeated window falls in exactly one passage, and all those passages share a
    bucket. Hashes are only used for bucketing, so collisions add false positives but no false negatives.
    """
    hot_seeds = texts.sparkSession.sparkContext.broadcast(
        _find_hot_seeds(texts, window_words)
    )
    extracted_seeds = map_texts(
        texts,
        lambda chunk: _extract_seeds(chunk, window_words, hot_seeds.value),
        _SEED_COLUMNS,
    )
    seeds, seed_count = materialize_with_count(extracted_seeds, "seeds")

    seed_stats = seeds.groupBy("seed").agg(
        F.count("*").alias("places"), F.min(F.xxhash64("doc_id", "block")).alias("home")
    )
    seed_buckets = materialize(
        seed_stats.filter(F.col("places") > 1).drop("places"), "homes"
    )
    window_ranges = salted_join(
        seeds.drop("block"), seed_buckets, ["seed"], row_count=seed_count
    )
    ranges_by_doc = window_ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first", "last", "home"))).alias("routes")
    )
    texts_with_ranges = texts.join(materialize(ranges_by_doc, "routes"), "doc_id")
    return map_texts(
        texts_with_ranges,
        partial(_extract_passages, window_words),
        "doc_id long, start int, home long, passage binary",
    )


def _find_hot_seeds(texts: DataFrame, window_words: int) -> np.ndarray:
    """Return the most frequent seeds, sorted by value.

    The limit caps the broadcast size. Any seed it excludes accounts for less than one in ``MAX_HOT_SEEDS``
    occurrences, and its windows are still matched exactly within a single bucket.
    """
    no_hot_seeds = np.zeros(0, np.int64)
    seeds = map_texts(
        texts,
        lambda chunk: _extract_seeds(chunk, window_words, no_hot_seeds)[:1],
        "seed long",
    )
    hot_seeds = (
        seeds.groupBy("seed").count().filter(F.col("count") > HOT_SEED_THRESHOLD)
    )
    top_seeds = (
        hot_seeds.orderBy(F.desc("count"), "seed").limit(MAX_HOT_SEEDS).select("seed")
    )
    return np.sort(top_seeds.toArrow()["seed"].to_numpy())


def _extract_seeds(
    chunk: pa.RecordBatch, window_words: int, hot_seeds: np.ndarray
) -> Columns:
    """Return one row per seed occurrence, with the ``first`` and ``last`` window it covers."""
    words = split_words(chunk["text"], ASCII_WHITESPACE)
    word_hashes = WordCharacters(words.vocabulary).hashes()[words.codes]
    seed_words = min(SEED_WORDS, window_words)
    ngrams = ngram_hashes(word_hashes, seed_words)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
    )

    # Pack the position into the low 32 bits so a window's minimum key identifies its leftmost minimizer.
    keys = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    minimizer_positions = (
        sliding_min(keys, window_words - seed_words + 1)[window_starts] & 0xFFFFFFFF
    ).view(np.int64)
    runs = run_offsets(minimizer_positions)
    is_hot_run = isin_sorted(
        ngrams[minimizer_positions[runs[:-1]]].view(np.int64), hot_seeds
    )
    is_hot = np.repeat(is_hot_run, np.diff(runs))

    runs = run_offsets(minimizer_positions, np.where(is_hot, window_starts, -1))
    first = window_starts[runs[:-1]]
    last = window_starts[runs[1:] - 1]
    seed_positions = minimizer_positions[runs[:-1]]
    is_hot = is_hot[runs[:-1]]
    seeds = ngrams[seed_positions]
    if is_hot.any():
        seeds[is_hot] = ngram_hashes(ngrams, window_words - seed_words + 1)[
            first[is_hot]
        ]
    doc_indices = np.searchsorted(words.bounds, first, "right") - 1
    doc_starts = words.bounds[doc_indices]
    blocks = np.where(
        is_hot, doc_starts - seed_positions - 1, (first - doc_starts) // BLOCK_WORDS
    )
    return (
        seeds.view(np.int64),
        chunk["doc_id"].take(doc_indices),
        first - doc_starts,
        last - doc_starts,
        blocks,
    )


def _extract_passages(window_words: int, chunk: pa.RecordBatch) -> Columns:
    """Merge each document's adjacent window ranges that share a bucket and block, and extract their words."""
    doc_indices = chunk["routes"].value_parent_indices().to_numpy()
    first, last, buckets = (
        column.to_numpy() for column in chunk["routes"].flatten().flatten()
    )
    gaps_before = np.cumsum(first != np.roll(last, 1) + 1)
    runs = run_offsets(doc_indices, buckets, gaps_before, first // BLOCK_WORDS)
    doc_indices = doc_indices[runs[:-1]]
    buckets = buckets[runs[:-1]]
    starts = first[runs[:-1]]
    ends = last[runs[1:] - 1] + window_words

    passages, current_doc_index, words = [], None, []
    for doc_index, start, end in zip(
        doc_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        if doc_index != current_doc_index:
            current_doc_index = doc_index
            words = chunk["text"][doc_index].as_py().split()
        passages.append(b" ".join(words[start:end]))
    return chunk["doc_id"].take(doc_indices), starts, buckets, passages
