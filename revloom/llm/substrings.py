"""Remove long duplicate substrings by matching text against suffix automata built from reference shards.

The corpus is matched against itself. Its distinct candidate passages are partitioned into shards, and a
suffix automaton is built for each shard. Each passage is streamed through its own shard's automaton, and
the matching statistics give the maximal spans to remove.

Automata for the most duplicated text are broadcast, up to a size limit, so boilerplate and large groups
of duplicates are matched without a shuffle. The rest of the reference grows with the corpus, so that
text is shuffled to its shard instead. Both strategies give the same result.
"""

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.llm.automaton import SuffixAutomaton
from revloom.llm.batches import Columns, select_texts_with_id, map_batches, map_texts
from revloom.llm.stretches import find_candidate_passages
from revloom.operators.joins import salted_join
from revloom.sources.literals import create_local_df
from revloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_measuring,
    releasing_shuffles,
)

SHARD_BYTES = 1 << 17
BROADCAST_BYTES = 1 << 21

_MAX_BROADCAST_BUCKETS = 20_000
_SPANS = "spans array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, removed word ``spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is
    part of a sequence of ``min_words`` words that also occurs at another position in the input, even in
    the same text, so every occurrence is removed. The remaining words are joined by single spaces.

    Texts are never truncated, and a null text has no words. Duplicate rows count as duplicate text,
    and rows with a null id are dropped. Other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    with releasing_shuffles(docs.sparkSession):
        spans = materialize(
            find_duplicate_substrings(docs, min_words, broadcast_bytes)
            .groupBy("doc_id")
            .agg(sorted_spans),
            "spans",
        )
    texts_with_spans = select_texts_with_id(docs).join(spans, "doc_id", "left")
    deduplicated = map_texts(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, {_SPANS}, kept_text binary",
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def find_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the word spans (``start`` to ``end``) to remove from each ``doc_id``. Spans may overlap.

    Automata are broadcast for at most ``broadcast_bytes`` of reference text and are about 50 times that size.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    candidates, candidate_count = materialize_with_count(
        find_candidate_passages(select_texts_with_id(docs), min_words), "stretches"
    )
    reference, metrics = materialize_measuring(
        candidates.groupBy("home", "passage").agg(F.count("*").alias("copies")),
        "reference",
        size=F.sum(F.length("passage")),
    )
    hot_buckets = F.broadcast(_assign_broadcast_shards(reference, broadcast_bytes))
    broadcast_matches = _match_by_broadcast(
        candidates.join(hot_buckets, "home"),
        reference.join(hot_buckets, "home"),
        min_words,
    )

    shard_count = (metrics["size"] or 0) // SHARD_BYTES + 1
    shards = reference.join(hot_buckets, "home", "anti").withColumn(
        "shard", F.pmod("home", F.lit(shard_count))
    )
    shuffle_matches = _match_by_shuffle(
        candidates.join(hot_buckets, "home", "anti"), candidate_count, shards, min_words
    )

    matches = broadcast_matches.unionByName(shuffle_matches).select(
        "doc_id", "start", F.explode("spans").alias("span")
    )
    return matches.selectExpr(
        "doc_id", "start + span.start as start", "start + span.end as end"
    )


def _assign_broadcast_shards(reference: DataFrame, max_bytes: int) -> DataFrame:
    """Assign a ``shard`` to the buckets (``home``) with the highest duplication ratio, up to ``max_bytes`` in total."""
    size = F.length("passage")
    bucket_stats = reference.groupBy("home").agg(
        F.sum(size).alias("size"), F.sum(size * F.col("copies")).alias("traffic")
    )
    ranked = bucket_stats.orderBy(
        F.desc(F.col("traffic") / F.col("size")), "home"
    ).limit(_MAX_BROADCAST_BUCKETS)
    assignments, assigned_bytes = [], 0
    for bucket in ranked.collect():
        if assigned_bytes + bucket.size <= max_bytes:
            assignments.append((bucket.home, assigned_bytes // SHARD_BYTES))
            assigned_bytes += bucket.size
    return create_local_df(reference.sparkSession, assignments, "home long, shard long")


def _build_automata(
    rows: Iterator[tuple[int, bytes, int]],
) -> Iterator[tuple[int, list[bytes], SuffixAutomaton]]:
    """Yield ``(shard, passages, automaton)`` from ``(shard, passage, copies)`` rows, which must be sorted by shard."""
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        _, passages, counts = zip(*shard_rows)
        yield shard, list(passages), SuffixAutomaton(
            zip(map(bytes.split, passages), counts)
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _match_by_broadcast(
    candidates: DataFrame, shards: DataFrame, min_words: int
) -> DataFrame:
    shard_table = shards.select("shard", "passage", "copies").toArrow().sort_by("shard")
    automata = candidates.sparkSession.sparkContext.broadcast(
        {
            shard: automaton
            for shard, _, automaton in _build_automata(_rows(shard_table.to_batches()))
        }
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        find_spans = cache(
            lambda shard, passage: automata.value[shard].repeated_spans(
                passage.split(), min_words
            )
        )
        for batch in batches:
            spans = list(
                map(
                    find_spans, batch["shard"].to_pylist(), batch["passage"].to_pylist()
                )
            )
            yield batch["doc_id"], batch["start"], spans

    return map_batches(candidates, match_partition, f"doc_id long, start int, {_SPANS}")


def _match_by_shuffle(
    candidates: DataFrame, candidate_count: int, shards: DataFrame, min_words: int
) -> DataFrame:
    """Match each distinct passage once, in the task that builds its shard, then join the spans to every occurrence."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, passages, automaton in _build_automata(_rows(batches)):
            yield passages, [
                automaton.repeated_spans(passage.split(), min_words)
                for passage in passages
            ]

    by_shard = (
        shards.select("shard", "passage", "copies")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    matched = map_batches(
        by_shard, match_partition, f"passage binary, {_SPANS}"
    ).filter(F.size("spans") > 0)
    occurrences = candidates.select("doc_id", "start", _passage_digest())
    return salted_join(
        occurrences,
        matched.select(_passage_digest(), "spans"),
        ["digest"],
        row_count=candidate_count,
    ).drop("digest")


def _passage_digest() -> Column:
    return F.unhex(F.sha2("passage", 256)).alias("digest")


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    results = []
    for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist()):
        words = text.split()
        kept_words = []
        merged_spans = []
        cursor = 0
        for span in spans or []:
            start = span["start"]
            if merged_spans and start <= cursor:
                start = merged_spans.pop()[0]
            else:
                kept_words += words[cursor:start]
            cursor = max(cursor, span["end"])
            merged_spans.append((start, cursor))
        kept_words += words[cursor:]
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                merged_spans,
                b" ".join(kept_words),
            )
        )
    return chunk["doc_id"], *map(list, zip(*results))
