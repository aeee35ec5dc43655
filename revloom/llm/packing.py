"""Bin packing of documents into training sequences, splitting only those that exceed the sequence length.

Planning runs on the driver and needs only the histogram of piece lengths. The plan lists the slots
available for each length. Each piece is then ranked within its length and joined to its slot.
"""

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.llm.configurations import Configuration, plan_sequences
from revloom.llm.tokens import ID_BYTES, token_ids
from revloom.session import shuffle_partitions
from revloom.sources.literals import create_local_df
from revloom.sources.scratch import materialize

SALTS_PER_PARTITION = 8


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Split documents with ``split_into_pieces``, then add ``sequence_id`` and ``offset`` with ``pack_pieces``."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per ``doc_id`` and ``piece``, with its ``start`` in the document, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields one token.
    Documents longer than ``capacity`` are split into full-size pieces, with any remainder in the first.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows and rows with a null id are kept.
    Other columns are ignored, regardless of their names. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    end_token = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    encoded = docs.select(
        "doc_id",
        F.concat(token_ids(docs.sparkSession, tokenizer_path), end_token).alias("ids"),
    )
    token_count = (F.length("ids") / ID_BYTES).cast("long")
    last_index = F.floor((token_count - 1) / capacity).cast("int")

    def build_piece(index: Column) -> Column:
        end = token_count - (last_index - index) * capacity
        start = F.greatest(end - capacity, F.lit(0))
        ids = F.substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((end - start) * ID_BYTES).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    return encoded.select(
        "doc_id", F.inline(F.transform(F.sequence(F.lit(0), last_index), build_piece))
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences, adding a zero-based ``sequence_id`` and ``offset`` with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Pieces of equal length are
    assigned in an order determined by their ids, so task retries are deterministic. Each row gets a unique
    slot. Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    counts = _piece_length_histogram(materialized, capacity)
    rank_ranges = create_local_df(
        pieces.sparkSession,
        _plan_rank_ranges(plan_sequences(counts)),
        "length long, first_rank long, end_rank long, first_sequence long, first_offset long, side_by_side long",
    )
    assigned = (
        _rank_within_length(materialized, counts)
        .join(F.broadcast(rank_ranges), "length")
        .filter(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div side_by_side as sequence_id",
        "first_offset + (rank - first_rank) % side_by_side * length as offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _piece_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    return counts


def _plan_rank_ranges(plan: Counter[Configuration]) -> list[tuple[int, ...]]:
    """Return the rank range, first sequence, first offset and pieces per sequence for each configuration and length."""
    rank_ranges = []
    next_rank = Counter()
    sequence_id = 0
    for configuration, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n in Counter(configuration).items():
            rank_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n * repeats,
                    sequence_id,
                    offset,
                    n,
                )
            )
            next_rank[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    return rank_ranges


def _rank_within_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return each ``row`` with its ``length`` and a consecutive zero-based ``rank`` within that length.

    To avoid skew, each length is salted in proportion to its piece count, and each salt bucket is ranked
    independently. The salt table has at most one row per length plus a few per shuffle partition.
    """
    spark = pieces.sparkSession
    rows_per_salt = max(
        1, counts.sum() / (SALTS_PER_PARTITION * shuffle_partitions(spark))
    )
    salt_counts = create_local_df(
        spark,
        list(enumerate(np.ceil(counts / rows_per_salt).astype(int).tolist())),
        "length long, shares long",
    )
    salted = (
        pieces.select("length", F.struct("*").alias("row"))
        .join(F.broadcast(salt_counts), "length")
        .select(
            "length",
            "row",
            F.pmod(F.xxhash64("row.doc_id", "row.piece"), "shares").alias("share"),
        )
    )
    offset_rows, running_totals = [], Counter()
    for length, salt, size in sorted(
        salted.groupBy("length", "share").count().collect()
    ):
        offset_rows.append((length, salt, running_totals[length]))
        running_totals[length] += size
    offsets = F.broadcast(
        create_local_df(spark, offset_rows, "length long, share long, before long")
    )
    rn = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(offsets, ["length", "share"]).select(
        "length", "row", (F.col("before") + rn - 1).alias("rank")
    )
