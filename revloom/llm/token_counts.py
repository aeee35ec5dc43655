"""Exact token statistics from a histogram of document lengths in tokens.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums then give
totals, quantiles and the tokens retained under any context limit without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.tokens import token_count
from revloom.operators.ordered import (
    next_non_null,
    key_total,
    running_sum,
    with_window_measures,
)

LENGTHS_PER_SLICE = 4_096


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the ``documents`` of each ``length`` in tokens.

    Every row is counted, including duplicates and rows with a null id. Texts are never truncated, and
    null or empty texts have length 0. Other columns are ignored regardless of name. Empty input
    returns no rows, both here and in everything derived from the histogram.
    """
    lengths = docs.select(
        token_count(docs.sparkSession, tokenizer_path).alias("length")
    )
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums and derived statistics for each ``length`` in the histogram.

    ``documents_at_least`` and ``tokens_at_least`` cover documents of at least this length.
    ``quantile`` is the fraction of documents of at most this length. ``truncated_tokens`` is what remains
    of ``total_tokens`` after truncating to this length. ``shorter_length`` is the next smaller length.
    """
    length = F.col("length")
    documents = F.col("documents")
    cumulative = with_window_measures(
        histogram.withColumn("longest_first", -length),
        key=[],
        order=["longest_first"],
        slice_by=F.floor(-length / LENGTHS_PER_SLICE),
        documents_at_least=running_sum(documents),
        tokens_at_least=running_sum(length * documents),
        total_documents=key_total(documents),
        total_tokens=key_total(length * documents),
        shorter_length=next_non_null(length),
    )
    documents_at_most = (
        F.col("total_documents") - F.col("documents_at_least") + documents
    )
    truncated_tokens = (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + length * F.col("documents_at_least")
    )
    return cumulative.drop("longest_first").withColumns(
        {
            "quantile": documents_at_most / F.col("total_documents"),
            "truncated_tokens": truncated_tokens,
        }
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of ``length`` for each probability (``share``) between 0 and 1."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    shorter_count = F.col("total_documents") - F.col("documents_at_least")
    decimal_probabilities = F.lit(
        [Decimal(str(probability)) for probability in probabilities]
    ).cast("array<decimal(13,12)>")
    matching_probabilities = F.filter(
        decimal_probabilities,
        lambda probability: F.greatest(
            F.ceil(probability * F.col("total_documents")), F.lit(1)
        ).between(shorter_count + 1, shorter_count + F.col("documents")),
    )
    return profile.select(
        F.explode(matching_probabilities.cast("array<double>")).alias("share"), "length"
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    Each limit uses the profile row with the next greater length, or the maximum length if there is none.
    """
    if any(limit < 0 for limit in limits):
        raise ValueError("context limits cannot be negative")
    length = F.col("length")
    limit = F.col("context_limit")
    is_longest = F.col("documents_at_least") == F.col("documents")
    matching_limits = F.filter(
        F.lit(list(limits)).cast("array<long>"),
        lambda context_limit: (context_limit >= F.coalesce("shorter_length", F.lit(0)))
        & ((context_limit < length) | is_longest),
    )
    documents_cut = F.when(limit < length, F.col("documents_at_least")).otherwise(0)
    tokens_lost = F.when(
        limit < length, F.col("tokens_at_least") - limit * documents_cut
    ).otherwise(0)
    return profile.withColumn("context_limit", F.explode(matching_limits)).select(
        limit,
        documents_cut.alias("documents_cut"),
        (F.col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
