"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[str | Column]


def sort_key_fields(order: Order) -> list[Column]:
    """Build the struct fields of a sort key for ``order``.

    Column names sort ascending with nulls last, comparing strings by code point. Expressions sort
    by value, so negate one for descending order.
    """
    fields = []
    for position, term in enumerate(order):
        if isinstance(term, str):
            fields += [F.col(term).isNull().alias(f"_no_{term}"), F.col(term)]
        else:
            fields.append(term.alias(f"_rank_{position}"))
    return fields


def latest_first(timestamp_col: str) -> Column:
    """Return a sort expression that puts the latest timestamp first."""
    return -F.unix_micros(timestamp_col)


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``. Null keys are grouped like any other value.

    The remaining columns break ties, so the result never depends on input order. This uses an
    aggregate instead of a window: each task deduplicates map-side before the shuffle, and Spark
    optimizes the step away in queries that only need distinct key values.
    """
    key_and_order_cols = {*key, *(term for term in order if isinstance(term, str))}
    remaining_cols = [name for name in df.columns if name not in key_and_order_cols]
    deduplicated = df.groupBy(*key).agg(
        F.min(F.struct(*sort_key_fields(order), *remaining_cols)).alias("_least")
    )
    return deduplicated.select(
        *(name if name in key else f"_least.{name}" for name in df.columns)
    )
