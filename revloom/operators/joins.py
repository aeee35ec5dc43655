"""Equi-join helpers that salt hot keys or prefilter the large side by the small side's keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.sources.scratch import materialize_with_count

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000
MAX_NARROWING_KEYS = 2_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
    condition: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join with an optional extra ``condition``, salting the hot keys of ``df``.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated by the
    same key, which is the usual case here. Instead, hot keys are counted, their rows are salted by
    hash, and only their ``lookup`` rows are replicated per salt. Identical rows get the same salt, so
    collapse exact duplicates first. Passing a known ``row_count`` skips hot key detection when the
    input is too small to need salting.
    """
    if row_count is not None and row_count <= rows_per_salt:
        return _join(df, lookup, on, how, condition)

    hot_keys = F.broadcast(_hot_keys(df, on, rows_per_salt))
    salt_count = F.coalesce("_salts", F.lit(1))
    has_null_key = reduce(or_, (F.col(name).isNull() for name in on))
    salt = F.pmod(
        F.xxhash64(*df.columns), F.when(has_null_key, MAX_SALTS).otherwise(salt_count)
    )
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))

    salted = df.join(hot_keys, list(on), "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, list(on), "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return _join(salted, replicated_lookup, [*on, "_salt"], how, condition).drop(
        "_salt"
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> DataFrame:
    """Filter ``df`` to a superset of the rows matching ``keys`` to reduce the shuffle in a later join.

    Key hashes are broadcast, at eight bytes each. If there are too many keys, ``df`` is returned unfiltered.
    """
    if key_count > MAX_NARROWING_KEYS:
        return df
    key_hashes = F.broadcast(keys.select(F.xxhash64(*on).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(*on) == F.col("_wanted"), "left_semi")


def split_hot_keys(
    df: DataFrame, on: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular-key rows and hot-key rows (over ``max_rows`` per key) for separate processing.

    Null is treated like any other key. If there are no hot keys, Spark optimizes away all operations
    on the second DataFrame.
    """
    hot_keys, hot_key_count = materialize_with_count(
        _hot_keys(df, on, max_rows).select(F.struct(*on).alias("_hot")), "keys"
    )
    if not hot_key_count:
        return df, df.limit(0)
    is_hot = F.struct(*on) == F.col("_hot")
    return df.join(F.broadcast(hot_keys), is_hot, "anti"), df.join(
        F.broadcast(hot_keys), is_hot, "semi"
    )


def _hot_keys(df: DataFrame, on: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Return the hot keys with the number of ``_salts`` each needs.

    The limit bounds the broadcast size. Any key beyond it holds at most ``1 / MAX_HOT_KEYS`` of the
    rows and still joins correctly without salting.
    """
    counts = df.groupBy(*on).agg(F.count("*").alias("_rows"))
    hot_keys = (
        counts.filter(F.col("_rows") > rows_per_salt)
        .orderBy(F.desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(
        *on,
        F.least(F.ceil(F.col("_rows") / rows_per_salt), F.lit(MAX_SALTS)).alias(
            "_salts"
        ),
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {name: f"_their_{name}" for name in on}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    join_condition = reduce(
        and_, key_conditions if condition is None else [*key_conditions, condition]
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
