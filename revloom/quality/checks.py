"""Generic data quality checks. Each returns the failing rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``n_records``, treating nulls as equal."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return the rows where ``rule`` is false. Rows where it evaluates to null pass."""
    return df.filter(~rule)


def count_differences(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return rows whose occurrence counts differ between two DataFrames, with both counts. Nulls compare as equal."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    counts = combined.groupBy(*left.columns).agg(
        F.count_if("_left").alias(left_count_col),
        F.count_if(~F.col("_left")).alias(right_count_col),
    )
    return counts.filter(F.col(left_count_col) != F.col(right_count_col))


def unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, preserving duplicates."""
    return left.exceptAll(right).union(right.exceptAll(left))


def save_violations(violations: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each check's failing rows to a new subdirectory named after the check, for later inspection."""
    for name, df in violations.items():
        df.write.parquet(f"{output_dir}/{name}")
