"""Readers that load raw text files into the schemas the record parsers expect."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_name() -> Column:
    """Return the decoded input file name. Spark reports it URI-encoded, where ``+`` is a literal plus sign."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(file_name, raw_line)`` row per line. Large files are split across tasks."""
    return spark.read.text(path, lineSep="\n").select(
        _file_name(), F.col("value").alias("raw_line")
    )


def read_lines_after_header(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but skip each file's header and blank lines.

    Only the CSV reader knows which task holds a file's first split, so it is used with a delimiter that never occurs.
    """
    csv_options = {"sep": f"\x1f{secrets.token_hex(8)}", "quote": "", "header": True}
    return spark.read.csv(path, "raw_line string", **csv_options).select(
        _file_name(), "raw_line"
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(file_name, file_text)`` row per file, for non-splittable formats."""
    return spark.read.text(path, wholetext=True).select(
        _file_name(), F.col("value").alias("file_text")
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but stream files as they arrive."""
    return spark.readStream.text(path, lineSep="\n").select(
        _file_name(), F.col("value").alias("raw_line")
    )
