"""Strict parsers for source values that arrive as strings.

Spark's casts are lenient: they accept ``NaN``, ``1d``, ``2026-1-5`` and tab-padded values. Each
parser here trims surrounding spaces, validates the format and returns null on a mismatch, so a
malformed value neither fails the job nor is treated as valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for numbers, dates and times of day.
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_number(column: str | Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    text = F.trim(column)
    value = text.try_cast("double")
    return F.when(
        _full_match(text, _NUMBER_PATTERN), F.when(F.abs(value) < float("inf"), value)
    )


def parse_date(column: str | Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    text = F.trim(column)
    return F.when(_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_instant(column: str | Column) -> Column:
    """Parse a date, or a date and time with an optional offset, as a timestamp.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    text = F.trim(column)
    text_with_zone = (
        F.when(
            F.octet_length(text) == len("YYYY-MM-DD"),
            F.concat(text, F.lit("T00:00:00Z")),
        )
        .when(
            text.endswith("Z") | F.substring(text, -len("+HH:MM"), 1).isin("+", "-"),
            text,
        )
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(
        _full_match(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"),
        text_with_zone.try_cast("timestamp"),
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, however many filters reference it.

    Predicate pushdown inlines a projected expression into every pushed filter, but Spark does not
    push down filters on a generator's output column.
    """
    return F.explode(F.array(expr))
