"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel end date for open-ended intervals.
OPEN_END = date(9999, 12, 31)


def time_bucket(timestamp: str | Column, width_micros: int) -> Column:
    """Return the index of the ``width_micros``-wide time bucket that contains the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(width_micros)), F.lit(width_micros)
    )


def utc_date(timestamp: str | Column) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` through ``end``, or no rows if the bounds are reversed or null."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
