"""Weekly retention of signup cohorts."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.models.users import is_signup
from revloom.period import RETENTION_WEEKS, DateWindow

RETENTION_RATE_TYPE = "decimal(10,2)"

# A bitmap block covers as many whole weeks as fit in a long, at one bit per day.
_BLOCK_DAYS = 63
_EPOCH = date(1970, 1, 1)


def _cohort_horizon_days(weeks: int) -> int:
    """Return how many days after its Monday events can affect a cohort, allowing for signups through Sunday."""
    return 6 + 7 * weeks


def affected_cohort_window(
    window: DateWindow, weeks: int = RETENTION_WEEKS
) -> DateWindow:
    """Return the date range containing the Monday of every cohort that the window's events can affect."""
    earliest = window.first - timedelta(_cohort_horizon_days(weeks))
    return DateWindow(earliest + timedelta(-earliest.weekday() % 7), window.last)


def cohort_event_window(
    cohort_window: DateWindow, weeks: int = RETENTION_WEEKS
) -> DateWindow:
    """Return the event date range needed to compute the cohorts in ``cohort_window``."""
    return cohort_window.widened(after=_cohort_horizon_days(weeks))


def compute_cohort_retention(
    events: DataFrame, cohort_window: DateWindow, weeks: int = RETENTION_WEEKS
) -> DataFrame:
    """Compute retention for whole cohorts, so a mid-week window boundary never yields a partial cohort."""
    cohort_events = events.filter(
        cohort_event_window(cohort_window, weeks).covers("event_date")
    )
    return weekly_cohort_retention(cohort_events, weeks, cohort_window.first).filter(
        cohort_window.covers("cohort_week")
    )


def weekly_cohort_retention(
    events: DataFrame, weeks: int = RETENTION_WEEKS, start_date: date = date.min
) -> DataFrame:
    """Compute each cohort's retention rate for weeks 0 through ``weeks``, null where no user is active.

    Every signup from the week of ``start_date`` onward adds its user to that week's cohort. Retention is
    measured from each signup date through day ``7 * weeks``, so the final week is a single day. All
    signups in a block are checked at once against the user's activity bitmaps, so events are shuffled
    once and never joined to signups.
    """
    first_monday = (start_date - _EPOCH).days - start_date.weekday()
    offsets_by_week = {
        f"week_{week}": range(7 * week, min(7 * week + 6, 7 * weeks) + 1)
        for week in range(weeks + 1)
    }
    retention_bitmaps = _activity_bitmaps(events, first_monday, 7 * weeks).withColumns(
        {
            name: _signups_active_after(day_offsets)
            for name, day_offsets in offsets_by_week.items()
        }
    )
    week_mask = F.call_function(
        "shiftleft", F.lit(0b1111111).cast("long"), F.col("offset")
    )
    cohort_week = F.date_from_unix_date(
        first_monday + F.col("block") * _BLOCK_DAYS + F.col("offset")
    )
    cohort_flags = retention_bitmaps.withColumn(
        "offset", F.explode(F.lit(list(range(0, _BLOCK_DAYS, 7))))
    ).select(
        cohort_week.alias("cohort_week"),
        *(
            (F.col(name).bitwiseAND(week_mask) != 0).alias(name)
            for name in ("signups", *offsets_by_week)
        ),
    )
    return (
        cohort_flags.filter("signups")
        .groupBy("cohort_week")
        .agg(*(_retention_rate(name) for name in offsets_by_week))
    )


def _activity_bitmaps(
    events: DataFrame, first_day: int, horizon_days: int
) -> DataFrame:
    """Build signup and activity bitmaps, one bit per day, for each user and ``block`` with a signup.

    Blocks are numbered from the Unix day ``first_day``. ``active_0`` covers the block itself, and
    ``active_1`` onward cover the following blocks, up to ``horizon_days`` past its end.
    """
    day_index = F.unix_date("event_date") - first_day
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), day_index % _BLOCK_DAYS
    )
    block_offsets = list(range(horizon_days // _BLOCK_DAYS + 2))
    block_offset = F.col("ahead")
    return (
        events.withColumn("ahead", F.explode(F.lit(block_offsets)))
        .withColumn(
            "block", F.floor(day_index / _BLOCK_DAYS).cast("int") - block_offset
        )
        .filter(
            (F.col("block") >= 0)
            & (day_index < (F.col("block") + 1) * _BLOCK_DAYS + horizon_days)
        )
        .groupBy("user_id", "block")
        .agg(
            F.bit_or(F.when(is_signup() & (block_offset == 0), day_bit)).alias(
                "signups"
            ),
            *(
                F.bit_or(F.when(block_offset == offset, day_bit)).alias(
                    f"active_{offset}"
                )
                for offset in block_offsets
            ),
        )
        .filter(F.col("signups").isNotNull())
        .fillna(0, [f"active_{offset}" for offset in block_offsets])
    )


def _signups_active_after(day_offsets: range) -> Column:
    """Return a bitmap of the signup days followed by activity at any of the given day offsets."""
    shifted_bitmaps = []
    for block_offset, shift in (
        divmod(day_offset, _BLOCK_DAYS) for day_offset in day_offsets
    ):
        shifted_bitmaps += [
            F.shiftright(f"active_{block_offset}", shift),
            F.shiftleft(f"active_{block_offset + 1}", _BLOCK_DAYS - shift),
        ]
    return F.col("signups").bitwiseAND(
        reduce(lambda left, right: left.bitwiseOR(right), shifted_bitmaps)
    )


def _retention_rate(flag_col: str) -> Column:
    retained_count = F.nullif(F.count_if(flag_col), F.lit(0))
    return (
        (retained_count.cast("decimal(20,0)") / F.count("*"))
        .cast(RETENTION_RATE_TYPE)
        .alias(flag_col)
    )
