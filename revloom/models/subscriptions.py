"""The recurring revenue ledger and subscription state history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import OPEN_END, explode_date_range
from revloom.models.staging import SUBSCRIPTION_TIEBREAKERS
from revloom.operators.dedupe import Order, keep_first_per_key, latest_first
from revloom.period import DateWindow

# A shared plan has one subscription for each of its users.
SUBSCRIPTION_KEY = ("subscription_id", "user_id")


def latest_record_order() -> Order:
    """Return the sort order for selecting the current record: latest first, then tiebreakers ascending."""
    return [latest_first("created_at"), "status", *SUBSCRIPTION_TIEBREAKERS]


def mrr_daily(subscriptions: DataFrame, window: DateWindow) -> DataFrame:
    """Expand each subscription record to one row per ``date_day`` from start through end, clipped to the window.

    Exploding each record's own date range keeps the cost proportional to the output and avoids a
    range join against a calendar table.
    """
    overlapping = subscriptions.filter(
        (F.col("start_date") <= window.last) & (F.col("end_date") >= window.first)
    )
    dates = explode_date_range(
        F.greatest("start_date", F.lit(window.first)),
        F.least("end_date", F.lit(window.last)),
    )
    return overlapping.select(
        dates.alias("date_day"),
        "subscription_id",
        "user_id",
        F.col("price").alias("mrr_value"),
        "status",
        "event_date",
    )


def current_records(subscriptions: DataFrame) -> DataFrame:
    """Return the latest record for each subscription."""
    return keep_first_per_key(subscriptions, SUBSCRIPTION_KEY, latest_record_order())


def active_intervals(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    """Return each subscription's point-in-time active intervals through ``as_of_date``.

    The latest record of a day is valid until the next day with a record. ``runs_from`` and ``runs_to``
    are the inclusive bounds of the part of that period in which it is active, has started and has not ended.
    """
    daily_records = keep_first_per_key(
        subscriptions, (*SUBSCRIPTION_KEY, "event_date"), latest_record_order()
    )
    next_record_date = F.lead("event_date").over(
        Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("event_date")
    )
    valid_to = F.coalesce(F.date_sub(next_record_date, 1), F.lit(OPEN_END))
    intervals = daily_records.withColumns(
        {
            "runs_from": F.greatest("event_date", "start_date"),
            "runs_to": F.least(valid_to, "end_date", F.lit(as_of_date)),
        }
    )
    return intervals.filter(
        (F.col("status") == "active")
        & F.col("start_date").isNotNull()
        & (F.col("runs_from") <= F.col("runs_to"))
    )
