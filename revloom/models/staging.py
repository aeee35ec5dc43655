"""Clean, cast and deduplicate the four raw sources."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import OPEN_END, utc_date
from revloom.functions.parsing import (
    evaluate_once,
    parse_date,
    parse_instant,
    parse_number,
)
from revloom.operators.dedupe import keep_first_per_key
from revloom.period import DateWindow
from revloom.sources.bronze import BRONZE_DAY

# Defaults for events with a missing channel or currency.
UNKNOWN_CHANNEL = "unknown"
DEFAULT_CURRENCY = "USD"

# Deduplication keys and their tiebreaker columns, in priority order. The timestamp comes first in
# the event key because events arrive roughly in timestamp order, which makes sorting them cheap.
EVENT_KEY = ("o_ts", "event_id", "user_id", "event_type")
EVENT_TIEBREAKERS = (
    "refers_to_event_id",
    "channel",
    "page",
    "schema_version",
    "amount",
    "currency",
    "tax",
)
SUBSCRIPTION_RECORD_KEY = ("subscription_id", "user_id", "status", "created_at")
SUBSCRIPTION_TIEBREAKERS = ("plan_id", "price", "currency", "start_date", "end_date")


def _filter_to_window(
    raw: DataFrame, input_col: str, output_col: str, window: DateWindow
) -> DataFrame:
    """Parse the ``input_col`` timestamp into ``output_col``, filter to the window and add ``event_date``.

    A UTC offset shifts a timestamp by less than a day, so a string comparison can discard most other
    dates before parsing and is pushed down to the Parquet scan. Bronze data that is partitioned by
    day also benefits from partition pruning.
    """
    if BRONZE_DAY in raw.columns:
        raw = raw.filter(window.covers(BRONZE_DAY))
    raw_timestamp = F.col(input_col)
    in_padded_window = (raw_timestamp >= str(window.first - timedelta(1))) & (
        raw_timestamp < str(window.last + timedelta(2))
    )
    return (
        raw.filter(in_padded_window | raw_timestamp.startswith(" "))
        .withColumn(output_col, evaluate_once(parse_instant(input_col)))
        .filter(window.covers_instant(output_col))
        .withColumn("event_date", utc_date(output_col))
    )


def clean_events(
    raw: DataFrame, window: DateWindow, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast the window's events that have both IDs, keeping duplicates and the ``carry`` columns."""
    valid_rows = raw.filter(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull()
    )
    currency = F.upper(F.trim("currency"))
    return _filter_to_window(valid_rows, "event_time", "o_ts", window).select(
        "event_id",
        "user_id",
        "refers_to_event_id",
        F.coalesce(F.trim("acquisition_channel"), F.lit(UNKNOWN_CHANNEL)).alias(
            "channel"
        ),
        "event_type",
        "page",
        "schema_version",
        parse_number("amount").alias("amount"),
        F.when(F.trim("currency") != "", currency)
        .otherwise(DEFAULT_CURRENCY)
        .alias("currency"),
        parse_number("tax").alias("tax"),
        "o_ts",
        "event_date",
        *carry,
    )


def stage_events(
    raw: DataFrame,
    window: DateWindow,
    last_tiebreaker: str = EVENT_TIEBREAKERS[-1],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean and deduplicate events by ID, user, type and timestamp. The ``carry`` columns break remaining ties.

    Tiebreakers after ``last_tiebreaker`` cannot affect the earlier ones. They are dropped so that jobs
    that do not need them avoid reading and shuffling them.
    """
    tiebreaker_count = EVENT_TIEBREAKERS.index(last_tiebreaker) + 1
    events = clean_events(raw, window, carry).drop(
        *EVENT_TIEBREAKERS[tiebreaker_count:]
    )
    return keep_first_per_key(
        events,
        (*EVENT_KEY, "event_date"),
        (*EVENT_TIEBREAKERS[:tiebreaker_count], *carry),
    )


def stage_signups_and_days(raw: DataFrame, window: DateWindow) -> DataFrame:
    """Stage signups with tiebreakers through ``channel``, and collapse other events to one row per user and day."""
    is_signup = F.col("event_type") == "signup"
    signup_cols = ("o_ts", "event_id", "event_type", "refers_to_event_id", "channel")
    events = clean_events(raw, window).select(
        "user_id",
        "event_date",
        *(F.when(is_signup, F.col(name)).alias(name) for name in signup_cols),
    )
    return keep_first_per_key(
        events.distinct(), (*EVENT_KEY, "event_date"), ["refers_to_event_id", "channel"]
    )


def clean_subscriptions(raw: DataFrame, window: DateWindow) -> DataFrame:
    """Clean and cast subscription records created in the window that have both IDs, keeping duplicates."""
    valid_rows = raw.filter(
        F.col("subscription_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return _filter_to_window(valid_rows, "created_at", "created_at", window).select(
        "subscription_id",
        "user_id",
        "plan_id",
        parse_number("price").alias("price"),
        "status",
        F.upper(F.trim("currency")).alias("currency"),
        parse_date("start_date").alias("start_date"),
        "created_at",
        "event_date",
        F.coalesce(parse_date("end_date"), F.lit(OPEN_END)).alias("end_date"),
    )


def stage_subscriptions(raw: DataFrame, window: DateWindow) -> DataFrame:
    """Clean and deduplicate by subscription, user, status and timestamp. Open-ended records end in year 9999."""
    key = (*SUBSCRIPTION_RECORD_KEY, "event_date")
    return keep_first_per_key(
        clean_subscriptions(raw, window), key, SUBSCRIPTION_TIEBREAKERS
    )


def stage_marketing_spend(
    raw: DataFrame, window: DateWindow, run_date: date, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum spend for each day, channel and ``per`` columns, since duplicates are restatements."""
    parsed = raw.select(
        parse_date("spend_date").alias("spend_date"),
        F.trim("channel").alias("channel"),
        parse_number("spend").alias("spend"),
        *per,
    )
    return (
        parsed.dropna()
        .filter(window.covers("spend_date"))
        .groupBy("spend_date", "channel", *per)
        .agg(F.max("spend").alias("spend"))
        .withColumn("event_date", F.lit(run_date))
    )


def stage_currency_rates(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each row's date and rate, passing through the ``carry`` columns. No rows are dropped."""
    return raw.select(
        parse_date("rate_date").alias("rate_date"),
        "from_currency",
        "to_currency",
        parse_number("rate").alias("rate"),
        *carry,
    )
