"""Helpers for building test rows and collecting results as plain Python values."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from revloom.models import currency, staging
from revloom.period import DateWindow
from revloom.sources.bronze import EVENT_FIELDS, SCHEMAS, SUBSCRIPTION_FIELDS
from revloom.sources.literals import create_local_df

PERIOD = DateWindow.of("2026-01-01", 40)

_id_counter = count()


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01. Days past 31 roll over into February."""
    return date(2026, 1, 1) + timedelta(day_number - 1)


def at(day_number: int, hours: float = 0) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(day_number - 1, hours=hours)


def event(
    user: str | None, kind: str | None, day_or_timestamp: int | datetime, **overrides
) -> tuple:
    """Build a raw event row. Defaults to EUR, a unique ID and a load time one hour after the event."""
    event_time = (
        at(day_or_timestamp, 12)
        if isinstance(day_or_timestamp, int)
        else day_or_timestamp
    )
    defaults = {
        "event_id": f"e{next(_id_counter):06d}",
        "user_id": user,
        "event_type": kind,
        "currency": "EUR",
        "event_time": event_time.isoformat(),
        "loaded_at": event_time + timedelta(hours=1),
    }
    return tuple(map((defaults | overrides).get, (*EVENT_FIELDS, "loaded_at")))


def record(
    subscription: str, user: str, day_or_timestamp: int | datetime, **overrides
) -> tuple:
    """Build a raw subscription row. Defaults to an active, open-ended 10 EUR subscription starting on 2026-01-01."""
    defaults = {
        "subscription_id": subscription,
        "user_id": user,
        "plan_id": "basic",
        "price": "10",
        "status": "active",
        "currency": "EUR",
        "start_date": "2026-01-01",
        "created_at": (
            at(day_or_timestamp, 12)
            if isinstance(day_or_timestamp, int)
            else day_or_timestamp
        ).isoformat(),
    }
    return tuple(map((defaults | overrides).get, SUBSCRIPTION_FIELDS))


def source(spark: SparkSession, name: str, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def staged_events(spark: SparkSession, *events: tuple) -> DataFrame:
    return staging.stage_events(source(spark, "raw_events", *events), PERIOD)


def staged_subscriptions(spark: SparkSession, *records: tuple) -> DataFrame:
    return staging.stage_subscriptions(
        source(spark, "raw_subscriptions", *records), PERIOD
    )


def staged_rates(spark: SparkSession, *rates: tuple) -> DataFrame:
    return staging.stage_currency_rates(source(spark, "currency_rates", *rates))


def staged_spend(spark: SparkSession, *spend_rows: tuple) -> DataFrame:
    return staging.stage_marketing_spend(
        source(spark, "marketing_spend", *spend_rows), PERIOD, day(42)
    )


def euro_amounts(events_df: DataFrame, *rates: tuple) -> DataFrame:
    return currency.amounts_to_euros(
        events_df, staged_rates(events_df.sparkSession, *rates), PERIOD
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last and decimals converted to floats."""
    records = df.select(*columns or df.columns).toArrow().to_pylist()
    rows = (
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in records
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
