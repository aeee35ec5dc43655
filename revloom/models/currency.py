"""Convert purchases and refunds to euros.

Rates are deduplicated to one row per currency and day before being joined to events, so duplicate rates
never cause join fan-out. The joins have no hint: Spark broadcasts the rates when they are small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import REPORTING_CURRENCY, RATE, to_euros
from revloom.operators.calendar import forward_fill
from revloom.operators.dedupe import keep_first_per_key
from revloom.period import DateWindow


def is_purchase() -> Column:
    return F.col("event_type") == "purchase"


def is_refund() -> Column:
    return F.col("event_type") == "refund"


def is_purchase_or_refund() -> Column:
    return F.col("event_type").isin("purchase", "refund")


def is_euro_rate() -> Column:
    """Check that a staged rate row converts to euros and has a non-null rate and date."""
    return (
        (F.col("to_currency") == REPORTING_CURRENCY)
        & F.col("rate").isNotNull()
        & F.col("rate_date").isNotNull()
    )


def euro_rates(rates: DataFrame) -> DataFrame:
    """Return the ``rate`` to euros per ``currency`` and ``event_date``, taking the maximum if there are several."""
    return (
        rates.filter(is_euro_rate())
        .groupBy(
            F.col("from_currency").alias("currency"),
            F.col("rate_date").alias("event_date"),
        )
        .agg(F.max("rate").alias("rate"))
    )


def cross_rates(rates: DataFrame) -> DataFrame:
    """Derive a ``rate`` to euros per ``currency`` and ``event_date`` through an intermediate currency, ``via``.

    Both legs use same-day rates. If several intermediate currencies qualify, the first alphabetically is used.
    """
    first_legs = rates.groupBy(
        F.col("from_currency").alias("currency"),
        F.col("to_currency").alias("via"),
        F.col("rate_date").alias("event_date"),
    ).agg(F.max("rate").alias("to_via"))
    second_legs = (
        euro_rates(rates)
        .withColumnRenamed("currency", "via")
        .filter(F.col("via") != REPORTING_CURRENCY)
    )
    cross_rate = (
        F.col("to_via").try_cast(RATE) * F.col("rate").try_cast(RATE)
    ).try_cast(RATE)
    candidate_rates = first_legs.join(second_legs, ["via", "event_date"]).select(
        "currency", "event_date", "via", cross_rate.cast("double").alias("rate")
    )
    return keep_first_per_key(
        candidate_rates.dropna(), ["currency", "event_date"], ["via"]
    )


def last_known_rates(rates: DataFrame, window: DateWindow) -> DataFrame:
    """Forward-fill the latest ``rate`` and its ``rate_date`` for each foreign currency and day in the window."""
    quotes = (
        euro_rates(rates)
        .filter(F.col("currency") != REPORTING_CURRENCY)
        .withColumnRenamed("event_date", "rate_date")
    )
    return forward_fill(quotes, ["currency"], "rate_date", window, "event_date")


def convert_to_euros(events: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Join events to their daily rate and add euro amounts, which are null if the rate is missing."""
    return events.join(daily_rates, ["currency", "event_date"], "left").withColumns(
        {"amount_in_euros": to_euros("amount"), "tax_in_euros": to_euros("tax")}
    )


def amounts_to_euros(
    events: DataFrame,
    rates: DataFrame,
    window: DateWindow,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert purchases and refunds using same-day rates only, including ``passthrough_columns`` in the output."""
    return convert_to_euros(
        events.filter(is_purchase_or_refund()),
        euro_rates(rates).filter(window.covers("event_date")),
    ).select(
        "event_id",
        "user_id",
        "amount",
        "channel",
        "tax",
        "currency",
        "event_type",
        "o_ts",
        "event_date",
        "rate",
        "amount_in_euros",
        "tax_in_euros",
        *passthrough_columns,
    )


def amounts_at_last_known_rate(
    events: DataFrame, rates: DataFrame, window: DateWindow
) -> DataFrame:
    """Convert purchases and refunds at the latest rate as of the event date, so gaps in rates do not drop revenue."""
    return convert_to_euros(
        events.filter(is_purchase_or_refund()), last_known_rates(rates, window)
    ).select(
        "event_id",
        "user_id",
        "event_type",
        "o_ts",
        "event_date",
        "currency",
        "rate_date",
        "rate",
        "amount_in_euros",
        "tax_in_euros",
    )
