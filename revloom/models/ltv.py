"""Cumulative lifetime value per user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import OPEN_END, explode_date_range
from revloom.functions.money import TOTAL, total
from revloom.models.currency import is_purchase_or_refund
from revloom.models.revenue import lifetime_amount
from revloom.models.staging import UNKNOWN_CHANNEL
from revloom.models.users import earliest_signup, is_signup
from revloom.operators.calendar import forward_fill, cumulative_window
from revloom.period import DateWindow

BUCKET_DAYS = 5


def daily_user_revenue(amounts: DataFrame) -> DataFrame:
    """Sum ``revenue`` per user and transaction date, using 0 if no amount could be converted."""
    return amounts.groupBy("user_id", "event_date").agg(
        total(lifetime_amount()).alias("revenue")
    )


def final_ltv(amounts: DataFrame) -> DataFrame:
    """Return each buyer's ``ltv`` over all amounts, which equals their latest snapshot."""
    return amounts.groupBy("user_id").agg(total(lifetime_amount()).alias("ltv"))


def with_running_ltv(revenue: DataFrame) -> DataFrame:
    """Add cumulative ``ltv`` and its inclusive ``valid_to`` date to daily user revenue.

    The input has at most one row per user and day, which bounds the window partition size.
    """
    ltv = F.sum("revenue").over(cumulative_window("event_date", "user_id")).cast(TOTAL)
    next_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return revenue.withColumns(
        {"ltv": ltv, "valid_to": F.coalesce(F.date_sub(next_date, 1), F.lit(OPEN_END))}
    )


def ltv_revenue_days(amounts: DataFrame) -> DataFrame:
    """Each user's running lifetime value on just the days when money moved."""
    return with_running_ltv(daily_user_revenue(amounts))


def union_signups(amounts: DataFrame, events: DataFrame) -> DataFrame:
    """Build the sales events by unioning euro amounts with signup events, which supply the channels."""
    return amounts.unionByName(events.filter(is_signup()), allowMissingColumns=True)


def ltv_per_user(
    sales: DataFrame, window: DateWindow, opening_ltv: DataFrame | None = None
) -> DataFrame:
    """Return daily LTV snapshots per buyer within the window, starting at their first purchase or refund.

    ``sales`` contains the window's amounts and all known signups. ``opening_ltv`` contains each user's
    latest ``ltv`` before the window. Users without new revenue are carried forward, so splitting a period
    into windows gives the same result. Each task covers only a few days, so the write needs no shuffle.
    """
    intervals = with_running_ltv(
        _daily_revenue_with_channel(sales, window, opening_ltv)
    )
    intervals = intervals.select(
        "user_id",
        "channel",
        "event_date",
        "ltv",
        F.least("valid_to", F.lit(window.last)).alias("last"),
    )
    if window.length > BUCKET_DAYS:
        intervals = _partition_by_date_bucket(intervals, window)
    return intervals.select(
        "user_id",
        "channel",
        explode_date_range(F.col("event_date"), F.col("last")).alias("event_date"),
        "ltv",
    )


def with_channels(snapshots: DataFrame, channels: DataFrame) -> DataFrame:
    """Overwrite each snapshot's ``channel`` with ``signup_channel`` for users present in ``channels``."""
    joined = snapshots.join(channels, "user_id", "left")
    return joined.withColumn("channel", F.coalesce("signup_channel", "channel")).drop(
        "signup_channel"
    )


def ltv_per_channel(sales: DataFrame, window: DateWindow) -> DataFrame:
    """Return total LTV per channel and day, using a running sum to avoid building per-user snapshots."""
    daily_revenue = (
        _daily_revenue_with_channel(sales, window)
        .groupBy("channel", "event_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    running_ltv = daily_revenue.withColumn(
        "ltv", F.sum("revenue").over(cumulative_window("event_date", "channel"))
    )
    return forward_fill(running_ltv, ["channel"], "event_date", window, "event_date")


def _daily_revenue_with_channel(
    sales: DataFrame, window: DateWindow, opening_ltv: DataFrame | None = None
) -> DataFrame:
    """Sum ``revenue`` per user and transaction date, and add the user's signup ``channel``."""
    daily_revenue = sales.groupBy("user_id", "event_date").agg(
        total(F.when(is_purchase_or_refund(), lifetime_amount())).alias("revenue"),
        earliest_signup().alias("signup"),
    )
    if opening_ltv is not None:
        # Repartition by user up front so the large set of opening balances is shuffled only once.
        opening_balances = opening_ltv.select(
            "user_id",
            F.lit(window.first).alias("event_date"),
            F.col("ltv").alias("revenue"),
        )
        combined = daily_revenue.unionByName(
            opening_balances, allowMissingColumns=True
        ).repartition("user_id")
        daily_revenue = combined.groupBy("user_id", "event_date").agg(
            total("revenue").alias("revenue"), F.min("signup").alias("signup")
        )
    channel = F.coalesce(
        F.min("signup").over(Window.partitionBy("user_id"))["channel"],
        F.lit(UNKNOWN_CHANNEL),
    )
    return (
        daily_revenue.withColumn("channel", channel)
        .filter(F.col("revenue").isNotNull())
        .drop("signup")
    )


def _partition_by_date_bucket(intervals: DataFrame, window: DateWindow) -> DataFrame:
    """Split intervals into date buckets and rebalance by bucket before they are exploded into daily rows."""
    first_bucket, last_bucket = (
        F.floor(F.datediff(date_col, F.lit(window.first)) / BUCKET_DAYS)
        for date_col in ("event_date", "last")
    )
    bucket_start = F.date_add(
        F.lit(window.first), F.col("stretch").cast("int") * BUCKET_DAYS
    )
    bucketed = intervals.withColumn(
        "stretch", F.explode(F.sequence(first_bucket, last_bucket))
    ).withColumns(
        {
            "event_date": F.greatest("event_date", bucket_start),
            "last": F.least("last", F.date_add(bucket_start, BUCKET_DAYS - 1)),
        }
    )
    return bucketed.hint("rebalance", "stretch")
