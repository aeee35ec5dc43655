"""Approximate metrics from fixed-size sketches, which can be merged without shuffling the underlying rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.models.users import active_days, with_signup_channel
from revloom.period import DateWindow

ACTIVITY_SKETCH_COLUMNS = "event_date date, channel string, users binary"
TRAILING_SPANS = (1, 7, 28)

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Keeps the error in a heavy hitter's count below 1/4,000 of the day's events.
TRACKED_USERS = 10_000


def activity_sketches(events: DataFrame, signup_events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active ``users`` per day and signup channel.

    User ids are hashed first because the sketch ignores empty strings.
    """
    user_days = with_signup_channel(active_days(events), signup_events)
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION)
    return user_days.groupBy("event_date", "channel").agg(sketch.alias("users"))


def trailing_active_users(
    sketches: DataFrame, window: DateWindow, spans: Sequence[int] = TRAILING_SPANS
) -> DataFrame:
    """Estimate active users per channel over the trailing ``span_days`` by merging the daily sketches."""
    exploded_sketches = (
        sketches.withColumn("span_days", F.explode(F.lit(list(spans))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)))
        .withColumn("event_date", F.date_add("event_date", F.col("age")))
    )
    return (
        exploded_sketches.filter(window.covers("event_date"))
        .groupBy("event_date", "channel", "span_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
    )


def ltv_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimated quantiles of lifetime value per day and channel, with each group's exact size.

    The summary holds doubles, in which whole cents are exact.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    groups = snapshots.groupBy("event_date", "channel").agg(
        F.count("*").alias("users"),
        F.percentile_approx(
            (F.col("ltv") * 100).cast("long"), fractions, QUANTILE_ACCURACY
        ).alias("cents"),
    )
    quantiles = groups.select(
        "*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "cents"))
    )
    return quantiles.select(
        "event_date",
        "channel",
        F.col("key").alias("quantile_percent"),
        "users",
        (F.col("value").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("ltv"),
    )


def find_heavy_hitters(events: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find users with more than ``1 / share_denominator`` of a day's events, using a frequent-items sketch.

    The cutoff is 25% below that share, a margin larger than the sketch's error bound. There are
    therefore no false negatives, and no user with less than half that share is reported.
    """
    max_items_tracked = max(TRACKED_USERS, 50 * share_denominator)
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(2 * share_denominator),
        F.lit(max_items_tracked),
    )
    daily_stats = events.groupBy("event_date").agg(
        F.count("*").alias("day_events"), top_users.alias("top")
    )
    return (
        daily_stats.select("event_date", "day_events", F.inline("top"))
        .filter(F.col("count") * 4 * share_denominator > F.col("day_events") * 3)
        .select(
            "event_date",
            F.col("item").alias("user_id"),
            "day_events",
            F.col("count").alias("estimated_events"),
        )
    )
