"""User activity and acquisition channels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.models.staging import UNKNOWN_CHANNEL


def is_signup() -> Column:
    return F.col("event_type") == "signup"


def active_days(events: DataFrame) -> DataFrame:
    """Return distinct user and date pairs, reducing even high-volume accounts to one row per day."""
    return events.select("user_id", "event_date").distinct()


def compact_daily_events(events: DataFrame) -> DataFrame:
    """Reduce events to what retention needs: at most one signup and one non-signup row per user and day."""
    return events.select(
        "user_id", "event_date", F.when(is_signup(), "signup").alias("event_type")
    ).distinct()


def collect_user_activity_days(events: DataFrame) -> DataFrame:
    """Collect each user's ``active_days`` and ``signup_days`` as arrays of distinct dates."""
    daily_activity = events.groupBy("user_id", "event_date").agg(
        F.max(is_signup()).alias("signed_up")
    )
    return daily_activity.groupBy("user_id").agg(
        F.collect_list("event_date").alias("active_days"),
        F.collect_list(F.when(F.col("signed_up"), F.col("event_date"))).alias(
            "signup_days"
        ),
    )


def active_between(min_days: int | Column, max_days: int | Column) -> Column:
    """Check whether ``active_days`` contains a date ``min_days`` to ``max_days`` after ``signup_date``, inclusive."""
    return F.exists(
        "active_days",
        lambda day: F.datediff(day, "signup_date").between(min_days, max_days),
    )


def users_first_event(events: DataFrame) -> DataFrame:
    """Return each user's first active date across all event types."""
    return events.groupBy("user_id").agg(F.min("event_date").alias("first_event_date"))


def daily_active_users(
    events: DataFrame, first_events: DataFrame | None = None
) -> DataFrame:
    """Return one row per user and active day, with ``is_new_user`` set to 1 on the user's first day.

    Pass the stored ``first_events`` if ``events`` does not include every user's first active day.
    """
    daily_activity = active_days(events)
    if first_events is None:
        daily_activity = daily_activity.withColumn(
            "first_event_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
    else:
        daily_activity = daily_activity.join(
            first_events.select("user_id", "first_event_date"), "user_id", "left"
        )
    return daily_activity.withColumn(
        "is_new_user",
        F.col("event_date").eqNullSafe(F.col("first_event_date")).cast("int"),
    )


def earliest_signup() -> Column:
    """Aggregate a user's staged events to their earliest signup, breaking ties by the lowest event ID."""
    return F.min(
        F.when(is_signup(), F.struct("o_ts", "event_id", "channel", "event_date"))
    )


def daily_signups(events: DataFrame) -> DataFrame:
    """Return the earliest signup per user and day. Most users have only one row."""
    first_signups = (
        events.filter(is_signup())
        .groupBy("user_id", "event_date")
        .agg(earliest_signup().alias("signup"))
    )
    return first_signups.select("user_id", "signup.*")


def signups(events: DataFrame) -> DataFrame:
    """Return one row per signed-up user with the ``channel`` and time of their earliest signup."""
    first_signups = (
        events.filter(is_signup())
        .groupBy("user_id")
        .agg(earliest_signup().alias("signup"))
    )
    return first_signups.select(
        "user_id",
        "signup.channel",
        F.col("signup.o_ts").alias("signup_ts"),
        F.col("signup.event_date").alias("signup_date"),
    )


def with_signup_channel(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add the signup ``channel`` to rows already aggregated per user, defaulting to unknown without a signup."""
    joined = df.join(signups(events).select("user_id", "channel"), "user_id", "left")
    return joined.withColumn("channel", F.coalesce("channel", F.lit(UNKNOWN_CHANNEL)))
