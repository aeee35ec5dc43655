"""Customer acquisition cost (CAC) and the ratio of lifetime value (LTV) to CAC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import to_cents
from revloom.models.users import earliest_signup, signups

CAC_TOLERANCE = 0.0001


def acquired_users(
    events: DataFrame, first_events: DataFrame | None = None
) -> DataFrame:
    """Return one row per signed-up user with their signup ``channel`` and first active ``event_date``.

    Pass the stored ``first_events`` if ``events`` does not cover every user's first active day.
    """
    if first_events is None:
        users = events.groupBy("user_id").agg(
            F.min("event_date").alias("event_date"), earliest_signup().alias("signup")
        )
        return users.filter(F.col("signup").isNotNull()).select(
            "user_id", "event_date", "signup.channel"
        )
    first_active_dates = first_events.select(
        "user_id", F.col("first_event_date").alias("event_date")
    )
    return first_active_dates.join(
        signups(events).select("user_id", "channel"), "user_id"
    )


def daily_spend(spend: DataFrame) -> DataFrame:
    """Return staged spend by ``event_date`` and ``channel``, with negative values clamped to 0."""
    return spend.select(
        F.col("spend_date").alias("event_date"),
        "channel",
        F.greatest("spend", F.lit(0.0)).alias("spend"),
    )


def cac_by_channel(
    spend: DataFrame, events: DataFrame, first_events: DataFrame | None = None
) -> DataFrame:
    """Compute CAC for each day and channel with a spend record. CAC is null if there are no new users."""
    new_users = (
        acquired_users(events, first_events)
        .groupBy("event_date", "channel")
        .agg(F.count("*").alias("new_user_count"))
    )
    cac = (to_cents("spend") / F.col("new_user_count")).try_cast("decimal(12,4)")
    return (
        daily_spend(spend)
        .join(new_users, ["event_date", "channel"], "left")
        .select("event_date", "channel", "new_user_count", "spend", cac.alias("cac"))
    )


def cac_matches_spend() -> Column:
    """Check that a row's CAC equals its spend divided by its new user count, within ``CAC_TOLERANCE``."""
    return F.abs(F.col("cac") - F.try_divide("spend", "new_user_count")) < CAC_TOLERANCE


def ltv_cac_ratio(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """Each channel's summed lifetime value per day over that day's cost per user, null if that is 0."""
    totals = ltv.groupBy("event_date", "channel").agg(
        F.sum("ltv").cast("decimal(22,4)").alias("total_ltv")
    )
    joined = totals.join(
        cac.select("event_date", "channel", "cac"), ["event_date", "channel"], "left"
    )
    return joined.withColumn(
        "ltv_cac_ratio", F.try_divide("total_ltv", "cac").try_cast("decimal(24,2)")
    )
