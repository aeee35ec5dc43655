"""Lifetime value (LTV) reports by cohort, channel and rank, and customer acquisition cost (CAC) payback.

These reports read only the days that have transactions. They avoid daily per-user snapshots,
whose row count grows with users times days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import week_start
from revloom.functions.money import TOTAL, safe_divide, to_cents, total, sum_or_zero
from revloom.models.acquisition import acquired_users, daily_spend
from revloom.models.currency import is_purchase, is_refund
from revloom.models.ltv import daily_user_revenue, final_ltv
from revloom.models.revenue import lifetime_amount
from revloom.models.users import signups, with_signup_channel
from revloom.operators.calendar import cumulative_window
from revloom.operators.ordered import value_ranks
from revloom.period import DateWindow

DECILES = 10


def _cohort_value_by_age(
    members: DataFrame, amounts: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the ``users`` and cumulative ``value`` of each daily cohort at every age within the window.

    ``members`` assigns each user to one cohort, keyed by ``event_date`` and ``channel``. Revenue from
    before the cohort date is attributed to age 0.
    """
    cohort_keys = ["event_date", "channel"]
    revenue = daily_user_revenue(amounts).withColumnRenamed("event_date", "paid_on")
    age = F.greatest(F.datediff("paid_on", "event_date"), F.lit(0))
    payments = members.join(revenue, "user_id").select(
        *cohort_keys, age.alias("age_days"), F.lit(0).alias("users"), "revenue"
    )
    new_users = members.select(
        *cohort_keys,
        F.lit(0).alias("age_days"),
        F.lit(1).alias("users"),
        F.lit(0).alias("revenue")
    )
    deltas = (
        payments.unionByName(new_users)
        .groupBy(*cohort_keys, "age_days")
        .agg(F.sum("users").alias("users"), F.sum("revenue").alias("revenue"))
    )

    next_age = F.lead("age_days").over(
        Window.partitionBy(*cohort_keys).orderBy("age_days")
    )
    cumulative = deltas.withColumns(
        {
            "users": F.sum("users").over(cumulative_window("age_days", *cohort_keys)),
            "value": F.sum("revenue")
            .over(cumulative_window("age_days", *cohort_keys))
            .cast(TOTAL),
            "last_age": F.coalesce(
                next_age - 1, F.datediff(F.lit(window.last), "event_date")
            ),
        }
    )
    return cumulative.select(
        *cohort_keys,
        F.explode(F.sequence("age_days", "last_age")).alias("age_days"),
        "users",
        "value"
    )


def cohort_ltv_curve(
    events: DataFrame, amounts: DataFrame, window: DateWindow
) -> DataFrame:
    """Average lifetime value by days since signup, per signup week and channel, non-buyers included."""
    members = signups(events).select(
        "user_id", "channel", F.col("signup_date").alias("event_date")
    )
    return (
        _cohort_value_by_age(members, amounts, window)
        .groupBy(week_start("event_date").alias("cohort_week"), "channel", "age_days")
        .agg(F.sum("users").alias("users"), total("value").alias("total_ltv"))
        .withColumn("average_ltv", safe_divide("total_ltv", "users"))
    )


def cac_payback(
    events: DataFrame,
    first_events: DataFrame,
    amounts: DataFrame,
    spend: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Return the days until revenue first covers spend per daily cohort and channel, or null if it never does."""
    costs = daily_spend(spend).withColumn("spend", to_cents("spend").cast(TOTAL))
    curves = _cohort_value_by_age(acquired_users(events, first_events), amounts, window)
    return (
        curves.join(costs, ["event_date", "channel"])
        .groupBy(
            "event_date", "channel", F.col("users").alias("new_user_count"), "spend"
        )
        .agg(
            F.max_by("value", "age_days").alias("revenue_to_date"),
            F.min(F.when(F.col("value") >= F.col("spend"), F.col("age_days"))).alias(
                "payback_days"
            ),
        )
    )


def channel_unit_economics(
    events: DataFrame, amounts: DataFrame, spend: DataFrame
) -> DataFrame:
    """Each channel's lifetime value per signed-up user against its cost per user, over the whole period."""
    channel_ltv = (
        signups(events)
        .join(final_ltv(amounts), "user_id", "left")
        .groupBy("channel")
        .agg(F.count("*").alias("users"), total("ltv").alias("total_ltv"))
    )
    costs = (
        daily_spend(spend)
        .groupBy("channel")
        .agg(total(to_cents("spend")).alias("spend"))
    )
    channels = channel_ltv.join(costs, "channel", "full").fillna(0)
    return channels.withColumns(
        {
            "average_ltv": safe_divide("total_ltv", "users"),
            "cac": safe_divide("spend", "users"),
            "ltv_to_cac": F.when(F.col("users") > 0, safe_divide("total_ltv", "spend")),
        }
    )


def ltv_deciles(amounts: DataFrame) -> DataFrame:
    """Group buyers into deciles by descending LTV, with each decile's share of total LTV.

    Users with equal LTV are interchangeable here, so only distinct values are ranked. Ties that
    span a decile boundary are split between the deciles.
    """
    user_count = F.col("row_count")
    ranked = value_ranks(final_ltv(amounts), [], "ltv")
    start_offset = user_count - F.col("last_position")
    end_offset = user_count - F.col("first_position") + 1

    def get_decile(offset: Column) -> Column:
        return F.call_function("div", offset * DECILES, user_count) + 1

    def get_decile_end(decile: Column) -> Column:
        return F.call_function("div", decile * user_count + DECILES - 1, F.lit(DECILES))

    decile = F.col("decile")
    decile_counts = ranked.withColumn(
        "decile",
        F.explode(F.sequence(get_decile(start_offset), get_decile(end_offset - 1))),
    ).withColumn(
        "users",
        F.least(end_offset, get_decile_end(decile))
        - F.greatest(start_offset, get_decile_end(decile - 1)),
    )
    decile_stats = (
        decile_counts.filter(F.col("users") > 0)
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.sum("users").alias("users"),
            F.min("ltv").alias("min_ltv"),
            F.max("ltv").alias("max_ltv"),
            sum_or_zero(F.col("ltv") * F.col("users")).alias("total_ltv"),
        )
    )
    return decile_stats.withColumn(
        "share", safe_divide("total_ltv", F.sum("total_ltv").over(Window.partitionBy()))
    )


def top_users_by_ltv(
    amounts: DataFrame, events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N users by LTV per signup channel. Each task keeps only its local top N before the shuffle."""
    buyers = amounts.groupBy("user_id").agg(
        total(lifetime_amount()).alias("ltv"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(is_refund()).alias("refunds"),
    )
    rank = F.row_number().over(
        Window.partitionBy("channel").orderBy(F.desc("ltv"), "user_id")
    )
    ranked = with_signup_channel(buyers, events).withColumn("place", rank)
    return ranked.filter(F.col("place") <= top_n).select(
        "channel", "place", "user_id", "ltv", "purchases", "refunds"
    )
