"""User engagement reports: active users, growth accounting, retention, funnels and sessions.

To avoid skew from shared accounts, each report first aggregates to at most one row per user per
day or half hour. The exception is the funnel, which uses a salted join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import MINUTE, SECOND, time_bucket, week_start
from revloom.functions.money import safe_divide
from revloom.models.currency import is_purchase
from revloom.models.users import (
    active_between,
    active_days,
    signups,
    collect_user_activity_days,
)
from revloom.operators.calendar import side_by_side, cumulative_window
from revloom.operators.dedupe import sort_key_fields
from revloom.operators.joins import salted_join
from revloom.operators.ordered import value_ranks
from revloom.period import RETENTION_WEEKS, DateWindow
from revloom.sources.scratch import materialize

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 28}
SESSION_GAP = 30 * MINUTE


def rolling_active_users(events: DataFrame, window: DateWindow) -> DataFrame:
    """Compute exact trailing 1-, 7- and 28-day active user counts for each day in the window.

    On any date, a user is counted only through their most recent active day. Each active day is carried
    forward until the user's next one, so simple sums replace overlapping distinct counts.
    """
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    interval_days = F.least(
        F.datediff(next_active_date, "event_date"), F.lit(max(TRAILING_DAYS.values()))
    )
    intervals = (
        active_days(events)
        .withColumn("days", interval_days)
        .groupBy("event_date", "days")
        .count()
    )
    counts = (
        intervals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("event_date", F.col("age")).alias("event_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
                for name, days in TRAILING_DAYS.items()
            )
        )
    )
    return (
        side_by_side(window, counts)
        .fillna(0)
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def weekly_growth_accounting(events: DataFrame, window: DateWindow) -> DataFrame:
    """Count weekly active users as new, retained or resurrected, plus users who lapsed since the previous week."""
    week = week_start("event_date").alias("week_start")
    prev_active_week = F.lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = F.col("days_away")
    counts = (
        events.select("user_id", week)
        .distinct()
        .withColumn("days_away", F.datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("resurrected_users"),
        )
    )
    weeks = (
        window.widened(before=7).calendar(events.sparkSession).select(week).distinct()
    )
    prev_active_users = F.lag("active_users").over(Window.orderBy("week_start"))
    return (
        weeks.join(counts, "week_start", "left")
        .fillna(0)
        .withColumn("lapsed_users", prev_active_users - F.col("retained_users"))
        .filter(F.col("week_start") >= week_start(F.lit(window.first)))
    )


def retention_by_channel(events: DataFrame, window: DateWindow) -> DataFrame:
    """Compute weekly retention by signup channel and cohort, counting only each user's complete weeks."""
    start_offset = F.col("week_number") * 7
    user_weeks = (
        signups(events)
        .join(
            collect_user_activity_days(events).select("user_id", "active_days"),
            "user_id",
        )
        .withColumn(
            "week_number", F.explode(F.sequence(F.lit(0), F.lit(RETENTION_WEEKS)))
        )
        .filter(F.date_add("signup_date", start_offset + 6) <= window.last)
    )
    return (
        user_weeks.groupBy(
            "channel", week_start("signup_date").alias("cohort_week"), "week_number"
        )
        .agg(
            F.count("*").alias("eligible_users"),
            F.count_if(active_between(start_offset, start_offset + 6)).alias(
                "retained_users"
            ),
        )
        .withColumn("retention", safe_divide("retained_users", "eligible_users"))
    )


def signup_to_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count signups, buyers and repeat buyers per signup channel, with the exact median time to first purchase."""
    user_signups = materialize(
        signups(events).select("user_id", "channel", "signup_ts"), "signups"
    )
    purchases = events.filter(is_purchase()).select("user_id", "o_ts").distinct()
    micros_to_purchase = F.unix_micros(F.min("o_ts")) - F.unix_micros("signup_ts")
    buyers = materialize(
        salted_join(purchases, user_signups, ["user_id"])
        .filter(F.col("o_ts") >= F.col("signup_ts"))
        .groupBy("user_id", "channel", "signup_ts")
        .agg(
            F.call_function("div", micros_to_purchase, F.lit(SECOND)).alias("seconds"),
            (F.count("*") > 1).alias("repeated"),
        ),
        "buyers",
    )

    median_rank = F.ceil(F.col("row_count") / 2)
    medians = (
        value_ranks(buyers, ["channel"], "seconds")
        .filter(median_rank.between(F.col("first_position"), F.col("last_position")))
        .select(
            "channel",
            F.col("row_count").alias("buyers"),
            F.col("seconds").alias("median_seconds"),
        )
    )
    repeat_buyers = buyers.groupBy("channel").agg(
        F.count_if("repeated").alias("repeat_buyers")
    )
    return (
        user_signups.groupBy("channel")
        .agg(F.count("*").alias("signups"))
        .join(medians, "channel", "left")
        .join(repeat_buyers, "channel", "left")
        .fillna(0, ["buyers", "repeat_buyers"])
        .select(
            "channel",
            "signups",
            "buyers",
            "repeat_buyers",
            safe_divide("buyers", "signups").alias("conversion"),
            "median_seconds",
        )
    )


def user_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than ``gap`` microseconds of inactivity.

    A session boundary cannot fall inside a time bucket of width ``gap``, so events are pre-aggregated
    per bucket before the shuffle and only those aggregates are merged into sessions.
    """
    buckets = events.groupBy(time_bucket("o_ts", gap).alias("slot"), "user_id").agg(
        F.min(
            F.struct(*sort_key_fields(["o_ts", "event_id", "event_type"]), "page")
        ).alias("entry"),
        F.max("o_ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    prev_event_ts = F.lag("last_ts").over(Window.partitionBy("user_id").orderBy("slot"))
    idle_micros = F.unix_micros("entry.o_ts") - F.unix_micros(prev_event_ts)
    sessionized = buckets.withColumn(
        "opens", F.coalesce(idle_micros > gap, F.lit(True))
    ).withColumn(
        "session", F.count_if("opens").over(cumulative_window("slot", "user_id"))
    )
    return (
        sessionized.groupBy("user_id", "session")
        .agg(
            F.min("entry.o_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchases"),
            F.max(F.when(F.col("opens"), F.col("entry.page"))).alias("entry_page"),
        )
        .drop("session")
    )
