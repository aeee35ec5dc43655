"""Reconciliation checks that independently recompute published metrics to detect drift."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import week_start
from revloom.functions.money import TOTAL, coalesce_zero, total
from revloom.models.currency import is_purchase
from revloom.models.ltv import final_ltv
from revloom.models.users import active_days, is_signup
from revloom.operators.calendar import side_by_side
from revloom.period import DateWindow

log = logging.getLogger(__name__)

TOLERANCE = Decimal("0.01")


def report_check(check_name: str, violations: DataFrame) -> bool:
    """Log the result of a check and return True if it has no violations."""
    failure_count = violations.count()
    if failure_count:
        log.warning("check %s failed on %d rows", check_name, failure_count)
    else:
        log.info("check %s passed", check_name)
    return not failure_count


def ltv_mismatches(snapshots: DataFrame, amounts: DataFrame) -> DataFrame:
    """Users whose latest published lifetime value is over a cent away from the sum of their amounts."""
    published = snapshots.groupBy("user_id").agg(
        F.max_by("ltv", "event_date").alias("ltv")
    )
    expected = final_ltv(amounts).withColumnRenamed("ltv", "expected_ltv")
    return published.join(expected, "user_id").filter(
        F.abs(F.col("ltv") - F.col("expected_ltv")) > TOLERANCE
    )


def week0_recount(retention: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each cohort's week 0 retention with a value recomputed independently of the model.

    Each signup date is exploded into the seven days of its first week, which are joined to the user's active days.
    """
    first_week_days = active_days(events.filter(is_signup())).select(
        "user_id",
        week_start("event_date").alias("cohort_week"),
        F.explode(
            F.array(*(F.date_add("event_date", offset) for offset in range(7)))
        ).alias("event_date"),
    )
    activity = first_week_days.join(
        active_days(events).withColumn("active", F.lit(True)),
        ["user_id", "event_date"],
        "left",
    )
    cohort_users = activity.groupBy("cohort_week", "user_id").agg(
        F.max("active").alias("active")
    )
    cohort_counts = cohort_users.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size"), F.count_if("active").alias("retained_users")
    )

    expected = (
        F.col("retained_users").cast("decimal(20,0)") / F.col("cohort_size")
    ).cast("decimal(10,4)")
    diff = F.abs(expected - F.col("week_0")).cast("decimal(10,4)")
    return retention.join(cohort_counts, "cohort_week", "left").select(
        "cohort_week",
        "cohort_size",
        "retained_users",
        F.col("week_0").alias("model_week_0"),
        expected.alias("expected_week_0"),
        diff.alias("diff"),
        F.coalesce(diff > TOLERANCE, F.lit(True)).alias("failed"),
    )


def net_revenue_against_ltv(
    net_revenue: DataFrame, snapshots: DataFrame, amounts: DataFrame, window: DateWindow
) -> DataFrame:
    """Per day, how the growth of total lifetime value splits into net revenue and untaxed purchases.

    Net revenue leaves out a purchase whose tax is unknown, while lifetime value includes it. Nothing
    else should part the two, so ``unexplained`` should be 0.
    """
    null_tax_purchases = amounts.filter(
        is_purchase()
        & F.col("amount_in_euros").isNotNull()
        & F.col("tax_in_euros").isNull()
    )
    daily_totals = side_by_side(
        window.widened(before=1),
        net_revenue.select("event_date", "net_revenue"),
        snapshots.groupBy("event_date").agg(total("ltv").alias("total_ltv")),
        null_tax_purchases.groupBy("event_date").agg(
            F.count("*").alias("purchases"), total("amount_in_euros").alias("untaxed")
        ),
    )
    ltv_growth = coalesce_zero("total_ltv") - coalesce_zero(
        F.lag("total_ltv").over(Window.orderBy("event_date"))
    )
    breakdown = daily_totals.select(
        "event_date",
        coalesce_zero("net_revenue").alias("net_revenue"),
        ltv_growth.cast(TOTAL).alias("ltv_growth"),
        F.coalesce("purchases", F.lit(0)).alias("untaxed_purchases"),
        coalesce_zero("untaxed").alias("untaxed_amount"),
    )
    residual = F.col("ltv_growth") - F.col("net_revenue") - F.col("untaxed_amount")
    return breakdown.filter(window.covers("event_date")).withColumn(
        "unexplained", residual.cast(TOTAL)
    )
