"""Reports on lifetime value and what it costs to acquire."""

from pyspark.sql import DataFrame, SparkSession

from revloom.analytics import links, sketches, value
from revloom.models import ltv
from revloom.period import Run
from revloom.plans.warehouse import Tables
from revloom.queries import DEFAULT_RUN


def ltv_revenue_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """A compact history of each user's lifetime value: only the days on which it moved."""
    tables = Tables.open(spark, data_dir, run)
    return ltv.ltv_revenue_days(tables.history("amounts_to_euros"))


def cohort_ltv_curve(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """How average lifetime value builds up with age, per signup week and channel."""
    tables = Tables.open(spark, data_dir, run)
    return value.cohort_ltv_curve(
        tables.events(through="channel"), tables.history("amounts_to_euros"), run.window
    )


def cac_payback(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the CAC payback period in days by acquisition date and channel."""
    tables = Tables.open(spark, data_dir, run)
    return value.cac_payback(
        tables.signup_events,
        tables.during("users_first_event", run.window),
        tables["amounts_to_euros"],
        tables["stage_marketing_spend"],
        run.window,
    )


def channel_unit_economics(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Each channel's lifetime value per user against its cost per user."""
    tables = Tables.open(spark, data_dir, run)
    return value.channel_unit_economics(
        tables.events(through="channel"),
        tables.history("amounts_to_euros"),
        tables.history("stage_marketing_spend"),
    )


def ltv_deciles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """How lifetime value concentrates across ten equal groups of buyers."""
    tables = Tables.open(spark, data_dir, run)
    return value.ltv_deciles(tables.history("amounts_to_euros"))


def top_users_by_ltv(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the top ten users by LTV for each signup channel."""
    tables = Tables.open(spark, data_dir, run)
    return value.top_users_by_ltv(
        tables.history("amounts_to_euros"), tables.signup_events
    )


def approx_ltv_quantiles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """The median and other quantiles of lifetime value, per day and channel."""
    tables = Tables.open(spark, data_dir, run)
    return sketches.ltv_quantiles(tables["ltv_per_user"])


def linked_account_ltv(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group accounts into customers by shared subscriptions and refunds, and compute their combined LTV."""
    tables = Tables.open(spark, data_dir, run)
    events = tables.events(through="refers_to_event_id")
    return links.linked_account_ltv(
        events,
        tables.history("stage_subscriptions"),
        tables.history("amounts_to_euros"),
    )
