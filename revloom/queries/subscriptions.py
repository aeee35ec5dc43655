"""Reports on subscriptions and monthly recurring revenue (MRR)."""

from pyspark.sql import DataFrame, SparkSession

from revloom.analytics import subscriptions
from revloom.period import Run
from revloom.plans.warehouse import Tables
from revloom.queries import DEFAULT_RUN


def subscription_status_history(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every version of each subscription with its validity interval (SCD Type 2)."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.status_history(tables.history("stage_subscriptions"))


def mrr_by_plan_in_euros(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute point-in-time MRR in euros by day and plan."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.mrr_by_plan_in_euros(
        tables.history("stage_subscriptions"),
        tables["stage_currency_rates"],
        run.ledger_days,
    )


def mrr_movements(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Break down daily MRR changes into new, reactivation, expansion, contraction and churn."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.mrr_movements(
        tables.history("stage_subscriptions"), run.ledger_days
    )


def recurring_revenue_retention(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute net and gross MRR retention by weekly customer cohort and day."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.revenue_retention(
        tables.history("stage_subscriptions"), run.ledger_days
    )


def trial_conversion(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute trial-to-paid conversion and time to convert by trial week and plan."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.trial_conversion(tables.history("stage_subscriptions"))


def subscription_survival(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate the survival of new subscriptions by plan, treating ongoing ones as right-censored."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.survival(tables.history("stage_subscriptions"), run.window)


def overlapping_subscriptions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find subscriptions with overlapping billing periods for the same user."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.find_overlapping_subscriptions(
        tables.history("stage_subscriptions")
    )


def revenue_by_subscriber_state(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate daily purchase revenue by the buyer's plan and status at the time of purchase."""
    tables = Tables.open(spark, data_dir, run)
    return subscriptions.revenue_by_subscriber_state(
        tables["amounts_to_euros"], tables.history("stage_subscriptions")
    )
