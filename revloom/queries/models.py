"""Queries that build a single silver or gold model, run its data tests and return the result."""

from pyspark.sql import DataFrame, SparkSession

from revloom.period import Run
from revloom.plans import catalog
from revloom.plans.backfill import build_incremental
from revloom.plans.build import build
from revloom.plans.warehouse import Tables, Warehouse
from revloom.queries import DEFAULT_RUN
from revloom.sources.bronze import read_bronze


def _build_models(
    spark: SparkSession, data_dir: str, run: Run, output: str | None, *model_names: str
) -> DataFrame:
    """Build the named models and return the last one.

    If ``output`` is set, the build is incremental and upstream models are persisted there too. Otherwise,
    upstream models are computed on the fly.
    """
    models = catalog.select(*model_names, upstream=output is not None)
    bronze = read_bronze(spark, data_dir, catalog.upstream_sources(models))
    if output is None:
        return build(
            bronze, Warehouse.at(spark), run, models, store_upstream=False
        ).tables[model_names[-1]]
    build_incremental(bronze, Warehouse(spark, output), run, models)
    return Tables.open(spark, output, run)[model_names[-1]]


def stage_events(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Clean, cast and deduplicate events by id, user, type and timestamp. All event metrics read this table."""
    return _build_models(spark, data_dir, run, output, "stage_events")


def stage_subscriptions(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Clean, cast and deduplicate subscription records. Open-ended records get the end date 9999-12-31."""
    return _build_models(spark, data_dir, run, output, "stage_subscriptions")


def stage_marketing_spend(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Stage one spend amount per day and channel, tagged with the run date."""
    return _build_models(spark, data_dir, run, output, "stage_marketing_spend")


def stage_currency_rates(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Cast exchange rate dates and values without filtering or deduplicating rows."""
    return _build_models(spark, data_dir, run, output, "stage_currency_rates")


def amounts_to_euros(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Convert the amount and tax of each purchase and refund to euros at the event date's exchange rate."""
    return _build_models(spark, data_dir, run, output, "amounts_to_euros")


def users_first_event(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Return each user's first active date, used to distinguish new users from returning users."""
    return _build_models(spark, data_dir, run, output, "users_first_event")


def daily_active_users(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Return the active users for each day, flagging new users."""
    return _build_models(spark, data_dir, run, output, "daily_active_users")


def daily_revenue_gross(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Compute daily purchase revenue in euros, before deducting tax and refunds."""
    return _build_models(spark, data_dir, run, output, "daily_revenue_gross")


def daily_revenue_net(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Compute daily purchase revenue in euros, net of tax and refunds."""
    return _build_models(spark, data_dir, run, output, "daily_revenue_net")


def mrr_daily(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Build the MRR ledger, with one row per subscription record and calendar day it covers."""
    return _build_models(spark, data_dir, run, output, "date_spine", "mrr_daily")


def weekly_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Compute the retention rate of each weekly signup cohort for weeks 0 to 4."""
    return _build_models(spark, data_dir, run, output, "weekly_cohort_retention")


def cac_by_channel(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Compute customer acquisition cost (CAC), or marketing spend per new user, by day and channel."""
    return _build_models(spark, data_dir, run, output, "cac_by_channel")


def ltv_per_user(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Build daily snapshots of each buyer's cumulative net revenue, with their signup channel."""
    return _build_models(spark, data_dir, run, output, "ltv_per_user")


def ltv_cac_ratio(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Each channel's summed lifetime value against its cost per new user, day by day."""
    return _build_models(spark, data_dir, run, output, "ltv_cac_ratio")
