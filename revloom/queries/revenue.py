"""Reports on revenue, refunds and channel attribution."""

from pyspark.sql import DataFrame, SparkSession

from revloom.analytics import attribution, links, revenue
from revloom.functions.dates import DAY
from revloom.models import currency, staging
from revloom.period import Run
from revloom.plans.warehouse import Tables
from revloom.queries import DEFAULT_RUN
from revloom.sources.bronze import read_input
from revloom.sources.records import parse_rate_files, filter_valid


def daily_kpi_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Summarize daily activity, buyers, revenue and marketing spend, with no missing dates."""
    tables = Tables.open(spark, data_dir, run)
    return revenue.daily_kpi_summary(
        tables["daily_active_users"],
        tables["amounts_to_euros"],
        tables["stage_marketing_spend"],
        run.window,
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate revenue, refunds and buyers by week, signup channel and currency, with subtotals."""
    tables = Tables.open(spark, data_dir, run)
    return revenue.revenue_rollup(tables["amounts_to_euros"], tables.signup_events)


def amounts_at_last_known_rate(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Convert purchases and refunds to euros, forward-filling missing exchange rates."""
    tables = Tables.open(spark, data_dir, run)
    amounts = currency.amounts_at_last_known_rate(
        tables["stage_events"], tables["stage_currency_rates"], run.window
    )
    return amounts.drop("event_date")


def restate_revenue_for_new_rates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the revenue impact of applying the incoming rate files, by day and currency."""
    tables = Tables.open(spark, data_dir, run)
    rates = filter_valid(parse_rate_files(read_input(spark, data_dir, "rate_files")))
    return revenue.restate_revenue(
        tables["amounts_to_euros"],
        staging.stage_currency_rates(rates, carry=["file_id"]),
    )


def missing_revenue_at_cross_rates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Use cross rates to estimate the revenue excluded because of a missing euro exchange rate."""
    tables = Tables.open(spark, data_dir, run)
    return revenue.revenue_without_rate(
        tables["amounts_to_euros"], tables["stage_currency_rates"]
    )


def match_refunds_to_purchases(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match each refund to its purchase, flagging orphaned, mismatched and duplicate refunds."""
    tables = Tables.open(spark, data_dir, run)
    return revenue.match_refunds(
        tables.history("stage_events"), tables["stage_currency_rates"]
    )


def purchase_chain_roots(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find the root purchase of each chain of repeat purchases and refunds."""
    tables = Tables.open(spark, data_dir, run)
    return links.purchase_chain_roots(tables.events(through="refers_to_event_id"))


def revenue_attribution(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Attribute purchase revenue to channels using first-touch, last-touch and linear attribution."""
    tables = Tables.open(spark, data_dir, run)
    lookback = run.window.widened(before=attribution.LOOKBACK // DAY)
    return attribution.revenue_attribution(
        tables.events(through="channel", days=lookback), tables["amounts_to_euros"]
    )


def markov_channel_attribution(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each channel's removal effect: the share of first purchases that would be lost without it."""
    tables = Tables.open(spark, data_dir, run)
    return attribution.markov_attribution(tables.events(through="channel"))
