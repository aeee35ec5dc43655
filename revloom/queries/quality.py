"""Data tests, audits and reconciliations for sources and models."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from revloom.models.staging import stage_currency_rates
from revloom.period import Run
from revloom.plans import catalog
from revloom.plans.build import build
from revloom.plans.warehouse import Tables, Warehouse
from revloom.quality import audits, checks, reconcile, suite
from revloom.queries import DEFAULT_RUN
from revloom.sources.bronze import SCHEMAS, read_bronze, read_input
from revloom.sources.records import parse_rate_files, filter_valid
from revloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def run_data_tests(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, model: str | None = None
) -> DataFrame:
    """Return the failure count of each data test, optionally for one model. Build the models first if needed."""
    model_names = [model] if model else suite.TESTED_MODELS
    models = catalog.select(*model_names)
    if Warehouse(spark, data_dir).is_built():
        results = suite.run_tests(Tables.open(spark, data_dir, run), model_names)
    else:
        bronze = read_bronze(spark, data_dir, catalog.upstream_sources(models))
        results = build(
            bronze, Warehouse.at(spark), run, models, store_upstream=False
        ).tests
    log.info("data tests %s", "passed" if suite.all_passed(results) else "failed")
    return suite.results_table(spark, results)


def check_ltv_matches_source(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Users whose lifetime value, as published when the window ended, is off now that late rows are in."""
    published = Tables.open(spark, data_dir, replace(run, loaded_before=run.window.end))
    mismatches = materialize(
        suite.ltv_mismatches(published, Tables.open(spark, data_dir, run)),
        "ltv-mismatches",
    )
    reconcile.report_check("ltv_matches_source", mismatches)
    return mismatches


def check_week0_retention(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each cohort's week 0 retention with an independent count from the events."""
    cohorts = materialize(
        suite.reconcile_week0(Tables.open(spark, data_dir, run)), "week-0"
    )
    reconcile.report_check("week0_retention", cohorts.filter("failed"))
    return cohorts


def reconcile_net_revenue_with_ltv(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Why net revenue and the growth of total lifetime value differ, day by day."""
    tables = Tables.open(spark, data_dir, run)
    tables.share("amounts_to_euros")
    net_revenue = tables["daily_revenue_net"]
    snapshots = tables.during("ltv_per_user", run.window.widened(before=1))
    return reconcile.net_revenue_against_ltv(
        net_revenue, snapshots, tables["amounts_to_euros"], run.window
    )


def check_required_values(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    offenders: str | None = None,
) -> DataFrame:
    """Check the required fields of the four raw sources for null and blank values.

    If ``offenders`` is set, failing rows are also written to that directory.
    """
    tables = Tables.open(spark, data_dir, run)
    if offenders:
        checks.save_violations(audits.required_value_violations(tables), offenders)
    return audits.audit_required_values(tables)


def check_unique_event_ids(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return event ids that are still duplicated after staging."""
    return audits.reused_event_ids(Tables.open(spark, data_dir, run)["stage_events"])


def check_unique_combinations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find duplicate business keys in raw subscriptions, spend and rates, classified as exact or conflicting."""
    return audits.duplicate_business_keys(Tables.open(spark, data_dir, run))


def check_rates_equality(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare stored exchange rates with the source rate files and return differences in both directions."""
    source_rates = stage_currency_rates(
        filter_valid(parse_rate_files(read_input(spark, data_dir, "rate_files")))
    )
    stored_rates = Tables.open(spark, data_dir, run)["stage_currency_rates"]
    return checks.count_differences(
        stored_rates, source_rates, "stored_count", "delivered_count"
    )


def check_row_expressions(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    offenders: str | None = None,
) -> DataFrame:
    """Count rows that pass, fail or evaluate to null for each rule on amounts, subscriptions and acquisition cost.

    If ``offenders`` is set, failing rows are also written to that directory.
    """
    tables = Tables.open(spark, data_dir, run)
    if offenders:
        checks.save_violations(audits.row_rule_violations(tables), offenders)
    return audits.audit_row_rules(tables)


def staging_loss_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Summarize the staging outcomes of raw events by load date."""
    return audits.staging_outcomes(
        Tables.open(spark, data_dir, run)["raw_events"], run.window
    )


def quarantine_faulty_events(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Quarantine raw events that staging drops or cannot fully parse, by load date, so producers can fix them."""
    schema = (
        f"{SCHEMAS['raw_events']}, fault string, is_dropped boolean, load_date date"
    )
    table = Warehouse.at(spark, output).table(
        "control", "quarantined_events", schema, "load_date"
    )
    table.replace(
        audits.invalid_events(
            Tables.open(spark, data_dir, run)["raw_events"], run.window
        )
    )
    return table.read()


def late_arrival_profile(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Profile event arrival lag in days, which determines the lookback window each run needs."""
    return audits.arrival_lags(
        Tables.open(spark, data_dir, run)["raw_events"], run.window
    )


def hourly_load_volumes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare hourly raw event volume with its baseline to detect outages and duplicate loads."""
    return audits.load_volumes(
        Tables.open(spark, data_dir, run)["raw_events"], run.window
    )


def source_calendar_gaps(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report date ranges with missing exchange rates or spend data, and the events they affect."""
    tables = Tables.open(spark, data_dir, run)
    return audits.calendar_gaps(
        tables["stage_events"],
        tables["stage_currency_rates"],
        tables["stage_marketing_spend"],
        run.window,
    )
