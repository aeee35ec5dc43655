"""Warehouse builds: full builds, builds from source files, incremental runs and late-event backfills."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.analytics.revenue import activity_by_fields
from revloom.functions.dates import explode_date_range, utc_date
from revloom.period import DateWindow, Day, Run, as_date, midnight
from revloom.plans import catalog, ingest
from revloom.plans.backfill import process_new_loads, build_incremental, load_log
from revloom.plans.build import build, published_totals
from revloom.plans.figures import daily_metrics, table_totals
from revloom.plans.warehouse import Warehouse
from revloom.quality import suite
from revloom.queries import DEFAULT_RUN
from revloom.queries.loads import (
    ADDED_FIELDS,
    DELIVERIES,
    FIRST_WIDER_FILE,
    evolve_event_schema,
)
from revloom.session import run_in_parallel
from revloom.sources.bronze import SOURCE_FIELDS, read_bronze, read_input
from revloom.sources.scratch import materialize

# Consecutive runs over the reporting period. Bounds are inclusive, so adjacent windows overlap by one day.
TEN_DAY_WINDOWS = tuple(
    DateWindow.of(start, 10)
    for start in ("2026-01-01", "2026-01-11", "2026-01-21", "2026-01-31")
)

# Two multi-day runs followed by two daily runs.
GROWING_WINDOWS = (
    DateWindow.between("2026-01-01", "2026-01-20"),
    DateWindow.between("2026-01-21", "2026-02-08"),
    DateWindow.of("2026-02-08"),
    DateWindow.of("2026-02-09"),
)


def _run_as_of_window_end(window: DateWindow) -> Run:
    """Return a run for the window that excludes data loaded after the window ended."""
    return replace(DEFAULT_RUN, window=window, loaded_before=window.end)


def build_all_layers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Build and test all fifteen models, and return each model's row count and control total."""
    return published_totals(
        build(read_bronze(spark, data_dir), Warehouse.at(spark, output), run).tables
    )


def build_from_files(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Build the bronze, silver and gold layers from JSON and CSV source files, and return daily metrics."""
    warehouse = Warehouse.at(spark, output)
    batches = {
        source: read_input(spark, data_dir, table_name)
        for source, table_name in DELIVERIES.items()
    }
    build(ingest.load_all(warehouse, batches), warehouse, run)
    metrics = (
        "active_users",
        "ledger_rows",
        "acquired_users",
        "gross_revenue",
        "net_revenue",
        "total_ltv",
    )
    return daily_metrics(warehouse, run.window, *metrics)


def incremental_window_runs(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[DateWindow] = TEN_DAY_WINDOWS,
    output: str | None = None,
) -> DataFrame:
    """Merge each window in order, using only data loaded by the end of that window, and return daily metrics."""
    models = catalog.select(
        "daily_active_users", "daily_revenue_gross", "daily_revenue_net", upstream=True
    )
    bronze = read_bronze(spark, data_dir, catalog.upstream_sources(models))
    warehouse = Warehouse.at(spark, output)
    for window in windows:
        build(bronze, warehouse, _run_as_of_window_end(window), models, test=False)
    metrics = (
        "staged_events",
        "active_users",
        "new_users",
        "gross_revenue",
        "net_revenue",
    )
    return daily_metrics(warehouse, DateWindow.spanning(windows), *metrics)


def backfill_late_events(
    spark: SparkSession,
    data_dir: str,
    first_build: DateWindow = DateWindow.between("2026-01-01", "2026-01-31"),
    backfill: DateWindow = DateWindow.of("2026-01-22", 19),
    output: str | None = None,
) -> DataFrame:
    """Build a period, backfill late-arriving events, and return daily metrics before and after the backfill."""
    models = catalog.select(
        "daily_active_users", "daily_revenue_net", "ltv_per_user", upstream=True
    )
    bronze = read_bronze(spark, data_dir, catalog.upstream_sources(models))
    warehouse = Warehouse.at(spark, output)
    metrics = ("active_users", "net_revenue", "total_ltv")

    def build_and_get_metrics(run: Run, suffix: str) -> DataFrame:
        build(bronze, warehouse, run, models, test=False)
        metrics_df = daily_metrics(
            warehouse, DateWindow.spanning([first_build, backfill]), *metrics
        )
        return metrics_df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in metrics}
        )

    before = materialize(
        build_and_get_metrics(_run_as_of_window_end(first_build), "before"),
        "before-backfill",
    )
    after = build_and_get_metrics(replace(DEFAULT_RUN, window=backfill), "after")
    comparison_columns = (
        f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")
    )
    return before.join(after, "event_date").select("event_date", *comparison_columns)


def absorb_late_loads(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    run_days: Sequence[Day] = ("2026-02-01", "2026-03-01"),
    output: str | None = None,
) -> DataFrame:
    """Process new loads on each run date, backfilling only as far as they require, and return daily metrics.

    ``last_built_on`` is the latest run date on which each event date was rebuilt.
    """
    models = catalog.select(
        "daily_active_users", "daily_revenue_net", "ltv_per_user", upstream=True
    )
    bronze = read_bronze(spark, data_dir, catalog.upstream_sources(models))
    warehouse = Warehouse.at(spark, output)
    for day in map(as_date, run_days):
        history_window = DateWindow(
            run.window.first, min(day - timedelta(1), run.window.last)
        )
        scheduled_run = replace(run, window=history_window, loaded_before=midnight(day))
        process_new_loads(bronze, warehouse, scheduled_run, models, test=False)

    rebuilt_dates = (
        load_log(warehouse)
        .read()
        .withColumn(
            "event_date", explode_date_range(F.col("first_day"), F.col("last_day"))
        )
    )
    latest_builds = rebuilt_dates.groupBy("event_date").agg(
        utc_date(F.max("loaded_before")).alias("last_built_on")
    )
    metrics = ("staged_events", "active_users", "new_users", "net_revenue", "total_ltv")
    return daily_metrics(warehouse, run.window, *metrics).join(
        latest_builds, "event_date", "left"
    )


def ltv_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[DateWindow] = (*TEN_DAY_WINDOWS, TEN_DAY_WINDOWS[1]),
    output: str | None = None,
) -> DataFrame:
    """Extend lifetime value from its own stored history, window by window, with one window run twice."""
    inputs = catalog.select("amounts_to_euros", upstream=True)
    bronze = read_bronze(spark, data_dir, catalog.upstream_sources(inputs))
    warehouse = Warehouse.at(spark, output)
    build(
        bronze,
        warehouse,
        replace(DEFAULT_RUN, window=DateWindow.spanning(windows)),
        inputs,
        test=False,
    )
    for window in windows:
        build(
            bronze,
            warehouse,
            replace(DEFAULT_RUN, window=window),
            catalog.select("ltv_per_user"),
            test=False,
        )
    return warehouse.model("ltv_per_user").read()


def grow_all_layers(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[DateWindow] = GROWING_WINDOWS,
    calendar_start: Day = DEFAULT_RUN.calendar.first,
    output: str | None = None,
) -> DataFrame:
    """Build all models incrementally, and return full-table totals and test failure counts after each window."""
    bronze = read_bronze(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    snapshots = []
    for run_number, window in enumerate(windows, start=1):
        run = replace(
            DEFAULT_RUN,
            window=window,
            calendar=DateWindow.between(calendar_start, window.last),
        )
        tables = build_incremental(bronze, warehouse, run, test=False).tables.unscoped()
        run_tests = partial(suite.run_tests, tables, suite.TESTED_MODELS)
        results, totals = run_in_parallel(
            spark, run_tests, lambda: materialize(table_totals(warehouse), "totals")
        )
        failures = (
            suite.results_table(spark, results)
            .groupBy("model")
            .agg(F.sum("failures").alias("test_failures"))
        )
        snapshot = totals.join(failures, "model", "left").fillna(0, ["test_failures"])
        snapshots.append(snapshot.select(F.lit(run_number).alias("run_number"), "*"))
    return reduce(DataFrame.union, snapshots)


def rebuild_affected_models(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    retention_weeks: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Build all models, then reload spend, reload rates and extend retention, rebuilding only affected models."""
    bronze, warehouse, snapshots = (
        read_bronze(spark, data_dir),
        Warehouse.at(spark, output),
        [],
    )

    def rebuild_downstream(run: Run, *changed: str) -> None:
        built = build(bronze, warehouse, run, catalog.downstream_models(*changed)).built
        columns = (
            F.lit(len(snapshots) + 1).alias("run_number"),
            "model",
            F.col("model").isin(built).alias("rebuilt"),
        )
        snapshots.append(
            materialize(
                table_totals(warehouse).select(*columns, "row_count", "control_total"),
                "totals",
            )
        )

    rebuild_downstream(run, *SOURCE_FIELDS, "date_spine")
    for source in ("marketing_spend", "currency_rates"):
        bronze |= ingest.load_all(
            warehouse, {source: read_input(spark, data_dir, DELIVERIES[source])}
        )
        rebuild_downstream(run, source)
    rebuild_downstream(
        replace(run, retention_weeks=retention_weeks), "weekly_cohort_retention"
    )
    return reduce(DataFrame.union, snapshots)


def backfill_added_columns(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    first_wider_file: str = FIRST_WIDER_FILE,
    added_fields: tuple[str, ...] = ADDED_FIELDS,
    output: str | None = None,
) -> DataFrame:
    """Aggregate activity by newly added event fields, before and after backfilling them from older files."""
    warehouse, run = Warehouse.at(spark, output), replace(
        run, added_fields=added_fields
    )
    added_ddl = ", ".join(f"{field} string" for field in added_fields)
    schema = f"event_date date, {added_ddl}, event_count bigint, active_users bigint, gross_revenue decimal(18,2)"
    gold = warehouse.table(
        "gold", f"activity_by_{'_'.join(added_fields)}", schema, "event_date"
    )

    def publish_activity(window: DateWindow) -> None:
        bronze = read_bronze(spark, data_dir, ["currency_rates"]) | {
            "raw_events": warehouse.source("raw_events", window)
        }
        models = catalog.select("amounts_to_euros", upstream=True)
        tables = build(
            bronze, warehouse, replace(run, window=window), models, test=False
        ).tables
        gold.merge_window(
            activity_by_fields(
                tables["stage_events"], tables["amounts_to_euros"], added_fields
            ),
            window,
        )

    evolve_event_schema(spark, data_dir, first_wider_file, added_fields, warehouse.root)
    publish_activity(run.window)
    before = materialize(
        gold.read().select(F.lit("before").alias("phase"), "*"), "before-backfill"
    )

    older_lines = read_input(spark, data_dir, "event_lines").filter(
        F.col("file_name") < first_wider_file
    )
    if backfilled_days := [
        day
        for day in ingest.backfill_fields(warehouse, older_lines)
        if day in run.window
    ]:
        publish_activity(DateWindow(min(backfilled_days), max(backfilled_days)))
    return before.union(gold.read().select(F.lit("after"), "*"))
