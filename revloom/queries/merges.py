"""Incremental merges of successive batches and date windows into warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.models import staging
from revloom.models.users import compact_daily_events
from revloom.period import DateWindow, Run, midnight
from revloom.plans import merges
from revloom.plans.warehouse import Tables, Warehouse
from revloom.queries import DEFAULT_RUN
from revloom.sources.bronze import read_input
from revloom.sources.records import parse_spend_files, filter_valid
from revloom.sources.scratch import materialize

DELIVERY_CUTOFFS = (midnight("2026-01-15"), midnight("2026-02-01"))

# Two incremental runs followed by a backfill of earlier dates.
SUBSCRIPTION_WINDOWS = (
    DateWindow.between("2026-01-11", "2026-01-25"),
    DateWindow.between("2026-01-25", "2026-02-10"),
    DateWindow.between("2026-01-01", "2026-01-11"),
)
NEW_USER_WINDOWS = (
    DateWindow.between("2026-01-11", "2026-01-21"),
    DateWindow.between("2026-01-21", "2026-02-10"),
    DateWindow.between("2026-01-01", "2026-01-11"),
)

# Run windows whose boundaries fall within cohort weeks.
RETENTION_WINDOWS = (
    DateWindow.between("2026-01-01", "2026-01-14"),
    DateWindow.between("2026-01-15", "2026-01-28"),
    DateWindow.between("2026-01-29", "2026-02-04"),
    DateWindow.between("2026-02-05", "2026-02-10"),
)


def merge_staged_events(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Batch events by load time and upsert each batch by event id, so that corrections replace existing rows."""
    raw = Tables.open(spark, data_dir, run)["raw_events"]
    warehouse = Warehouse.at(spark, output)
    for batch_number, (start, end) in enumerate(
        pairwise((None, *cutoffs, None)), start=1
    ):
        batch = raw.filter(F.col("loaded_at") >= start) if start else raw
        batch = batch.filter(F.col("loaded_at") < end) if end else batch
        merges.merge_event_delivery(warehouse, batch, run.window, batch_number)
    return merges.events_by_id(warehouse).read()


def merge_subscriptions(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[DateWindow] = SUBSCRIPTION_WINDOWS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest record per subscription and user. Windows may be processed in any order."""
    raw = read_input(spark, data_dir, "raw_subscriptions")
    warehouse = Warehouse.at(spark, output)
    for window in windows:
        merges.merge_subscription_records(
            warehouse, staging.clean_subscriptions(raw, window)
        )
    return merges.current_subscriptions(warehouse).read()


def merge_marketing_spend(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Merge restated spend files in arrival order, keeping both the original and final amounts."""
    warehouse = Warehouse.at(spark, output)
    merges.initialize_spend(
        warehouse, Tables.open(spark, data_dir, run)["stage_marketing_spend"]
    )
    valid_rows = filter_valid(
        parse_spend_files(read_input(spark, data_dir, "spend_files"))
    )
    spend = staging.stage_marketing_spend(
        valid_rows, run.window, run.run_date, per=["file_id"]
    )
    return merges.merge_spend_files(warehouse, spend).read()


def insert_new_users(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[DateWindow] = NEW_USER_WINDOWS,
    output: str | None = None,
) -> DataFrame:
    """Upsert first active dates, tracking when each user was inserted and whose date was moved earlier."""
    warehouse = Warehouse.at(spark, output)
    for run_number, window in enumerate(windows, start=1):
        merges.merge_new_users(
            warehouse,
            Tables.open(spark, data_dir, Run(window))["stage_events"],
            run_number,
        )
    return merges.first_event_audit(warehouse).read()


def retention_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[DateWindow] = RETENTION_WINDOWS,
    output: str | None = None,
) -> DataFrame:
    """Merge cohort retention incrementally and return a snapshot per run, flagging the rewritten cohorts."""
    warehouse = Warehouse.at(spark, output)
    events = Tables.open(spark, data_dir, Run(DateWindow.spanning(windows)))[
        "stage_events"
    ]
    daily_events = materialize(compact_daily_events(events), "user-days")
    snapshots = []
    for run_number, window in enumerate(windows, start=1):
        rewritten = merges.merge_retention(
            warehouse, daily_events.filter(F.col("event_date") <= window.last), window
        )
        retention = warehouse.model("weekly_cohort_retention").read()
        snapshot = retention.select(
            F.lit(run_number).alias("run_number"),
            "*",
            F.col("cohort_week").isin(sorted(rewritten)).alias("rewritten"),
        )
        snapshots.append(materialize(snapshot, "retention"))
    return reduce(DataFrame.union, snapshots)
