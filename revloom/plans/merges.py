"""Keyed upserts for tables where a later batch may update a row or move it to another partition.

Each merge computes the changed rows and passes them to ``Table.upsert``. Merges are idempotent:
applying the same input twice in a row has no further effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.models.retention import affected_cohort_window, compute_cohort_retention
from revloom.models.staging import EVENT_TIEBREAKERS, clean_events
from revloom.models.subscriptions import (
    SUBSCRIPTION_KEY,
    current_records,
    latest_record_order,
)
from revloom.models.users import users_first_event
from revloom.operators.dedupe import keep_first_per_key, latest_first
from revloom.period import DateWindow
from revloom.plans.catalog import STAGE_EVENTS, STAGE_SUBSCRIPTIONS
from revloom.plans.warehouse import Warehouse
from revloom.sources.tables import WriteDistribution, Partition, Summariser, Table

_SPEND_KEY = ["spend_date", "channel"]


def events_by_id(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "silver", "events_by_id", f"{STAGE_EVENTS.columns}, delivery int", "event_date"
    )


def merge_event_delivery(
    warehouse: Warehouse, raw_events: DataFrame, window: DateWindow, delivery_id: int
) -> Table:
    """Upsert a batch of raw events by ``event_id``, replacing each stored row with the batch's latest.

    The sort order ends with the staging tiebreakers, so a single aggregation both deduplicates and picks the latest row.
    """
    table = events_by_id(warehouse)
    order = [latest_first("o_ts"), "user_id", "event_type", *EVENT_TIEBREAKERS]
    latest = keep_first_per_key(clean_events(raw_events, window), ["event_id"], order)
    table.upsert(latest.withColumn("delivery", F.lit(delivery_id)), ["event_id"])
    return table


def current_subscriptions(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "silver", "current_subscriptions", STAGE_SUBSCRIPTIONS.columns, "event_date"
    )


def merge_subscription_records(
    warehouse: Warehouse, records: DataFrame, summarise: Summariser | None = None
) -> Table:
    """Upsert the latest record for each subscription. The result is independent of merge order."""
    table = current_subscriptions(warehouse)
    table.upsert_better(
        current_records(records), SUBSCRIPTION_KEY, latest_record_order(), summarise
    )
    return table


def restated_spend(warehouse: Warehouse) -> Table:
    columns = "spend_date date, channel string, spend double, original_spend double, file_id bigint"
    return warehouse.table(
        "silver",
        "restated_spend",
        columns,
        "spend_date",
        layout=WriteDistribution.SUMMARY,
    )


def initialize_spend(warehouse: Warehouse, spend: DataFrame) -> Table:
    """Initialize the restated spend table from staged spend, copying each value to ``original_spend``."""
    table = restated_spend(warehouse)
    table.replace(
        spend.withColumns({"original_spend": F.col("spend"), "file_id": F.lit(None)})
    )
    return table


def merge_spend_files(warehouse: Warehouse, spend: DataFrame) -> Table:
    """Upsert staged spend from any number of files. New values overwrite stored ones even if they are lower.

    For each date and channel the highest ``file_id`` takes precedence, as if the files were merged sequentially.
    """
    table = restated_spend(warehouse)
    latest = spend.groupBy(*_SPEND_KEY).agg(
        F.max("file_id").alias("file_id"), F.max_by("spend", "file_id").alias("spend")
    )
    table.upsert(
        table.look_up(latest, _SPEND_KEY, original_spend=F.col("original_spend")),
        _SPEND_KEY,
    )
    return table


def first_event_audit(warehouse: Warehouse) -> Table:
    columns = (
        "user_id string, first_event_date date, inserted_run int, was_lowered boolean"
    )
    return warehouse.table("silver", "first_event_audit", columns, "first_event_date")


def merge_new_users(warehouse: Warehouse, events: DataFrame, run_number: int) -> Table:
    """Insert new users and backdate first event dates, recording the inserting run and flagging backdated rows."""
    table = first_event_audit(warehouse)
    users = table.look_up(
        users_first_event(events),
        ["user_id"],
        stored_date=F.col("first_event_date"),
        stored_run=F.col("inserted_run"),
    )
    is_existing = F.col("stored_date").isNotNull()
    changes = users.filter(
        ~is_existing | (F.col("first_event_date") < F.col("stored_date"))
    ).withColumns(
        {
            "inserted_run": F.coalesce("stored_run", F.lit(run_number)),
            "was_lowered": is_existing,
        }
    )
    table.upsert(changes, ["user_id"])
    return table


def merge_retention(
    warehouse: Warehouse, events: DataFrame, window: DateWindow
) -> set[Partition]:
    """Rewrite the cohorts affected by ``window`` from the full ``events`` history and return their partitions."""
    cohort_window = affected_cohort_window(window)
    return warehouse.model("weekly_cohort_retention").merge_window(
        compute_cohort_retention(events, cohort_window), cohort_window
    )
