"""Exact daily counts of active and new users from events that may arrive out of order.

Events are accepted no matter how late they arrive, so history can never be evicted. It is stored in
two silver tables rather than in streaming state, which would grow unbounded on the executors.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revloom.models.staging import clean_events
from revloom.models.users import active_days, users_first_event
from revloom.period import ALL_TIME, DateWindow
from revloom.plans.catalog import USERS_FIRST_EVENT
from revloom.plans.warehouse import Warehouse
from revloom.session import run_in_parallel
from revloom.sources.tables import WriteDistribution, Partition, Table
from revloom.streaming.gate import open_window_buffer
from revloom.streaming.runner import for_each_batch


def daily_users(warehouse: Warehouse) -> Table:
    columns = "event_date date, active_users bigint, new_users bigint"
    return warehouse.table(
        "gold",
        "live_daily_users",
        columns,
        "event_date",
        layout=WriteDistribution.SUMMARY,
    )


def update_daily_users(
    raw_df: DataFrame, warehouse: Warehouse, window: DateWindow
) -> DataStreamWriter:
    """Incrementally update ``daily_users`` from a stream of raw events."""
    events = clean_events(raw_df, ALL_TIME).select("user_id", "event_date")
    buffer = open_window_buffer(
        warehouse,
        "daily_users",
        events.schema,
        window,
        partial(store_activity, warehouse),
    )
    return for_each_batch(
        events,
        warehouse,
        "daily_users",
        lambda batch, _: buffer.admit(active_days(batch)),
    )


def store_activity(
    warehouse: Warehouse, user_days: DataFrame, days: set[Partition]
) -> None:
    """Append new (user, date) pairs, upsert first event dates, and recompute counts for the affected dates.

    Replaying a batch is idempotent. A late event that predates a user's first event moves that user
    to the earlier date's new-user count.
    """
    activity = warehouse.table(
        "silver", "live_activity", "user_id string, event_date date", "event_date"
    )
    first_events = warehouse.table(
        "silver", "live_first_event", USERS_FIRST_EVENT.columns, "first_event_date"
    )
    counts = daily_users(warehouse)

    def recount(
        count_col: str, date_col: str, df: DataFrame, days: set[Partition]
    ) -> None:
        updates_df = df.groupBy(F.col(date_col).alias("event_date")).agg(
            F.count("*").alias(count_col)
        )
        counts.replace_partitions(
            counts.read(days)
            .drop(count_col)
            .join(updates_df, "event_date", "full")
            .fillna(0)
        )

    recount_new_users = partial(recount, "new_users", "first_event_date")
    run_in_parallel(
        warehouse.spark,
        lambda: activity.append(user_days.subtract(activity.read(days))),
        lambda: first_events.upsert_better(
            users_first_event(user_days),
            ["user_id"],
            ["first_event_date"],
            recount_new_users,
        ),
    )
    recount("active_users", "event_date", activity.read(days), days)
