"""Clean and deduplicate streaming events into the silver tables that gold streams read.

Lateness is evaluated per row against the row's own load time. An event-time watermark cannot do
that: a single future-dated event caused by clock skew would advance it and drop valid rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revloom.functions.dates import HOUR, utc_date
from revloom.models.staging import EVENT_KEY, EVENT_TIEBREAKERS, clean_events
from revloom.operators.dedupe import keep_first_per_key
from revloom.period import ALL_TIME, DateWindow
from revloom.plans.catalog import STAGE_EVENTS
from revloom.plans.warehouse import Warehouse
from revloom.session import run_in_parallel
from revloom.sources import folders
from revloom.sources.scratch import cached
from revloom.sources.tables import Partition, Table
from revloom.streaming.gate import WindowBuffer, open_window_buffer
from revloom.streaming.runner import for_each_batch

ALLOWED_DELAY = 72 * HOUR

_COLUMNS = f"{STAGE_EVENTS.columns}, loaded_at timestamp"


@dataclass(frozen=True)
class EventFeed:
    """A silver events table that a stream appends to, optionally filtered by ``event_types``."""

    warehouse: Warehouse
    name: str = "live_events"
    event_types: tuple[str, ...] | None = None
    allowed_delay: int = ALLOWED_DELAY

    @classmethod
    def of_sales(cls, warehouse: Warehouse) -> EventFeed:
        """Create a feed for the small subset of events that the revenue jobs read."""
        return cls(warehouse, "live_sales_events", ("signup", "purchase", "refund"))

    @property
    def table(self) -> Table:
        return self.warehouse.table("silver", self.name, _COLUMNS, "event_date")

    @property
    def too_late(self) -> Table:
        """Cleaned events that exceeded the allowed delay. Their event dates need a backfill."""
        return self.warehouse.table(
            "silver",
            f"{self.name}_too_late",
            f"{_COLUMNS}, batch_id bigint",
            "batch_id",
        )

    def fill(self, raw_df: DataFrame, window: DateWindow) -> DataStreamWriter:
        """Append the first occurrence of each event to the table. Loads must arrive complete and in order.

        Events outside the window are buffered until the job starts with a window that covers them.
        """
        if self.event_types is not None:
            raw_df = raw_df.filter(F.col("event_type").isin(*self.event_types))
        events = clean_events(raw_df, ALL_TIME, carry=["loaded_at"])
        buffer = open_window_buffer(
            self.warehouse, self.name, events.schema, window, self._append_unseen
        )
        return for_each_batch(
            events, self.warehouse, self.name, partial(self._store, buffer)
        )

    def _store(self, buffer: WindowBuffer, events: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of cleaned events. The write is idempotent."""
        is_late = (
            F.unix_micros("loaded_at") - F.unix_micros("o_ts") > self.allowed_delay
        )
        with cached(events):
            run_in_parallel(
                self.warehouse.spark,
                lambda: self.too_late.replace_partitions(
                    events.filter(is_late).withColumn("batch_id", F.lit(batch_id))
                ),
                lambda: buffer.admit(events.filter(~is_late)),
            )

    def _append_unseen(self, events: DataFrame, days: Collection[Partition]) -> None:
        """Deduplicate against the table and append new events. The allowed delay limits the partitions scanned."""
        deduped_df = keep_first_per_key(
            events, EVENT_KEY, ["loaded_at", *EVENT_TIEBREAKERS]
        )
        existing_df = self.table.read(days)
        join_condition = [
            deduped_df[name].eqNullSafe(existing_df[name]) for name in EVENT_KEY
        ]
        self.table.append(deduped_df.join(existing_df, join_condition, "left_anti"))

    def follow(self) -> DataFrame:
        """Read the table as a stream of deduplicated events.

        ``event_date`` is derived from the timestamp rather than from partition directories, so a job can
        start before the table has any partitions.
        """
        spark, table = self.warehouse.spark, self.table
        folders.make_dirs(spark, table.path)
        reader = spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(table.path).withColumn("event_date", utc_date("o_ts"))
