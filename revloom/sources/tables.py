"""A Parquet table abstraction with append, overwrite and upsert operations.

Tables are plain partitioned directories that any Parquet reader can open. All writes go through
Spark's own writer, which commits files only after every task has succeeded. All operations except
appends are idempotent. A table supports only one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from revloom.operators.dedupe import Order, sort_key_fields
from revloom.operators.joins import prefilter_by_keys
from revloom.period import DateWindow
from revloom.sources import folders
from revloom.sources.scratch import cached, materialize

Partition = date | int
# Callback that receives the full new contents of the partitions about to be written, and their partition values.
Summariser = Callable[[DataFrame, set[Partition]], object]

_STORED_PARTITION = "_stored_in"
_FEW_PARTITIONS = 3


class WriteDistribution(Enum):
    """How rows are distributed across tasks before a write, to limit the number of files per partition."""

    # Rebalance by data size: large partitions are split across tasks, and small ones are coalesced.
    BALANCED = auto()
    # An upstream shuffle has already sized the tasks. Rebalancing is skipped when the write targets only
    # a few partitions, which saves the daily run a second shuffle.
    SHUFFLED = auto()
    # Each partition holds a few aggregated rows, regardless of input size.
    SUMMARY = auto()
    # No shuffle: the rows were already repartitioned upstream, before a fan-out.
    AS_GIVEN = auto()


def distinct_partitions(rows: DataFrame, *partition_cols: str) -> set[Partition]:
    """Collect the distinct non-null partition values: one per day or bucket, regardless of row count."""
    distinct_rows = rows.select(*partition_cols).distinct().collect()
    return {value for row in distinct_rows for value in row if value is not None}


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path`` with the DDL schema ``columns``, optionally partitioned by a date or integer.

    Files are sorted by ``cluster_by``, so that filters on that column can skip most Parquet pages.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: str | None = None
    layout: WriteDistribution = WriteDistribution.BALANCED
    cluster_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def partitions(self) -> list[Partition]:
        """Return the existing partition values in ascending order."""
        prefix = f"{self.partition_by}="
        is_date_partitioned = isinstance(
            self.schema[self.partition_by].dataType, DateType
        )
        parse = date.fromisoformat if is_date_partitioned else int
        names = folders.list_names(self.spark, self.path)
        return sorted(
            parse(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, listing files only in the partitions being read.

        A table that was never written reads as empty. Columns missing from older files read as null.
        """
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            existing_partitions = self.partitions()
            paths = [
                self._folder(partition)
                for partition in existing_partitions
                if partition in partitions
            ]
            if existing_partitions and len(paths) == len(existing_partitions):
                paths = [self.path]
        if not paths:
            null_df = self.spark.range(1).selectExpr(
                *(f"null as {name}" for name in self.schema.names)
            )
            return self._typed(null_df).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which are fully materialized before any existing data is deleted."""
        if self.exists():
            rows = materialize(self._typed(rows), "replacement")
        self._write(self._arranged(rows), "overwrite", "static")

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(self._arranged(rows), "append", "static")

    def append_to_partitions(self, rows: DataFrame) -> set[Partition]:
        """Like ``append``, but return the partitions that were written to."""
        return self._fill(self._arranged(rows), "append", "static")

    def merge_window(self, rows: DataFrame, window: DateWindow) -> set[Partition]:
        """Merge the complete data for a date window into a table whose key includes the date.

        Within the window, new keys are inserted, existing keys are updated, and keys absent from ``rows``
        are deleted. This is equivalent to overwriting the window's partitions, so existing rows are not read.
        """
        return self.replace_partitions(
            rows.filter(window.covers(self.partition_by)), window.days()
        )

    def replace_partitions(
        self, rows: DataFrame, scope: Collection[Partition] = ()
    ) -> set[Partition]:
        """Overwrite the partitions in ``rows``, truncate the rest of ``scope``, and return the written partitions."""
        existing_partitions = set(self.partitions()).intersection(scope)
        written_partitions = self._fill(
            self._arranged(rows, scope), "overwrite", "dynamic"
        )
        for partition in existing_partitions - written_partitions:
            empty_df = self.read(()).drop(self.partition_by)
            empty_df.write.mode("overwrite").parquet(self._folder(partition))
        return written_partitions

    def look_up(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        row_count: int | None = None,
        **exprs: Column,
    ) -> DataFrame:
        """Left join ``rows`` to the table on ``key_cols``, adding ``exprs`` from the matching row, or null if none.

        The result includes the matching row's partition, which saves ``upsert`` a second lookup. If
        ``row_count`` is small, only the matching table rows are shuffled.
        """
        lookup_exprs = {_STORED_PARTITION: F.col(self.partition_by)} | exprs
        existing = self.read().select(
            *key_cols, *(expr.alias(name) for name, expr in lookup_exprs.items())
        )
        return rows.join(
            (
                existing
                if row_count is None
                else prefilter_by_keys(existing, rows, key_cols, row_count)
            ),
            list(key_cols),
            "left",
        )

    def upsert(
        self,
        changes: DataFrame,
        key_cols: Sequence[str],
        summarise: Summariser | None = None,
    ) -> None:
        """Insert each row of ``changes``, replacing any existing row with the same key.

        ``changes`` must have one row per key. An existing row in a different partition is deleted from
        it. Only affected partitions are rewritten. ``summarise`` runs on them before the write, so the
        summary is already up to date if a retry finds nothing left to change.
        """
        existing_partitions = set(self.partitions())
        if not existing_partitions and not summarise:
            self.replace_partitions(changes)
            return
        old_partition_cols = (
            [_STORED_PARTITION] if _STORED_PARTITION in changes.columns else []
        )
        with cached(self._typed(changes, *old_partition_cols)) as changes:
            affected_partitions = distinct_partitions(
                changes, self.partition_by, *old_partition_cols
            )
            if not affected_partitions:
                return
            if not old_partition_cols and self.partition_by not in key_cols:
                moved_rows = self.read(existing_partitions - affected_partitions).join(
                    changes, list(key_cols), "left_semi"
                )
                affected_partitions |= distinct_partitions(
                    moved_rows, self.partition_by
                )
            unchanged_rows = self.read(affected_partitions).join(
                changes, list(key_cols), "left_anti"
            )
            merged = unchanged_rows.unionByName(changes.drop(_STORED_PARTITION))
            if summarise:
                summarise(merged, affected_partitions)
            self.replace_partitions(merged, affected_partitions)

    def upsert_better(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        order_by: Order,
        summarise: Summariser | None = None,
    ) -> None:
        """Like ``upsert``, but replace an existing row only if the new row sorts before it by ``order_by``."""
        if not self.partitions():
            self.upsert(rows, key_cols, summarise)
            return
        sort_key = F.struct(*sort_key_fields(order_by))
        with cached(rows):
            joined = self.look_up(rows, key_cols, rows.count(), _to_beat=sort_key)
            self.upsert(
                joined.filter(
                    F.col("_to_beat").isNull() | (sort_key < F.col("_to_beat"))
                ),
                key_cols,
                summarise,
            )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.partition_by}={partition}"

    def _typed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        casts = (
            f"cast({field.name} as {field.dataType.simpleString()}) as {field.name}"
            for field in self.schema
        )
        return rows.selectExpr(*casts, *extra_cols)

    def _arranged(
        self, rows: DataFrame, scope: Collection[Partition] = ()
    ) -> DataFrame:
        rows = self._typed(rows)
        if self.partition_by is None or self.layout is WriteDistribution.AS_GIVEN:
            return rows
        if (
            self.layout is WriteDistribution.SHUFFLED
            and 0 < len(scope) <= _FEW_PARTITIONS
        ):
            return rows
        if self.layout is WriteDistribution.SUMMARY:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism,
                F.xxhash64(self.partition_by),
            )
        return rows.hint("rebalance", self.partition_by)

    def _fill(self, rows: DataFrame, mode: str, overwrite_mode: str) -> set[Partition]:
        observation = Observation()
        self._write(
            rows.observe(observation, F.collect_set(self.partition_by).alias("filled")),
            mode,
            overwrite_mode,
        )
        return set(observation.get["filled"])

    def _write(self, rows: DataFrame, mode: str, overwrite_mode: str) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, self.cluster_by)
        # A unique attempt ID prevents this write from committing files left behind by a killed job.
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        rows.write.mode(mode).options(**options).partitionBy(partition_cols).parquet(
            self.path
        )
