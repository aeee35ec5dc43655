"""Warehouse storage layout and per-run table resolution."""

from __future__ import annotations

import copy
import logging
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.models.staging import stage_events
from revloom.models.users import is_signup
from revloom.period import RETENTION_WEEKS, DateWindow, Run
from revloom.plans.catalog import MODELS
from revloom.sources import folders
from revloom.sources.bronze import (
    BRONZE_DAY,
    INCREMENTAL_SOURCES,
    SOURCE_FIELDS,
    read_input,
    string_columns_ddl,
)
from revloom.sources.markers import MarkerLog
from revloom.sources.records import filter_valid
from revloom.sources.scratch import materialize, new_folder
from revloom.sources.tables import Table

log = logging.getLogger(__name__)

_COLUMN_NAME = re.compile("[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables laid out as ``<layer>/<table>``, with ``bronze``, ``silver`` and ``gold`` layers."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, or a new one in the shared scratch directory."""
        return cls(spark, root or new_folder(spark, "warehouse"))

    def is_built(self) -> bool:
        return folders.exists(self.spark, f"{self.root}/silver")

    def table(
        self,
        layer: str,
        name: str,
        columns: str,
        partition_by: str | None = None,
        **storage_options,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            columns,
            partition_by,
            **storage_options,
        )

    def markers(self, name: str) -> MarkerLog:
        return MarkerLog(self.spark, f"{self.root}/_markers/{name}")

    def built_through(self, name: str) -> date | None:
        """Return a model's build watermark. It cannot be inferred from partitions, since empty days have none."""
        watermarks = self.markers(f"built/{name}").read()
        return date.fromisoformat(watermarks[-1]) if watermarks else None

    def note_built(self, name: str, day: date, afresh: bool = False) -> None:
        """Advance the ``built_through`` watermark to ``day``. Only a full refresh (``afresh``) can move it back."""
        if afresh or day > (self.built_through(name) or date.min):
            self.markers(f"built/{name}").add(str(day))

    def added_columns(self, name: str) -> dict[str, str]:
        """Return the names and types of columns added to a source or model through schema evolution."""
        return dict(
            column.split("=") for column in self.markers(f"columns/{name}").read()
        )

    def add_columns(self, name: str, columns: Mapping[str, str]) -> None:
        """Permanently add columns to a source or model. Existing files are not rewritten and return null for them."""
        if not columns:
            return
        already_added = self.added_columns(name)
        existing_names = {
            column.lower()
            for column in (self.model if name in MODELS else self.bronze)(
                name
            ).schema.names
        }
        new_columns = [column for column in columns if column not in already_added]
        if invalid := [
            column
            for column in new_columns
            if column.lower() in existing_names or not _COLUMN_NAME.fullmatch(column)
        ]:
            raise ValueError(f"{name} cannot take columns named {invalid}")
        self.markers(f"columns/{name}").add(
            *(f"{column}={columns[column]}" for column in new_columns)
        )

    def with_lasting_settings(self, run: Run) -> Run:
        """Return ``run`` extended with the event fields and retention horizon persisted by earlier runs."""
        fields = dict.fromkeys((*self.added_columns("stage_events"), *run.added_fields))
        added_weeks = len(self.added_columns("weekly_cohort_retention"))
        horizon = max(
            run.retention_weeks, RETENTION_WEEKS + added_weeks if added_weeks else 0
        )
        return replace(run, added_fields=tuple(fields), retention_weeks=horizon)

    def model(self, name: str) -> Table:
        """Return the table for a silver or gold model."""
        model = MODELS[name]
        storage_options = {"layout": model.layout, "cluster_by": model.cluster_by}
        return self.table(
            model.layer,
            name,
            self._widened(name, model.columns),
            model.partition_by,
            **storage_options,
        )

    def bronze(self, name: str) -> Table:
        """Return a source's bronze table, including corrupt rows. Incremental sources are partitioned by day."""
        fields = string_columns_ddl(("file_name", *SOURCE_FIELDS[name]))
        columns = self._widened(
            name, f"{fields}, is_corrupt boolean, loaded_at timestamp"
        )
        if name in INCREMENTAL_SOURCES:
            return self.table(
                "bronze", name, f"{columns}, {BRONZE_DAY} date", BRONZE_DAY
            )
        return self.table("bronze", name, columns)

    def source(self, name: str, days: DateWindow | None = None) -> DataFrame:
        """Read the valid rows of a bronze table, pruning to ``days`` where possible to speed up file listing.

        A streaming sink is always read in full, because only its metadata log identifies the committed files.
        """
        if name not in SOURCE_FIELDS or not (table := self.bronze(name)).exists():
            raise FileNotFoundError(f"{name} has not been loaded into {self.root}")
        can_prune = (
            days
            and table.partition_by
            and not folders.exists(self.spark, f"{table.path}/_spark_metadata")
        )
        return filter_valid(table.read(set(days.days()) if can_prune else None)).drop(
            "file_name"
        )

    def create_views(self) -> None:
        """Register every loaded source and built model as a temporary view of the same name."""
        tables = {name: self.bronze(name) for name in SOURCE_FIELDS} | {
            name: self.model(name) for name in MODELS
        }
        for name, table in tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def _widened(self, name: str, columns: str) -> str:
        return ", ".join(
            [
                columns,
                *(
                    f"{column} {data_type}"
                    for column, data_type in self.added_columns(name).items()
                ),
            ]
        )


class Tables:
    """Resolves sources and models by name for a single run.

    Models listed in ``stored`` are read from the warehouse. The others are computed on the fly
    for the run's window, as part of the query plan that reads them. A ``fresh`` run carries over no prior state.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        run: Run,
        warehouse: Warehouse | None = None,
        stored: Collection[str] = (),
        fresh: bool = False,
    ):
        self.spark = spark
        self.run = warehouse.with_lasting_settings(run) if warehouse else run
        self._source = source
        self._warehouse = warehouse
        self._stored = stored
        self._fresh = fresh
        self._scoped = True
        self._opened: dict[tuple[str, DateWindow | None], DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, run: Run) -> Tables:
        """Use the stored tables if ``data_dir`` is a built warehouse, otherwise compute them from its input files."""
        warehouse = Warehouse(spark, data_dir)
        if warehouse.is_built():
            return cls(spark, warehouse.source, run, warehouse, MODELS)
        return cls(spark, partial(read_input, spark, data_dir), run)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a source, or a model restricted to the run's scope."""
        if name in MODELS:
            return self._model(
                name, MODELS[name].scope(self.run) if self._scoped else None
            )
        df = self._source(name)
        if name == "raw_events" and self.run.loaded_before is not None:
            return df.filter(F.col("loaded_at") < self.run.loaded_before)
        return df

    def unscoped(self) -> Tables:
        """Return a copy that reads models in full instead of restricting them to the run's dates."""
        unscoped_tables = copy.copy(self)
        unscoped_tables._scoped = False
        return unscoped_tables

    def is_stored(self, name: str) -> bool:
        return name in self._stored

    def whole(self, name: str) -> DataFrame:
        """Return all rows of a model, regardless of which run wrote them."""
        return self._model(name, None)

    def history(self, name: str) -> DataFrame:
        """Return a model's available history, up to and including the window's last day."""
        if not self.is_stored(name):
            return self[name]
        return self.whole(name).filter(
            F.col(MODELS[name].partition_by) <= self.run.window.last
        )

    def history_days(self, name: str) -> DateWindow:
        """Return the date range that ``history`` may cover."""
        partitions = (
            self._warehouse.model(name).partitions() if self.is_stored(name) else []
        )
        return DateWindow(
            min([self.run.window.first, *partitions]), self.run.window.last
        )

    def during(self, name: str, days: DateWindow) -> DataFrame:
        """Read the partitions of a model that fall within ``days``."""
        return self._model(name, days).filter(days.covers(MODELS[name].partition_by))

    def events(self, through: str, days: DateWindow | None = None) -> DataFrame:
        """Return staged event history, optionally limited to ``days``, with at least the columns up to ``through``."""
        if self.is_stored("stage_events"):
            return (
                self.during("stage_events", days)
                if days
                else self.history("stage_events")
            )
        events = stage_events(self["raw_events"], self.run.window, through)
        return events.filter(days.covers_instant("o_ts")) if days else events

    @cached_property
    def signup_events(self) -> DataFrame:
        """All known signups with their channel, regardless of which run staged them."""
        if self.is_stored("user_signups"):
            return self.whole("user_signups").withColumn("event_type", F.lit("signup"))
        events = (
            self.whole("stage_events")
            if self.is_stored("stage_events")
            else self.events(through="channel")
        )
        return events.filter(is_signup())

    @cached_property
    def calendar(self) -> DateWindow:
        """The ledger date range: the run's calendar if set, otherwise its window extended to cover the stored date spine."""
        if self.run.calendar or self._fresh or not self.is_stored("date_spine"):
            return self.run.ledger_days
        min_date, max_date = (
            self._warehouse.model("date_spine")
            .read()
            .agg(F.min("date_day"), F.max("date_day"))
            .first()
        )
        return (
            DateWindow.spanning([self.run.window, DateWindow(min_date, max_date)])
            if min_date
            else self.run.window
        )

    def share(self, name: str) -> None:
        """Materialize a model that is not stored, so downstream queries can reuse it without recomputation."""
        if not self.is_stored(name):
            self._opened[name, None] = materialize(self[name], name)

    def last_day_before_window(self, name: str) -> DataFrame | None:
        """Read the latest stored partition before the run's window, if there is one."""
        if self._fresh or not self.is_stored(name):
            return None
        table = self._warehouse.model(name)
        prior_days = [day for day in table.partitions() if day < self.run.window.first]
        if not prior_days:
            return None
        if (self.run.window.first - prior_days[-1]).days > 1:
            log.warning(
                "%s stops on %s, so the days until %s are left out",
                name,
                prior_days[-1],
                self.run.window.first,
            )
        return table.read(prior_days[-1:])

    def _model(self, name: str, days: DateWindow | None) -> DataFrame:
        cache_key = (name, days if self.is_stored(name) else None)
        if cache_key not in self._opened:
            self._opened[cache_key] = (
                self._read(name, days)
                if self.is_stored(name)
                else MODELS[name].rows(self)
            )
        return self._opened[cache_key]

    def _read(self, name: str, days: DateWindow | None) -> DataFrame:
        table = self._warehouse.model(name)
        if not table.exists():
            raise FileNotFoundError(
                f"{name} has not been built in {self._warehouse.root}"
            )
        return table.read(days and days.days())
