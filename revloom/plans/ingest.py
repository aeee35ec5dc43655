"""Ingest source files into the bronze layer."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.period import DateWindow
from revloom.plans.warehouse import Warehouse
from revloom.session import map_in_parallel
from revloom.sources import folders, records
from revloom.sources.bronze import BRONZE_DAY, bronze_day
from revloom.sources.deliveries import read_files, read_lines, read_lines_after_header
from revloom.sources.scratch import materialize
from revloom.sources.tables import Table, distinct_partitions

PARSERS = {
    "raw_events": records.parse_event_lines,
    "raw_subscriptions": records.parse_subscription_files,
    "marketing_spend": records.parse_spend_files,
    "currency_rates": records.parse_rate_files,
}

# Each load's markers are stored under its timestamp, in order: begun, the date ranges written, complete.
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"
_BEGUN, _COMPLETE = "begun", "complete"


def read_delivery(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read a source's files under ``path`` into the format that ``load`` expects.

    Line-delimited files are read line by line, so large files can be split across tasks.
    """
    if source not in PARSERS:
        raise ValueError(f"unknown source {source!r}; choose from {list(PARSERS)}")
    if source == "raw_events":
        return read_lines(spark, path)
    if source != "raw_subscriptions":
        line_with_empty_header = F.concat(F.lit("\n"), "raw_line").alias("file_text")
        return read_lines_after_header(spark, path).select(
            "file_name", line_with_empty_header
        )
    is_ndjson = F.col("file_name").endswith(".ndjson")
    lines = (
        read_lines(spark, path)
        .filter(is_ndjson)
        .withColumnRenamed("raw_line", "file_text")
    )
    return read_files(spark, path).filter(~is_ndjson).unionByName(lines)


def _ensure_min_partitions(raw_df: DataFrame) -> DataFrame:
    """Repartition input that has fewer partitions than cores, since parsing costs more than shuffling the text."""
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    return (
        raw_df.repartition(parallelism)
        if raw_df.rdd.getNumPartitions() < parallelism
        else raw_df
    )


def load(
    warehouse: Warehouse,
    source: str,
    raw_df: DataFrame,
    append: bool = False,
    added_fields: Sequence[str] = (),
    load_number: int | None = None,
) -> Table:
    """Parse raw input into the source's bronze table, overwriting it unless ``append`` is set.

    Corrupt records are flagged and stored, so they can be counted but are excluded from the models. Event
    loads may extend the schema with ``added_fields``, which persist for later loads, and any load may be
    tagged with a ``load_number``. Existing files are not rewritten and return null for those columns. A
    failed load leaves existing rows unchanged.
    """
    if added_fields and source != "raw_events":
        raise ValueError(f"only raw_events takes added fields, not {source}")
    warehouse.add_columns(source, dict.fromkeys(added_fields, "string"))
    warehouse.add_columns(source, {} if load_number is None else {"load_number": "int"})
    table = warehouse.bronze(source)
    now = datetime.now(UTC)
    rows = parse(warehouse, source, _ensure_min_partitions(raw_df))
    rows = rows.withColumns(
        {"loaded_at": F.lit(now), "load_number": F.lit(load_number)}
    )
    if table.partition_by is None:
        (table.append if append else table.replace)(rows)
        return table

    markers = warehouse.markers(f"loads/{source}/{now:{_TIMESTAMP_FORMAT}}")
    markers.add(_BEGUN)
    days = (
        table.append_to_partitions(rows)
        if append
        else table.replace_partitions(rows, table.partitions())
    )
    markers.add(*map(str, DateWindow.runs_of(days)), _COMPLETE)
    return table


def parse(warehouse: Warehouse, source: str, raw_df: DataFrame) -> DataFrame:
    """Parse raw input into records with the bronze partition date and any fields added to the source's schema."""
    if source == "raw_events":
        added_fields = [
            name
            for name, data_type in warehouse.added_columns(source).items()
            if data_type == "string"
        ]
        return records.parse_event_lines(raw_df, added_fields).withColumn(
            BRONZE_DAY, bronze_day(source)
        )
    return PARSERS[source](raw_df).withColumn(BRONZE_DAY, bronze_day(source))


def days_loaded_since(
    warehouse: Warehouse, source: str, since: datetime
) -> set[date] | None:
    """Return the dates written by loads at or after ``since``, or None if load markers are missing or incomplete."""
    timestamps = folders.list_names(
        warehouse.spark, warehouse.markers(f"loads/{source}").folder
    )
    loads = [
        warehouse.markers(f"loads/{source}/{ts}").read()
        for ts in timestamps
        if ts >= f"{since:{_TIMESTAMP_FORMAT}}"
    ]
    if not timestamps or any(markers[-1:] != [_COMPLETE] for markers in loads):
        return None
    return {
        day
        for markers in loads
        for date_range in markers[1:-1]
        for day in DateWindow.parse(date_range).days()
    }


def backfill_fields(warehouse: Warehouse, lines: DataFrame) -> set[date]:
    """Reparse previously loaded event files to backfill newly added fields, and return the affected dates.

    ``lines`` must contain the complete original files. Each file keeps its load metadata, and files that
    were never loaded are ignored, so no rows are added or lost and the backfill is idempotent.
    """
    table = warehouse.bronze("raw_events")
    metadata_columns = [
        name
        for name in table.schema.names
        if name in ("file_name", "loaded_at", "load_number")
    ]
    reparsed_rows = materialize(
        parse(
            warehouse,
            "raw_events",
            _ensure_min_partitions(lines.select("file_name", "raw_line")),
        ),
        "reread",
    )
    days = distinct_partitions(reparsed_rows, BRONZE_DAY)
    existing_rows = table.read(days)
    unchanged_rows = existing_rows.join(
        reparsed_rows.select("file_name").distinct(), "file_name", "left_anti"
    )
    table.replace_partitions(
        unchanged_rows.unionByName(
            reparsed_rows.join(
                existing_rows.select(*metadata_columns).distinct(), "file_name"
            )
        ),
        days,
    )
    return days


def load_all(
    warehouse: Warehouse, raw_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Load several sources in parallel and return the successfully parsed rows of each."""
    map_in_parallel(
        warehouse.spark,
        lambda source: load(warehouse, source, raw_dfs[source]),
        raw_dfs,
    )
    return {source: warehouse.source(source) for source in raw_dfs}
