"""Streaming ingestion of event files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revloom.plans.ingest import parse
from revloom.plans.warehouse import Warehouse
from revloom.streaming.runner import checkpointed_writer


def ingest_event_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that appends parsed events to bronze exactly once, using the file sink's commit log."""
    table = warehouse.bronze("raw_events")
    events = parse(warehouse, "raw_events", lines.select("file_name", "raw_line"))
    writer = checkpointed_writer(
        events.withColumn("loaded_at", F.current_timestamp()),
        warehouse,
        "ingest_event_lines",
    )
    return (
        writer.format("parquet")
        .partitionBy(table.partition_by)
        .option("path", table.path)
    )


def load_report(warehouse: Warehouse) -> DataFrame:
    """Count loaded rows, corrupt rows and rows with a missing ID per source file in the bronze event table."""
    is_corrupt = F.col("is_corrupt")
    is_missing_id = F.col("event_id").isNull() | F.col("user_id").isNull()
    return (
        warehouse.bronze("raw_events")
        .read()
        .groupBy("file_name")
        .agg(
            F.count_if(~is_corrupt).alias("loaded_rows"),
            F.count_if(is_corrupt).alias("corrupt_rows"),
            F.count_if(~is_corrupt & is_missing_id).alias("rows_without_ids"),
        )
    )
