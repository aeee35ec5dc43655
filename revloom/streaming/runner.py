"""Helpers for creating streaming sources and running checkpointed queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from revloom.plans.warehouse import Warehouse
from revloom.sources.bronze import SCHEMAS


def stream_source(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Stream Parquet files from a directory using the source's declared schema."""
    return spark.readStream.schema(SCHEMAS[source]).parquet(path)


def checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{job_name}"
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    return (
        checkpointed_writer(stream, warehouse, job_name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers sequentially, each processing all data available since its last run and then stopping."""
    for writer in writers:
        writer.trigger(availableNow=True).start().awaitTermination()
