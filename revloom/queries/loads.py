"""Ingestion of source files into bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.plans import ingest
from revloom.plans.warehouse import Warehouse
from revloom.sources.bronze import BRONZE_DAY, EVENT_FIELDS, read_input
from revloom.sources.records import filter_valid

# Maps each bronze source to the input table that holds its raw files.
DELIVERIES = {
    "raw_events": "event_lines",
    "raw_subscriptions": "subscription_files",
    "marketing_spend": "spend_files",
    "currency_rates": "rate_files",
}

# The first file ingested with the evolved event schema, and the fields that schema adds.
FIRST_WIDER_FILE = "events-2026-01-28"
ADDED_FIELDS = ("device", "campaign")


def _load(
    spark: SparkSession, data_dir: str, source: str, output: str | None
) -> DataFrame:
    batch = read_input(spark, data_dir, DELIVERIES[source])
    return (
        ingest.load(Warehouse.at(spark, output), source, batch)
        .read()
        .drop("loaded_at", BRONZE_DAY)
    )


def ingest_event_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load newline-delimited JSON events into bronze, flagging malformed lines."""
    return _load(spark, data_dir, "raw_events", output)


def ingest_subscription_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load subscriptions into bronze from JSON documents or newline-delimited JSON."""
    return _load(spark, data_dir, "raw_subscriptions", output)


def load_spend_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load marketing spend CSV files into bronze, flagging lines with the wrong number of fields."""
    return _load(spark, data_dir, "marketing_spend", output)


def load_rate_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exchange rate CSV files into bronze, handling byte order marks and different line endings."""
    return _load(spark, data_dir, "currency_rates", output)


def evolve_event_schema(
    spark: SparkSession,
    data_dir: str,
    first_wider_file: str = FIRST_WIDER_FILE,
    added_fields: tuple[str, ...] = ADDED_FIELDS,
    output: str | None = None,
) -> DataFrame:
    """Load two event batches, the second with added fields, and return the valid rows with the merged schema."""
    warehouse = Warehouse.at(spark, output)
    lines = read_input(spark, data_dir, "event_lines")
    uses_old_schema = F.col("file_name") < first_wider_file
    ingest.load(warehouse, "raw_events", lines.filter(uses_old_schema), load_number=1)
    table = ingest.load(
        warehouse,
        "raw_events",
        lines.filter(~uses_old_schema),
        append=True,
        added_fields=added_fields,
        load_number=2,
    )
    return filter_valid(table.read()).select(
        *EVENT_FIELDS, *added_fields, "load_number"
    )
