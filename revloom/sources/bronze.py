"""Schemas, readers and schema validation for the raw inputs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.dates import OPEN_END, utc_date
from revloom.functions.parsing import parse_instant
from revloom.period import ALL_TIME

# Fields of the four sources. All of them arrive as strings.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "refers_to_event_id",
    "acquisition_channel",
    "event_type",
    "page",
    "schema_version",
    "amount",
    "currency",
    "tax",
    "event_time",
)
SUBSCRIPTION_FIELDS = (
    "subscription_id",
    "user_id",
    "plan_id",
    "price",
    "status",
    "currency",
    "start_date",
    "end_date",
    "created_at",
)
SPEND_FIELDS = ("spend_date", "channel", "spend")
RATE_FIELDS = ("rate_date", "from_currency", "to_currency", "rate")

SOURCE_FIELDS = {
    "raw_events": EVENT_FIELDS,
    "raw_subscriptions": SUBSCRIPTION_FIELDS,
    "marketing_spend": SPEND_FIELDS,
    "currency_rates": RATE_FIELDS,
}

# The event-time field of each source.
TIME_FIELDS = {
    "raw_events": "event_time",
    "raw_subscriptions": "created_at",
    "marketing_spend": "spend_date",
    "currency_rates": "rate_date",
}

# Incremental sources are partitioned by day on the BRONZE_DAY column.
INCREMENTAL_SOURCES = ("raw_events", "raw_subscriptions")
BRONZE_DAY = "bronze_day"


def bronze_day(source: str) -> Column:
    """Return the UTC partition date of a raw row. Unparseable timestamps map to 9999-12-31."""
    day = utc_date(parse_instant(TIME_FIELDS[source]))
    return F.greatest(F.least(day, F.lit(OPEN_END)), F.lit(ALL_TIME.first))


def string_columns_ddl(fields: Iterable[str]) -> str:
    return ", ".join(f"{field} string" for field in fields)


_WHOLE_FILE_SCHEMA = "file_id bigint, file_name string, file_text string"

# Bronze tables, followed by the landing tables for files that have not been ingested yet.
SCHEMAS = {
    "raw_events": f"{string_columns_ddl(EVENT_FIELDS)}, loaded_at timestamp",
    "raw_subscriptions": string_columns_ddl(SUBSCRIPTION_FIELDS),
    "marketing_spend": string_columns_ddl(SPEND_FIELDS),
    "currency_rates": string_columns_ddl(RATE_FIELDS),
    "event_lines": "line_id bigint, file_name string, raw_line string",
    "subscription_files": _WHOLE_FILE_SCHEMA,
    "spend_files": _WHOLE_FILE_SCHEMA,
    "rate_files": _WHOLE_FILE_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required bronze field is missing or is not a string."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCE_FIELDS
) -> dict[str, DataFrame]:
    """Read bronze tables with schemas inferred from their files, for validation by ``check_schemas``."""
    return {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in names}


def check_schemas(bronze_tables: Mapping[str, DataFrame]) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped field. Extra columns are allowed."""
    errors = []
    for name, df in bronze_tables.items():
        actual_types = dict(df.dtypes)
        errors += [
            f"{name}.{field} is {actual_types.get(field, 'missing')}"
            for field in SOURCE_FIELDS[name]
            if actual_types.get(field) != "string"
        ]
    if errors:
        raise SchemaError("expected text fields, but " + ", ".join(errors))
