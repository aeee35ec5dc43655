"""Parsers that turn raw JSON and CSV text into rows of string fields.

The parsers accept batch or streaming DataFrames and pass through the columns they do not parse. Malformed
input never raises an error: it produces one row with ``is_corrupt`` set to true and null fields.
"""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.sources.bronze import (
    EVENT_FIELDS,
    RATE_FIELDS,
    SPEND_FIELDS,
    SUBSCRIPTION_FIELDS,
    string_columns_ddl,
)

# Maps bronze column names to event feed field names where they differ.
_EVENT_FEED_NAMES = {"event_time": "timestamp"}

_CORRUPT = "_corrupt_record"
_PARTS, _END = (f"_{name}_{secrets.token_hex(8)}" for name in ("parts", "end"))
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_CSV = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT}

_NOT_BLANK = r"(?U)\S"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'
_JSON_ARRAY = r"\A\s*\["
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Java regexes do not support recursion, so the pattern for nested values is built level by level. Values
# nested beyond this depth keep their meaning, but are re-serialized by Spark.
_JSON_DEPTH = 64
_JSON_NESTED = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING}|{inner})*+[\]}}]',
    range(_JSON_DEPTH),
    "(?!)",
)
_JSON_MEMBER = rf"\G\s*+[{{,]\s*+({_JSON_STRING})\s*+:\s*+({_JSON_STRING}|{_JSON_NESTED}|[^\s,}}]++)"


def parse_event_lines(lines: DataFrame, added_fields: Sequence[str] = ()) -> DataFrame:
    """Parse one JSON event from each ``raw_line``, skipping blank lines."""
    field_mapping = {
        name: _EVENT_FEED_NAMES.get(name, name)
        for name in (*EVENT_FIELDS, *added_fields)
    }
    return _parse_json_records(
        lines, "raw_line", field_mapping, may_be_array=F.lit(False)
    )


def parse_subscription_files(files: DataFrame) -> DataFrame:
    """Parse subscription records from ``file_text``.

    ``*.ndjson`` files contain one object per line. Any other file is a single JSON document, either an
    object or an array of objects. No records are recovered from a malformed document.
    """
    is_ndjson = F.col("file_name").endswith(".ndjson")
    documents = F.when(is_ndjson, F.split("file_text", "\n")).otherwise(
        F.array("file_text")
    )
    documents_df = files.withColumn("file_text", F.explode(documents))
    field_mapping = {name: name for name in SUBSCRIPTION_FIELDS}
    return _parse_json_records(
        documents_df, "file_text", field_mapping, may_be_array=~is_ndjson
    )


def parse_spend_files(files: DataFrame) -> DataFrame:
    """Parse marketing spend from the CSV text in ``file_text``."""
    return _parse_csv_records(files, SPEND_FIELDS)


def parse_rate_files(files: DataFrame) -> DataFrame:
    """Parse exchange rates from the CSV text in ``file_text``."""
    return _parse_csv_records(files, RATE_FIELDS)


def filter_valid(records: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the ``is_corrupt`` flag."""
    return records.filter(~F.col("is_corrupt")).drop("is_corrupt")


def _parse_json_records(
    df: DataFrame, json_col: str, field_mapping: Mapping[str, str], may_be_array: Column
) -> DataFrame:
    """Parse JSON text into one row per object. ``field_mapping`` maps output columns to top-level keys.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an envelope with a random key and end sentinel that no producer can guess. The sentinel
    is only in its expected position if the text is exactly one complete value.
    """
    json_text = _quote_numbers(F.col(json_col), field_mapping.values())
    is_array = may_be_array & F.col(json_col).rlike(_JSON_ARRAY)
    json_array = F.when(is_array, json_text).otherwise(
        F.concat(F.lit("["), json_text, F.lit("]"))
    )
    envelope = F.concat(
        F.lit(f'{{"{_PARTS}":['), json_array, F.lit(f',[{{"{_END}":""}}]]}}')
    )
    record_ddl = string_columns_ddl(
        f"`{name}`" for name in (*field_mapping.values(), _END)
    )
    schema = f"{_PARTS} array<array<struct<{record_ddl}>>>, {_CORRUPT} string"
    parsed = df.filter(F.col(json_col).rlike(_NOT_BLANK)).withColumns(
        {"_is_array": is_array, "_parsed": F.from_json(envelope, schema, _STRICT_JSON)}
    )

    parts = F.col(f"_parsed.{_PARTS}")
    objects = F.get(parts, 0)
    is_valid = (
        F.col(f"_parsed.{_CORRUPT}").isNull()
        & (F.size(parts) == 2)
        & F.get(F.get(parts, 1), 0)[_END].isNotNull()
        & (F.col("_is_array") | (F.size(objects) == 1))
        & (F.array_size(F.array_compact(objects)) == F.size(objects))
    )
    verbatim = F.coalesce(
        _parse_objects_verbatim(
            F.col(json_col), field_mapping.values(), f"struct<{record_ddl}>"
        ),
        objects,
    )
    records = parsed.withColumn(
        "_record", F.explode(F.when(is_valid, verbatim).otherwise(F.array(F.lit(None))))
    )
    return records.select(
        *(name for name in df.columns if name != json_col),
        *(
            F.col("_record")[json_key].alias(name)
            for name, json_key in field_mapping.items()
        ),
        F.col("_record").isNull().alias("is_corrupt"),
    )


def _quote_numbers(json_text: Column, field_names: Iterable[str]) -> Column:
    """Quote the fields' numeric literals so that Spark does not normalize them, e.g. ``12.50`` to ``12.5``."""
    key_pattern = rf'[{{,]\s*"(?:{"|".join(field_names)})"\s*:\s*'
    return F.regexp_replace(
        json_text, rf"({key_pattern})({_JSON_NUMBER})(?=\s*[,}}])", '$1"$2"'
    )


def _parse_objects_verbatim(
    json_text: Column, field_names: Iterable[str], schema: str
) -> Column:
    """Parse the objects in well-formed JSON, preserving the original text of their values.

    Returns null unless the text has a nested value or an escape in a field name, where Spark would
    re-serialize the value. Each object is split into members and reparsed with its non-string values
    quoted, except for nulls.
    """

    def quote_member(name: Column, value: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        return F.concat_ws(
            ":",
            name,
            F.when(value.startswith('"') | (value == "null"), value).otherwise(quoted),
        )

    def reparse_object(raw_json: Column) -> Column:
        members = F.zip_with(
            *(
                F.regexp_extract_all(raw_json, F.lit(_JSON_MEMBER), group)
                for group in (1, 2)
            ),
            quote_member,
        )
        return F.from_json(
            F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")), schema
        )

    needs_reparse = json_text.rlike(
        rf'"(?:{"|".join(field_names)})"\s*:\s*[\[{{]|\\u00[^"]*+"\s*:'
    )
    objects = F.regexp_extract_all(
        F.regexp_replace(json_text, _JSON_ARRAY, ""), F.lit(_JSON_NESTED), 0
    )
    return F.when(
        needs_reparse & json_text.rlike(rf"\A\s*+{_JSON_NESTED}"),
        F.transform(objects, reparse_object),
    )


def _parse_csv_records(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse one row per non-empty line. Skipping the header also discards any byte order mark.

    The field count is validated first, because a line with thousands of fields would crash the parser.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    lines = files.select(
        *passthrough_cols,
        F.posexplode(F.split("file_text", r"\r?\n")).alias("_number", "_line"),
    )
    line = F.col("_line")
    has_expected_fields = line.rlike(rf"\A{','.join([_CSV_FIELD] * len(fields))}\z")
    record = F.from_csv(
        F.when(has_expected_fields, line), string_columns_ddl((*fields, _CORRUPT)), _CSV
    )
    records = lines.filter((F.col("_number") > 0) & (line != "")).select(
        *passthrough_cols, record.alias("_record")
    )
    is_valid = F.col("_record").isNotNull() & F.col("_record")[_CORRUPT].isNull()
    return records.select(
        *passthrough_cols,
        *(
            F.when(is_valid, F.nullif(F.col("_record")[name], F.lit(""))).alias(name)
            for name in fields
        ),
        (~is_valid).alias("is_corrupt"),
    )
