"""Helpers for running NumPy and Arrow code over documents in size-bounded batches."""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revloom.llm.arrays import bounded_slices

CHUNK_BYTES = 4 << 20
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes. Nulls become empty, and malformed sequences become U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).cast("binary").alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, dropping rows with a null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes()
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema_ddl: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF returning a ``schema_ddl`` struct. No other column leaves the JVM."""
    _configure_workers(spark)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                _to_record_batch(func(texts[chunk]), arrow_schema)
                for chunk in chunk_slices(texts)
            ]
            yield pa.concat_batches(results).to_struct_array()
        _release_memory()

    # The UDF is deterministic, but marking it otherwise stops the optimizer from duplicating it in downstream filters.
    return F.arrow_udf(apply, spark_schema).asNondeterministic()(text_bytes())


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once and replacing columns with the same names."""
    temp_column = field_names[0]
    return df.withColumn(temp_column, struct).withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    _configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(result, arrow_schema) for result in func(batches))
        _release_memory()

    return df.mapInArrow(apply, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows, each holding a few megabytes of the binary ``text`` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield func(batch[chunk])

    return map_batches(df, apply, schema_ddl)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of at most ``CHUNK_BYTES``. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def _release_memory() -> None:
    """Release unused memory to the OS, since a worker outlives its task and may sit idle while others are busy."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _configure_workers(spark: SparkSession) -> None:
    """Default to small Arrow batches if unset, since both the JVM and Python hold several copies of each."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Add the checkout to the workers' ``PYTHONPATH`` so they can import this package without installing it."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
