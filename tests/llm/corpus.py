"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.sources.literals import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "Two Words",
    "12 345 !?",
    "  \u0085",
    "nul\x00inside and\x1cseparators",
    "ÉCOLE école İstanbul ẞ",
    "漢字かな交じり文、句読点。",
    "🙂🙂 — «…»",
    "<|endoftext|> it's  they'll\n\n  x ",
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row range run key content carried kept keep_id score lang_pred length piece ids rank share shard slot bucket "
    "task draw position fingerprint component_id node seed home spans start end license shingles label count a.b"
).split()


def words(count: int, seed: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(count: int, seed: int, vocabulary: int = 5_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def documents(spark, rows: Iterable[tuple], num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding each of ``CLASHING_COLUMNS`` with its name as its value."""
    df = create_local_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def as_bytes(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
