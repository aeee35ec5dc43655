"""Corpus queries with production settings. Each takes a Spark session and an input directory.

The directory contains ``documents.parquet``, plus ``labels.parquet`` or ``benchmark.parquet`` where needed.
Texts and token ids are reported as digests, which keeps the results small and easy to compare.
The ``sql`` directory has equivalent queries for the results that plain SQL can express.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.llm.decontamination import find_contamination
from revloom.llm.exact import find_exact_duplicates
from revloom.llm.language import fit_languages, identify_languages
from revloom.llm.licenses import scan_licenses
from revloom.llm.packing import split_into_pieces, pack_pieces
from revloom.llm.quality import fit_quality, score_quality
from revloom.llm.sharding import write_shards
from revloom.llm.simhash import find_near_duplicates
from revloom.llm.substrings import remove_duplicate_substrings
from revloom.llm.token_counts import length_histogram, length_profile
from revloom.llm.tokens import tokenizer_file
from revloom.sources.scratch import new_folder

SQL_FOLDER = Path(__file__).parent / "sql"

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
DEDUP_KEEP_STRATEGY = "largest"
REPEAT_WORDS = 35
BENCHMARK_WINDOW_WORDS = 10
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and the fraction of words in it, with 25% ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their positions."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained when used as the context limit."""
    return length_profile(
        length_histogram(read_table(spark, folder, "documents"), tokenizer_file())
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    pieces = split_into_pieces(
        docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, with 20% of labels ``held_out`` from training."""
    held_out = _is_held_out(folds=5, fold=0)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in duplicate substrings and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, choosing the largest id as the one to keep."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return find_exact_duplicates(
        read_table(spark, folder, "documents"),
        keep=DEDUP_KEEP_STRATEGY,
        text_sha256=digest,
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched item ids."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shuffled_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write shuffled documents to shards of equal row counts and return a manifest of the written rows."""
    written = write_shards(
        read_table(spark, folder, "documents"),
        output or new_folder(spark, "shards"),
        SHARDS,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")
