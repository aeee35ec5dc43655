"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Filter stages return retained rows unchanged and
preserve all input columns regardless of name. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.llm import queries
from revloom.llm.decontamination import drop_contaminated
from revloom.llm.exact import drop_exact_duplicates
from revloom.llm.language import fit_languages, filter_by_language_score
from revloom.llm.packing import pack_documents
from revloom.llm.simhash import drop_near_duplicates
from revloom.llm.tokens import tokenizer_file
from revloom.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in a language learned from the non-null ``lang`` labels.

    Documents whose text is null or has no letters are dropped. A null label alone does not exclude a document.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep=queries.DEDUP_KEEP_STRATEGY)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table in ``sf_dir`` or have a null id."""
    return drop_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW_WORDS,
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return one row per chunk with its sequence, offset, token ids and their checksum.

    Null or empty text is encoded as a single end-of-document token.
    """
    packed = pack_documents(
        docs, tokenizer_file(), queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``, storing each result below ``spark.checkpoint.dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
