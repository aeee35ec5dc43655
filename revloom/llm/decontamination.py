"""Benchmark decontamination: find training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.llm.phrase_index import build_index, indexed_documents, search
from revloom.sources.scratch import temporary_folder


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and their word ``spans``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word counts as a hit if it falls within a match of
    any window of an item, as defined by ``phrase_index.search``.

    Texts of any length are searched in full, and null texts have no words. Duplicate items count once, and
    an item with a null id produces hits but is not listed. Duplicate documents produce duplicate rows, and
    documents with a null id are dropped. Other columns are ignored, regardless of name. An empty corpus
    returns no rows, and an empty benchmark produces no hits.
    """
    index = build_index(docs)
    hits = (
        search(index, benchmark, window_words, slop)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
    )
    spans = F.coalesce("spans", F.array())
    return (
        indexed_documents(index)
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(spans).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows with a null id or a hit as defined by ``find_contamination``. Other rows are unchanged."""
    with temporary_folder(docs.sparkSession, "index") as path:
        contaminated_ids = (
            search(build_index(docs, path), benchmark, window_words, slop)
            .select("doc_id")
            .distinct()
        )
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    return rows.join(contaminated_ids, "doc_id", "anti").select("row.*")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def make_accumulator(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"),
            max_end.cast("long").alias("reached"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        return make_accumulator(
            acc["words"] + max_end - F.greatest(acc["reached"], span["start"]), max_end
        )

    return F.aggregate(
        spans,
        make_accumulator(F.lit(0), F.lit(0)),
        merge_span,
        lambda acc: acc["words"],
    )
