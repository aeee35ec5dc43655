"""Deterministic, size-limited sampling for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.llm.batches import select_texts_with_id
from revloom.sources.literals import create_local_df

MAX_LABELS = 1_000


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Sample up to ``max_rows`` untruncated texts and their labels, with at most ``max_bytes`` of text in total.

    ``labels`` must have ``doc_id`` and ``label`` columns; rows with a null in either are dropped.
    Examples are deduplicated by text and label. If ``balanced`` is true, all labels are sampled about
    equally. Otherwise, the label distribution is preserved.
    """
    label_by_id = _sample_labels(
        labels.select("doc_id", "label").dropna(), max_rows, balanced
    )
    sizes = dict(
        _select_texts_by_id(docs, label_by_id)
        .groupBy("doc_id")
        .agg(F.sum(F.length("text")))
        .collect()
    )
    selected_ids, remaining_bytes = [], max_bytes
    for doc_id in label_by_id:
        if doc_id in sizes and sizes[doc_id] <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= sizes[doc_id]
    rows = sorted(_select_texts_by_id(docs, selected_ids).distinct().collect())
    examples = dict.fromkeys((bytes(row.text), label_by_id[row.doc_id]) for row in rows)
    return pa.array([text for text, _ in examples], pa.binary()), [
        label for _, label in examples
    ]


def _sample_labels(labels: DataFrame, max_rows: int, balanced: bool) -> dict:
    """Return a mapping from sampled ``doc_id`` to label, in sampling order."""
    counts = labels.groupBy("label").count()
    per_label = counts.limit(MAX_LABELS + 1).collect()
    if len(per_label) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    if balanced:
        strata = labels.join(
            F.broadcast(
                create_local_df(labels.sparkSession, per_label, counts.schema.toDDL())
            ),
            "label",
        )
    else:
        strata = labels.withColumn("count", F.lit(sum(count for _, count in per_label)))
    expected_rank = uniform("doc_id") * F.col("count")
    sampled = (
        strata.filter(expected_rank < 2 * max_rows)
        .orderBy(expected_rank, "doc_id", "label")
        .limit(max_rows)
    )
    return {row.doc_id: row.label for row in sampled.collect()}


def _select_texts_by_id(docs: DataFrame, ids) -> DataFrame:
    ids_df = create_local_df(
        docs.sparkSession, [(doc_id,) for doc_id in ids], "doc_id long"
    )
    return select_texts_with_id(
        docs.select("doc_id", "text").join(F.broadcast(ids_df), "doc_id", "semi")
    )
