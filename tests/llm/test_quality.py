import numpy as np
import pytest

from revloom.llm import queries
from revloom.llm.quality import fit_quality, score_quality
from revloom.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    prose,
    read_rows,
    words,
)


def shouted(count: int, seed: int) -> str:
    """Generate synthetic low-quality text by uppercasing each word and appending exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in words(count, seed))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(i, (prose if i % 3 else shouted)(40, i)) for i in range(90)]
    )
    labels = [
        *((i, int(i % 3 > 0)) for i in range(90)),
        (1, None),
        (None, 1),
        (2, 7),
        (900, 0),
    ]
    return fit_quality(docs, create_local_df(spark, labels, "doc_id long, quality int"))


@pytest.mark.parametrize(("size", "recall"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_predicts_quality_of_held_out_documents(spark, samples, size, recall):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(samples[size], "labels")
    }
    rows = queries.quality_scores(spark, samples[size]).collect()
    assert len(rows) == len(read_rows(samples[size], "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > recall


def test_subword_features_generalize_to_unseen_words(model):
    clean_score, corrupted_score = model.score(
        as_bytes(["w77777 w88888 w99999", "W77777!! W88888!! W99999!!"])
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_scores_long_text_without_truncation(model):
    (score,) = model.score(as_bytes([f"{prose(5_000, 1)} {shouted(100_000, 2)}"]))
    assert score < 0.1


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    results = score_quality(documents(spark, rows), model).collect()
    assert len(results) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "label" for row in results
    )
    assert (
        len({row.score for row in results if not (row.text or "").encode().split()})
        == 1
    )
    assert len({row.score for row in results if row.text == "x"}) == 1


def test_model_without_labels_returns_neutral_scores(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    untrained_model = fit_quality(
        docs, create_local_df(spark, [], "doc_id long, quality int")
    )
    assert [row.score for row in score_quality(docs, untrained_model).collect()] == [
        0.5,
        0.5,
    ]
    assert score_quality(docs.limit(0), untrained_model).collect() == []
