from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from revloom.llm import queries
from revloom.llm.chains import forward_backward
from revloom.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from revloom.llm.sampling import labelled_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents, prose, read_rows


@pytest.fixture(scope="module")
def model(spark, samples):
    return fit_languages(queries.read_table(spark, samples["sf0.001"], "documents"))


@pytest.fixture(scope="module")
def unseen(samples) -> dict[str, list[str]]:
    """Return alphabetic words for each language, taken from documents outside the training set."""
    texts = {
        row["lang"]: row["text"]
        for row in read_rows(samples["sf0.01"], "documents")
        if len(row["text"]) > 3_000
    }
    return {
        lang: [word for word in text.split() if word.isalpha()][40:]
        for lang, text in texts.items()
    }


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 3, 4, 9])
    scores = rng.normal(size=(9, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(bounds):
        paths = list(product(range(3), repeat=stop - start))
        weights = np.exp(
            [
                scores[range(start, stop), path].sum()
                + sum(transitions[edge] for edge in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[range(start, stop), path] += probability
            for edge in pairwise(path):
                transition_counts[edge] += probability

    messages = forward_backward(scores, transitions, bounds)
    assert messages.marginals() == pytest.approx(marginals, abs=1e-5)
    assert messages.expected_transitions(np.array([0, 1, 4, 5, 6, 7])) == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_predicts_language_of_held_out_documents(spark, samples):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(samples["sf0.01"], "documents")
    }
    rows = queries.document_languages(spark, samples["sf0.01"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_code_switched_text_is_labelled_word_by_word(model, unseen):
    text = " ".join(unseen["de"][:30] + unseen["fr"][:60] + unseen["es"][:20])
    languages, scores, spans = model.label(as_bytes([text]))
    (doc_spans,) = spans.to_pylist()
    assert [span["lang"] for span in doc_spans] == ["de", "fr", "es"]
    assert [span["end"] for span in doc_spans] == pytest.approx([30, 90, 110], abs=2)
    assert (languages.to_pylist(), scores[0]) == (
        ["fr"],
        pytest.approx(60 / 110, abs=0.05),
    )


def test_learned_transitions_favour_same_language(model):
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_handles_edge_case_rows(spark, model, unseen):
    late_switch = " ".join(unseen["en"][:100] * 100 + unseen["fr"][:100] * 400)
    rows = [*enumerate([*EDGE_CASE_TEXTS, late_switch]), (None, "x"), (3, "x")]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.score == 0)
        )
        assert row["a.b"] == "a.b"
    assert [row.lang_pred for row in predictions if row.text == late_switch] == ["fr"]

    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.dtypes == docs.dtypes
    assert [row.score for row in filtered_df.collect()] == ["score"] * sum(
        row.lang_pred != "und" for row in predictions
    )


@pytest.mark.parametrize(("label", "expected"), [(None, "und"), ("xx", "xx")])
def test_fits_with_zero_or_one_language(spark, label, expected):
    docs = documents(spark, [(1, "some words"), (2, None)]).withColumn(
        "lang", F.lit(label).cast("string")
    )
    fitted_model = fit_languages(docs)
    assert dict(
        identify_languages(docs, fitted_model).select("doc_id", "lang_pred").collect()
    ) == {1: expected, 2: "und"}
    assert identify_languages(docs.limit(0), fitted_model).collect() == []


def test_sampling_respects_limits_and_includes_rare_labels(spark):
    docs = documents(spark, [(i, prose(20, i)) for i in range(600)])
    labels = docs.select(
        "doc_id",
        F.when(F.col("doc_id") < 12, "rare").otherwise("common").alias("label"),
    )
    texts, sampled_labels = labelled_sample(
        docs, labels, max_rows=30, max_bytes=10**6, balanced=True
    )
    assert len(texts) == 30 and sampled_labels.count("rare") >= 10
    texts, _ = labelled_sample(docs, labels, max_rows=30, max_bytes=1_000)
    assert 800 < sum(map(len, texts.to_pylist())) <= 1_000
