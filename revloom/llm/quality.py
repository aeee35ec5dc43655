"""A fastText-style quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to learned embeddings. Each document's embeddings
are mean-pooled and passed to a softmax classifier, as in Joulin et al., "Bag of Tricks for Efficient
Text Classification" (2016). Case and punctuation are preserved because they help identify low-quality text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.arrays import (
    sizes_to_offsets,
    ngram_hashes,
    parent_indices,
    concat_ranges,
    softmax,
    sum_rows_by_group,
)
from revloom.llm.batches import chunk_slices, apply_text_udf, with_struct_fields
from revloom.llm.sampling import labelled_sample
from revloom.llm.words import ASCII_WHITESPACE, WordCharacters, split_words

FEATURE_BUCKETS = 1 << 18
GRAM_SIZES = (2, 3)
LABELS = (0, 1)
# Every step updates the output layer. At the full learning rate, gradient noise shrinks it until all scores are alike.
OUTPUT_LEARNING_RATE_SCALE = 0.002


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1. The output layer is linear, so it can be applied before pooling."""
        bags = _FeatureBags(texts)
        logits_and_count = np.column_stack(
            [self.embeddings @ self.output, np.ones(FEATURE_BUCKETS)]
        )
        sums = bags.sums(logits_and_count)
        return softmax(sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias)[:, 1]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    dimensions: int = 8,
    steps: int = 12_000,
    learning_rate: float = 3.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with stochastic gradient descent on a sample limited to ``max_rows`` texts and ``max_bytes``.

    Training runs full epochs until ``steps`` is reached, so small and large samples get similar update counts.
    Only documents whose ``doc_id`` is labelled 0 or 1 in ``labels`` are used. If there are none, the model
    scores everything 0.5.
    """
    valid_labels = labels.filter(F.col(label).isin(*LABELS)).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    texts, targets = labelled_sample(docs, valid_labels, max_rows, max_bytes)
    examples = [
        bag for chunk in chunk_slices(texts) for bag in _FeatureBags(texts[chunk])
    ]
    rng = np.random.default_rng(seed)
    output = rng.normal(size=(dimensions, len(LABELS)))
    model = QualityModel(
        embeddings=np.zeros((FEATURE_BUCKETS, dimensions), np.float32),
        output=(output / np.linalg.norm(np.diff(output))).astype(np.float32),
        bias=np.zeros(len(LABELS), np.float32),
    )
    epochs = math.ceil(steps / len(examples)) if examples else 1
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, i in enumerate(shuffled_indices):
        _sgd_step(
            model,
            *examples[i],
            targets[i],
            learning_rate * (1 - step / len(shuffled_indices)),
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document has label 1.

    Scores depend only on the text, which may be any length, so identical texts get the same score.
    Duplicate rows and null ids are preserved. A null or blank text maps to the zero vector and is
    scored from the model's bias alone. An existing ``score`` column is overwritten; other columns
    pass through. Empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scores = apply_text_udf(
        docs.sparkSession, lambda texts: [model_bc.value.score(texts)], "score double"
    )
    return with_struct_fields(docs, scores, "score")


def _sgd_step(
    model: QualityModel,
    features: np.ndarray,
    weights: np.ndarray,
    label: int,
    lr: float,
) -> None:
    """Apply one SGD update for a single document's cross-entropy loss.

    The embedding update is normalized so that the change in the document's mean embedding does not
    depend on its number of features.
    """
    vectors = model.embeddings.take(features, axis=0)
    mean = weights @ vectors
    error = softmax(mean @ model.output + model.bias)
    error[label] -= 1
    if len(features):
        model.embeddings[features] = vectors - np.outer(
            weights * (lr / (weights @ weights)), model.output @ error
        )
    model.output[:] -= (
        OUTPUT_LEARNING_RATE_SCALE * lr * np.outer(mean, error) / (1 + mean @ mean)
    )
    model.bias[:] -= OUTPUT_LEARNING_RATE_SCALE * lr * error


class _FeatureBags:
    """Hashed features for a batch of texts. Word and subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = words = split_words(texts, ASCII_WHITESPACE)
        chars = WordCharacters(
            pc.binary_join_element_wise(" ", words.vocabulary, " ", "")
        )
        word_hashes = chars.hashes()
        word_ids, hashes = zip(
            (np.arange(len(word_hashes)), word_hashes),
            *(chars.grams(size) for size in GRAM_SIZES),
        )
        self._word = np.concatenate(word_ids)
        self._subword = _hash_to_buckets(np.concatenate(hashes))

        # All repeated-word bigrams map to one feature, so repetition is detected even for unseen words.
        self._pair_counts = np.maximum(words.counts - 1, 0)
        starts = concat_ranges(words.bounds[:-1], self._pair_counts)
        bigrams = ngram_hashes(word_hashes[words.codes], 2)[starts]
        self._pairs = _hash_to_buckets(
            np.where(
                words.codes[starts] == words.codes[starts + 1], np.uint64(0), bigrams
            )
        )

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Look up each feature's row in ``table`` and return the sum per text."""
        words = self._words
        text_count = len(self._pair_counts)
        per_word = sum_rows_by_group(
            table, self._subword, self._word, len(words.vocabulary)
        )
        subword_sums = sum_rows_by_group(
            per_word, words.codes, parent_indices(words.counts), text_count
        )
        return subword_sums + sum_rows_by_group(
            table, self._pairs, parent_indices(self._pair_counts), text_count
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct features and their relative frequencies."""
        subwords = self._subword[np.argsort(self._word, kind="stable")]
        sizes = np.bincount(self._word)
        starts = sizes_to_offsets(sizes)
        bigram_bounds = sizes_to_offsets(self._pair_counts)
        for i in range(len(self._pair_counts)):
            codes = self._words.codes[self._words.bounds[i] : self._words.bounds[i + 1]]
            bigrams = self._pairs[bigram_bounds[i] : bigram_bounds[i + 1]]
            all_features = np.concatenate(
                [subwords[concat_ranges(starts[codes], sizes[codes])], bigrams]
            )
            features, counts = np.unique(
                all_features.astype(np.int32), return_counts=True
            )
            yield features, (counts / max(len(all_features), 1)).astype(np.float32)


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (FEATURE_BUCKETS - 1)).view(np.int64)
