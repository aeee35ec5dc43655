"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its character n-grams, affixes and lexicon membership.
Learned transitions link adjacent words, and forward-backward infers each word's language given the
whole text. Labels are only available per document, so the CRF is trained on synthetic code-switched
sequences built by concatenating spans of labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    sum_rows_by_group,
)
from revloom.llm.batches import Columns, apply_text_udf, with_struct_fields
from revloom.llm.chains import forward_backward
from revloom.llm.sampling import labelled_sample
from revloom.llm.words import NON_LETTERS, WordCharacters, Words, split_words

UNDETERMINED = "und"

FEATURE_BUCKETS = 1 << 17
GRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (1, 2, 3, 4)
LEXICON_WORDS = 300

TRAINING_STEPS = 80
CHAINS_PER_STEP = 128
MAX_RUNS_PER_CHAIN = 3
MAX_RUN_WORDS = 60
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5

_FIELDS = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. ``listings`` holds, for each word in ``lexicon``, a hash of the languages that include it."""

    languages: list[str]
    lexicon: pa.StringArray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, vocabulary: pa.StringArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word indices and feature indices into ``weights``, one feature type at a time.

        A word has dozens of features, so building all types at once would take many times the memory of the text.
        """
        characters = WordCharacters(vocabulary)
        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        lexicon_word_ids = np.flatnonzero(lexicon_indices >= 0)
        for word_ids, hashes in chain(
            (characters.grams(size) for size in GRAM_SIZES),
            (
                characters.affixes(size, is_suffix)
                for size in AFFIX_SIZES
                for is_suffix in (False, True)
            ),
            [(lexicon_word_ids, self.listings[lexicon_indices[lexicon_word_ids]])],
        ):
            yield word_ids, (hashes & (FEATURE_BUCKETS - 1)).view(np.int64)

    def label(self, texts: pa.Array) -> Columns:
        """Predict each text's dominant language, its expected fraction of the words, and the single-language spans."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words = _split_letter_words(texts)
        features = self.features(words.vocabulary)
        scores = sum(
            sum_rows_by_group(
                self.weights, feature_ids, word_ids, len(words.vocabulary)
            )
            for word_ids, feature_ids in features
        )
        marginals = forward_backward(
            scores[words.codes], self.transitions, words.bounds
        ).marginals()

        text_ids = parent_indices(words.counts)
        fractions = (
            sum_rows_by_group(marginals, np.arange(len(text_ids)), text_ids, len(texts))
            / np.maximum(words.counts, 1)[:, None]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        predicted = np.where(
            words.counts > 0, fractions.argmax(axis=1), len(self.languages)
        )
        return (
            names.take(predicted),
            fractions.max(axis=1).clip(0, 1),
            _language_spans(names, marginals.argmax(axis=1), words),
        )


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    max_rows: int = 2_000,
    max_bytes: int = 8 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a language-balanced sample of at most ``max_rows`` labelled texts and ``max_bytes`` in total.

    Rows with no id, no label or no letters are ignored. If no rows remain, the model has
    no languages.
    """
    doc_labels = docs.select("doc_id", F.col(label_col).cast("string").alias("label"))
    texts, labels = labelled_sample(
        docs, doc_labels, max_rows, max_bytes, balanced=True
    )
    words = _split_letter_words(texts)
    non_empty = np.flatnonzero(words.counts)
    languages, language_ids = np.unique(
        np.array(labels, object)[non_empty], return_inverse=True
    )
    words = Words(
        words.vocabulary, words.codes, sizes_to_offsets(words.counts[non_empty])
    )
    model = LanguageModel(
        languages.tolist(),
        *_build_lexicons(words, language_ids),
        weights=np.zeros((FEATURE_BUCKETS, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages))),
    )
    if len(languages) > 1:
        _train(model, words, language_ids, np.random.default_rng(seed))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its expected fraction of the words as ``score``, and ``lang_spans`` in word positions.

    Each row is labelled from its text alone, regardless of length, so duplicate rows and null ids are
    preserved. A null text, a text with no letters, or a model with no languages gives ``und``, score 0
    and no spans. Ties go to the language that sorts first. Other columns pass through, except
    that any named like the three output columns are replaced. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = apply_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.label(texts), _FIELDS
    )
    return with_struct_fields(docs, predictions, "lang_pred", "score", "lang_spans")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, in which one known language accounts for at least ``min_score`` of the words.

    The default keeps texts that switch between two languages. Texts labelled ``und`` are always dropped.
    """
    labelled = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return labelled.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _split_letter_words(texts: pa.Array) -> Words:
    """Split on ASCII digits, whitespace and punctuation, returning lowercased words with at least one letter."""
    words = split_words(texts, NON_LETTERS, lower=True)
    lowered = pc.utf8_lower(words.vocabulary).dictionary_encode()
    has_letter = pc.match_substring_regex(lowered.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return Words(
        lowered.dictionary, lowered.indices.to_numpy()[words.codes], words.bounds
    ).only(has_letter)


def _language_spans(names: pa.Array, labels: np.ndarray, words: Words) -> pa.Array:
    text_ids = parent_indices(words.counts)
    offsets = run_offsets(text_ids, labels)
    starts = offsets[:-1]
    text_starts = words.bounds[text_ids[offsets[:-1]]]
    spans = pa.StructArray.from_arrays(
        [names.take(labels[starts]), starts - text_starts, offsets[1:] - text_starts],
        ["lang", "start", "end"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans)


def _build_lexicons(
    words: Words, language_ids: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Return each language's most frequent words and, per word, a hash of the languages whose lexicons include it."""
    word_languages = np.repeat(language_ids, words.counts)
    membership_hashes = np.zeros(len(words.vocabulary), np.uint64)
    for language in np.unique(language_ids).tolist():
        codes, counts = np.unique(
            words.codes[word_languages == language], return_counts=True
        )
        top_codes = codes[
            np.argsort(-counts, kind="stable")[
                : min(LEXICON_WORDS, np.count_nonzero(counts > 2))
            ]
        ]
        membership_hashes[top_codes] = mix64(
            membership_hashes[top_codes] + (language + 1)
        )
    lexicon_word_ids = np.flatnonzero(membership_hashes)
    return words.vocabulary.take(lexicon_word_ids), membership_hashes[lexicon_word_ids]


def _train(
    model: LanguageModel,
    words: Words,
    language_ids: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Maximise the conditional likelihood of synthetic chains with AdaGrad, updating the model in place."""
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(TRAINING_STEPS):
        codes, labels, offsets = _sample_training_chains(words, language_ids, rng)
        unique_codes, codes = np.unique(codes, return_inverse=True)
        word_ids, feature_ids = map(
            np.concatenate, zip(*model.features(words.vocabulary.take(unique_codes)))
        )
        scores = sum_rows_by_group(
            model.weights, feature_ids, word_ids, len(unique_codes)
        )
        messages = forward_backward(scores[codes], model.transitions, offsets)

        observed = np.eye(len(model.languages))[labels]
        gradient = sum_rows_by_group(
            observed - messages.marginals(),
            np.arange(len(codes)),
            codes,
            len(unique_codes),
        )
        _adagrad_step(
            model.weights,
            sum_rows_by_group(gradient, word_ids, feature_ids, FEATURE_BUCKETS),
            weight_accumulator,
            LEARNING_RATE,
        )

        non_final = concat_ranges(offsets[:-1], np.diff(offsets) - 1)
        gradient = observed[non_final].T @ observed[
            non_final + 1
        ] - messages.expected_transitions(non_final)
        _adagrad_step(
            model.transitions,
            gradient,
            transition_accumulator,
            TRANSITION_LEARNING_RATE,
        )


def _adagrad_step(
    params: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    params += learning_rate * gradient / np.sqrt(accumulator)


def _sample_training_chains(
    words: Words, language_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample chains of a few spans, each from a text in a random language. Return word codes, labels and offsets."""
    chain_offsets = sizes_to_offsets(
        rng.integers(1, MAX_RUNS_PER_CHAIN + 1, CHAINS_PER_STEP)
    )
    sample_weights = 1 / np.bincount(language_ids)[language_ids]
    text_ids = rng.choice(
        len(language_ids), chain_offsets[-1], p=sample_weights / sample_weights.sum()
    )
    text_lengths = words.counts[text_ids]
    sizes = np.minimum(rng.integers(1, MAX_RUN_WORDS + 1, len(text_ids)), text_lengths)
    starts = words.bounds[text_ids] + rng.integers(0, text_lengths - sizes + 1)
    return (
        words.codes[concat_ranges(starts, sizes)],
        np.repeat(language_ids[text_ids], sizes),
        sizes_to_offsets(sizes)[chain_offsets],
    )
