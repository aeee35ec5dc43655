import math
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revloom.llm import queries, tokens
from revloom.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from revloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents, prose, read_rows

TEXT_FRAGMENTS = [
    *"aZ's1.,-_ \n\t\r\x1c\x85\xa0   　éà漢한क🙂",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=3)
@given(st.randoms(use_true_random=True))
def test_fragment_encoding_matches_full_text_encoding(name, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)
    ] + EDGE_CASE_TEXTS
    encoder = tokens.Encoder(Path(tokens.tokenizer_file(name)).read_text("utf-8"))
    expected = reference_token_ids(name, texts)
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(as_bytes(texts)).to_pylist()
    ] == expected
    assert encoder.count(as_bytes(texts)).tolist() == list(map(len, expected))


def test_full_cache_does_not_change_token_counts(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    encoder = tokens.Encoder(Path(tokens.tokenizer_file()).read_text("utf-8"))
    texts = [prose(300, seed) for seed in range(4)]
    counts = [encoder.count(as_bytes([text]))[0] for text in [*texts, ""]]
    assert counts == [*map(len, reference_token_ids("byte_bpe_50k.json", texts)), 0]


def test_length_profile_statistics_match_raw_lengths(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(size, size) for size in (5, 5, 40, 900, 2_000, 30_000)),
            ]
        ),
        (None, "x"),
        (3, "x"),
    ]
    lengths = sorted(
        map(len, reference_token_ids("byte_bpe_50k.json", [text for _, text in rows]))
    )
    profile_df = materialize(
        length_profile(
            length_histogram(documents(spark, rows), tokens.tokenizer_file())
        )
    )

    actual = profile_df.select(
        "length", "documents", "quantile", "truncated_tokens", "total_tokens"
    ).collect()
    assert sorted(actual) == [
        (
            limit,
            lengths.count(limit),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]

    limits = [*range(30), 4_096, lengths[-1] - 1, lengths[-1], 10**9]
    assert sorted(truncated_totals(profile_df, limits).collect()) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
        )
        for limit in limits
    ]

    quantiles = [0, 0.1, 0.35, 0.5, 0.55, 0.999, 1]
    ranks = [
        max(math.ceil(Fraction(str(quantile)) * len(lengths)), 1)
        for quantile in quantiles
    ]
    assert sorted(length_quantiles(profile_df, quantiles).collect()) == [
        (quantile, lengths[rank - 1]) for quantile, rank in zip(quantiles, ranks)
    ]


def test_token_length_profile_on_sample_documents(spark, samples):
    token_ids = reference_token_ids(
        "byte_bpe_50k.json",
        [row["text"] for row in read_rows(samples["sf0.001"], "documents")],
    )
    profile = queries.token_length_profile(spark, samples["sf0.001"]).collect()
    assert sorted(
        row.length for row in profile for _ in range(row.documents)
    ) == sorted(map(len, token_ids))
