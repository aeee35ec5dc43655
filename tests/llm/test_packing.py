import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revloom.llm import queries
from revloom.llm.configurations import (
    best_fit_decreasing,
    solve_knapsack,
    plan_sequences,
)
from revloom.llm.packing import assemble_sequences, pack_documents, pack_pieces
from revloom.llm.tokens import tokenizer_file
from revloom.sources.literals import create_local_df
from revloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows
from tests.llm.test_tokens import reference_token_ids


def sequence_count(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@settings(max_examples=300)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=70))
def test_knapsack_matches_reference_recurrence(premiums):
    prices = np.array(
        [
            0.0,
            *(
                length * (50 + premium) * (premium % 3 == 1)
                for length, premium in enumerate(premiums, 1)
            ),
        ]
    )
    best_values = [0.0]
    for capacity in range(1, len(prices)):
        best_values.append(
            max(
                prices[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    configuration = solve_knapsack(prices)
    assert (
        sum(configuration) < len(prices)
        and prices[list(configuration)].sum() == best_values[-1]
    )


@settings(max_examples=100)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1_000, 3 * 10**10]), min_size=1, max_size=24
    )
)
def test_plan_assigns_every_piece_exactly_once(counts):
    slots = Counter()
    for configuration, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(configuration) <= len(counts) and num_sequences > 0
        slots.update(
            {
                length: copies * num_sequences
                for length, copies in Counter(configuration).items()
            }
        )
    assert [slots[length] for length in range(1, len(counts) + 1)] == counts


def test_linear_program_uses_fewer_sequences_than_best_fit():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    assert best_fit_decreasing(Counter(), counts).total() == 1_100
    assert plan_sequences(counts).total() == 900


def test_packs_pieces_with_skewed_lengths(spark):
    rows = [(i // 2, 0, 7 if i % 5 else 1 + i % 16) for i in range(2_000)]
    packed = pack_pieces(
        create_local_df(spark, rows, "doc_id long, piece int, length long"), 16
    ).collect()
    assert sorted(piece[:3] for piece in packed) == sorted(rows)
    assert (
        sequence_count(packed, 16)
        == plan_sequences(np.bincount([row[2] for row in rows])).total()
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 5)], "doc_id long, piece int, length long"),
            4,
        )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, prose(20_000, 1)]
        ),
        (None, "x y"),
        (3, "x"),
    ]
    packed_df = materialize(
        pack_documents(documents(spark, rows), tokenizer_file(), capacity=32, end_id=2)
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.piece)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequence_count(pieces, 32) == len(sequences)
    assert all(piece.length == 32 for piece in pieces if piece.piece > 0)

    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    for (doc_id, _), ids in zip(
        rows, reference_token_ids("byte_bpe_50k.json", [text for _, text in rows])
    ):
        expected[doc_id] += [*ids, 2]
    assert restored == expected


def test_packs_sample_documents(spark, samples):
    rows = read_rows(samples["sf0.001"], "documents")
    encoded = reference_token_ids("byte_bpe_50k.json", [row["text"] for row in rows])
    ids = {
        row["doc_id"]: np.array([*text_ids, 2], "<u4")
        for row, text_ids in zip(rows, encoded)
    }
    pieces = queries.packed_pieces(spark, samples["sf0.001"]).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert sequence_count(pieces, 1_024) <= 1.02 * total_tokens / 1_024 + 1
