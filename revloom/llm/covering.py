"""Bucketing of 64-bit fingerprints by anchor points from the binary Golay code.

The code's 4,096 codewords cover all 23-bit blocks with radius 3. Each block has exactly one codeword
within that radius, its home anchor. If two fingerprints are within Hamming distance ``d``, each is therefore
within ``3 + d`` of the other's home anchor. Replicating every fingerprint to all anchors within that distance
co-locates each close pair at an anchor where one of the two is resident, i.e. at its home anchor.

A hot anchor is split by applying the same code to the next block. A replica at distance ``3 + x`` from an anchor
differs from all its residents in at least ``x`` bits, so its threshold for the next block is reduced by ``x``.
An anchor id is a leading 1 bit followed by the 12 message bits of a codeword for each block used.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from revloom.llm.arrays import isin_sorted, parent_indices, concat_ranges

BLOCK_BITS = 23
MESSAGE_BITS = 12
CHECK_BITS = 11
RADIUS = 3
BLOCKS = 3
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


class Copies(NamedTuple):
    """Fingerprint replicas as parallel arrays: source index, anchor id, home anchor flag and remaining threshold."""

    source: np.ndarray
    anchor: np.ndarray
    resident: np.ndarray
    threshold: np.ndarray

    def only(self, mask: np.ndarray) -> "Copies":
        return Copies(*(column[mask] for column in self))


def replicate_to_anchors(
    fingerprints: np.ndarray, threshold: int, hot_anchors: np.ndarray
) -> Iterator[Copies]:
    """Yield replicas at all anchors within ``RADIUS + threshold``, splitting those in the sorted ``hot_anchors``."""
    copies = _initial_copies(len(fingerprints), threshold)
    for block in range(BLOCKS - 1):
        copies = _expand_copies(copies, fingerprints, block, threshold)
        is_hot = isin_sorted(copies.anchor.astype(hot_anchors.dtype), hot_anchors)
        yield copies.only(~is_hot)
        copies = copies.only(is_hot)
    yield _expand_copies(copies, fingerprints, BLOCKS - 1, threshold)


def splittable_home_anchors(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each fingerprint's home anchor at every depth where an anchor can still be split."""
    copies = _initial_copies(len(fingerprints), 0)
    for block in range(BLOCKS - 1):
        copies = _expand_copies(copies, fingerprints, block, 0)
        yield copies.anchor


def _initial_copies(count: int, threshold: int) -> Copies:
    return Copies(
        np.arange(count),
        np.ones(count, np.int64),
        np.ones(count, bool),
        np.full(count, threshold, np.int8),
    )


def _expand_copies(
    copies: Copies, fingerprints: np.ndarray, block: int, max_threshold: int
) -> Copies:
    flip_masks, excess_distances, neighbour_counts = _neighbourhoods(max_threshold)
    bits = (
        fingerprints[copies.source] >> BLOCK_BITS * block & (1 << BLOCK_BITS) - 1
    ).astype(np.int64)
    message = bits >> CHECK_BITS
    syndrome = (bits & (1 << CHECK_BITS) - 1) ^ _check_bits()[message]

    counts = neighbour_counts[syndrome, copies.threshold]
    parent = parent_indices(counts)
    neighbour_rank = concat_ranges(0, counts)
    lookup_index = (syndrome[parent], neighbour_rank)
    return Copies(
        copies.source[parent],
        copies.anchor[parent] << MESSAGE_BITS
        | (message[parent] ^ flip_masks[lookup_index]),
        copies.resident[parent] & (neighbour_rank == 0),
        copies.threshold[parent] - excess_distances[lookup_index],
    )


@cache
def _check_bits() -> np.ndarray:
    """Return the check bits of each message: its remainder modulo the generator polynomial."""
    remainders = np.arange(1 << MESSAGE_BITS) << CHECK_BITS
    for shift in reversed(range(MESSAGE_BITS)):
        remainders ^= (remainders >> (CHECK_BITS + shift) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return remainders.astype(np.uint16)


@cache
def _neighbourhoods(max_threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables of a block's neighbouring codewords, nearest first. These depend only on its syndrome.

    Returns, for each syndrome: the message bits to flip, each codeword's distance beyond the radius, and the
    number of codewords in range at each threshold.
    """
    message_weights = np.bitwise_count(np.arange(1 << MESSAGE_BITS))
    syndromes = np.arange(1 << CHECK_BITS, dtype=np.uint16)
    distances = message_weights + np.bitwise_count(syndromes[:, None] ^ _check_bits())
    neighbour_counts = np.stack(
        [
            (distances <= RADIUS + threshold).sum(axis=1)
            for threshold in range(max_threshold + 1)
        ],
        axis=1,
    )
    max_neighbours = neighbour_counts.max()
    flip_masks = np.array(
        [
            np.argsort(row, kind="stable")[:max_neighbours].astype(np.uint16)
            for row in distances
        ]
    )
    excess_distances = np.maximum(
        np.take_along_axis(distances, flip_masks, axis=1).astype(np.int8) - RADIUS, 0
    )
    return flip_masks, excess_distances, neighbour_counts
