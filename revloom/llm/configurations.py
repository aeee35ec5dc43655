"""Bin packing of pieces into sequences, planned from the histogram of piece lengths alone.

A configuration is a multiset of lengths that fits into one sequence. The linear program (LP) chooses how often
to use each configuration so that all pieces are covered by the fewest sequences. It is solved by
multiplicative weights, following Young, "Sequential and Parallel Algorithms for Mixed Packing
and Covering" (2001): each length has a price, and each iteration solves a knapsack for the highest-priced
configuration, adds a fractional amount of it, and decays the prices of its lengths. The running time
depends on the sequence capacity, not the corpus size.
"""

from collections import Counter, defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Maximum fraction of any length's pieces covered in one iteration.
STEP_FRACTION = 0.5
# Exponential decay of a length's price over covering all its pieces. A low rate keeps sequences full.
PRICE_DECAY = 0.02
# Initial prices are the length raised to this power, since long pieces are the hardest to place late.
LONG_PIECE_PREMIUM = 1.02

_TOLERANCE = 1e-9


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly ``counts[length]`` pieces of each length.

    The capacity is the last index of ``counts``. The LP solution is rounded down, and
    the few remaining pieces are placed by best-fit decreasing.
    """
    plan, remaining = Counter(), counts.copy()
    for configuration, amount in fractional_cover(counts).items():
        lengths, multiplicities = np.unique(configuration, return_counts=True)
        if num_sequences := min(
            int(amount + _TOLERANCE), int((remaining[lengths] // multiplicities).min())
        ):
            plan[configuration] = num_sequences
            remaining[lengths] -= num_sequences * multiplicities
    return best_fit_decreasing(plan, remaining)


def fractional_cover(counts: np.ndarray) -> dict[Configuration, float]:
    """Return configuration amounts covering all pieces, in at most ``1 / STEP_FRACTION + 1`` iterations per length."""
    prices = np.arange(len(counts)) ** LONG_PIECE_PREMIUM * (counts > 0)
    uncovered = (counts > 0).astype(float)
    amounts: dict[Configuration, float] = defaultdict(float)
    while prices.any():
        configuration = solve_knapsack(prices)
        lengths, multiplicities = np.unique(configuration, return_counts=True)
        coverage_per_use = multiplicities / counts[lengths]
        amount = (
            np.minimum(uncovered[lengths], STEP_FRACTION) / coverage_per_use
        ).min()
        amounts[configuration] += amount
        uncovered[lengths] -= amount * coverage_per_use
        prices[lengths] *= np.exp(-PRICE_DECAY * amount * coverage_per_use) * (
            uncovered[lengths] > _TOLERANCE
        )
    return amounts


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Return the lengths, longest first, that maximise total price within the capacity ``len(prices) - 1``.

    Solves the unbounded knapsack by dynamic programming. A load of up to ``1.5 * n`` splits into two parts,
    each either a single length or at most ``n``. The solved prefix of the table of best prices therefore
    grows by half in each step, using sums of two entries.
    """
    capacity = len(prices) - 1
    padded_table = np.concatenate(
        [np.full(capacity, -np.inf), np.maximum.accumulate(prices)]
    )
    table = padded_table[capacity:]
    reversed_windows = sliding_window_view(padded_table, capacity + 1)[:, ::-1]
    best_split = np.zeros(capacity + 1, np.int64)
    max_solved = 1
    while max_solved < capacity:
        loads = slice(
            max_solved + 1, min(capacity, max_solved + max(1, max_solved // 2)) + 1
        )
        num_splits = (loads.stop + 1) // 2
        sums = reversed_windows[loads, :num_splits] + table[:num_splits]
        best_split[loads] = sums.argmax(axis=1)
        table[loads] = sums[np.arange(len(sums)), best_split[loads]]
        max_solved = loads.stop - 1

    lengths, pending_loads = [], [capacity]
    while pending_loads:
        load = pending_loads.pop()
        if best_split[load]:
            pending_loads += [best_split[load], load - best_split[load]]
        elif table[load] > 0:
            lengths.append(int(prices[: load + 1].argmax()))
    return tuple(sorted(lengths, reverse=True))


def best_fit_decreasing(
    plan: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Return ``plan`` with the pieces in ``counts`` added, longest first, each to the fullest sequence it fits."""
    capacity = len(counts) - 1
    by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    for configuration, num_sequences in [((), int(counts.sum())), *plan.items()]:
        by_free_space[capacity - sum(configuration)].append(
            (configuration, num_sequences)
        )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            configuration, num_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (configuration + (length,) * per_sequence, num_used)
            )
            if num_used < num_sequences:
                by_free_space[free_space].append(
                    (configuration, num_sequences - num_used)
                )
            remaining -= num_used * per_sequence
    updated_plan: Counter[Configuration] = Counter()
    for sequences in by_free_space[:capacity]:
        for configuration, num_sequences in sequences:
            updated_plan[tuple(sorted(configuration, reverse=True))] += num_sequences
    return updated_plan
