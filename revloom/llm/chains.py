"""Batched forward-backward inference over linear chains."""

from dataclasses import dataclass

import numpy as np

from revloom.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, softmax


@dataclass(frozen=True)
class Messages:
    """Emission potentials and forward and backward messages per position and label, plus transition potentials."""

    own: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    moves: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each position, given the whole chain."""
        joint = self.from_left * self.own * self.from_right
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self, positions: np.ndarray) -> np.ndarray:
        """Return the expected count of each label transition from ``positions`` to ``positions + 1``."""
        forward = (self.from_left * self.own)[positions]
        backward = (self.own * self.from_right)[positions + 1]
        normalisers = ((forward @ self.moves) * backward).sum(axis=1, keepdims=True)
        return self.moves * ((forward / normalisers).T @ backward)


def forward_backward(
    scores: np.ndarray, log_transitions: np.ndarray, offsets: np.ndarray
) -> Messages:
    """Run forward-backward on the chains ``scores[offsets[i]:offsets[i + 1]]``. All scores are in log space.

    Chains are sorted by descending length and processed in lockstep, so each step is one small matrix product.
    """
    emissions = softmax(scores.astype(np.float32))
    transitions = np.exp(log_transitions - log_transitions.max()).astype(np.float32)
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    chain_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
    steps = parent_indices(batch_sizes)
    forward = _propagate_messages(
        emissions, transitions, offsets[chain_ids] + steps, batch_sizes
    )
    backward = _propagate_messages(
        emissions, transitions.T.copy(), offsets[chain_ids + 1] - 1 - steps, batch_sizes
    )
    return Messages(emissions, forward, backward, transitions)


def _propagate_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    order: np.ndarray,
    batch_sizes: np.ndarray,
) -> np.ndarray:
    """Return each position's incoming message. Step ``t`` handles the next ``batch_sizes[t]`` entries of ``order``."""
    weights = emissions[order]
    incoming = np.ones_like(emissions)
    row_sum_matrix = np.ones_like(transitions)
    step_offsets = sizes_to_offsets(batch_sizes).tolist()
    for prev_start, start, stop in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        active = slice(prev_start, prev_start + stop - start)
        belief = incoming[active] * weights[active]
        belief /= belief.dot(row_sum_matrix)
        belief.dot(transitions, out=incoming[start:stop])
    messages = np.empty_like(emissions)
    messages[order] = incoming
    return messages
