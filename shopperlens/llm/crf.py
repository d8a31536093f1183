"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from itertools import pairwise

import numpy as np

from shopperlens.llm import arrays


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior label probabilities of each item and the expected transition counts.

    `scores` has one row of log-potentials per item, and `offsets` marks the sequence boundaries. Items are packed in
    time-major order, longest sequence first, so that one matrix multiplication advances all active sequences.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.sizes_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[
        arrays.concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(ranks, lengths)

    potentials = np.empty_like(scores)
    potentials[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions - transitions.max()).astype(scores.dtype)
    # For short rows, multiplying by a matrix of ones is much faster than `sum`.
    ones = np.ones_like(transition_potentials)
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, start), (_, end) in pairwise(pairwise(step_offsets.tolist()))
    ]

    forward = potentials.copy()
    for prev_step, next_step in step_slices:
        alpha = forward[next_step]
        alpha *= forward[prev_step] @ transition_potentials
        alpha /= alpha @ ones

    backward = np.ones_like(forward)
    expected_counts = np.zeros(transition_potentials.shape)
    for prev_step, next_step in reversed(step_slices):
        next_message = potentials[next_step] * backward[next_step]
        beta = next_message @ transition_potentials.T
        normalizer = (forward[prev_step] * beta) @ ones
        backward[prev_step] = beta / normalizer
        expected_counts += forward[prev_step].T @ (next_message / normalizer)

    forward *= backward
    forward /= forward @ ones
    return forward[packed_indices], expected_counts * transition_potentials
