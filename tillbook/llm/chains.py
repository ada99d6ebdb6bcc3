"""Batched forward-backward inference for linear-chain models."""

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals of a linear-chain conditional random field.

    Sequences are sorted by length and packed in time-major order, so one matrix product advances all active sequences.

    Args:
        scores: The log potential of each label at each position, concatenated across sequences.
        offsets: The sequence boundaries in ``scores``.
        transitions: The log potential of each transition, from the row label to the column label.

    Returns:
        The probability of each label at each position, and the expected transition counts.
    """
    lengths = np.diff(offsets)
    sorted_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    positions = sorted_starts[concat_ranges(0, batch_sizes)] + parent_indices(
        step_offsets
    )
    # Pair each time step's slice with the slice for the same sequences at the previous step.
    step_slices = [
        (slice(start, start + size), slice(prev_start, prev_start + size))
        for prev_start, start, size in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    label_scores = np.ascontiguousarray(scores[positions].T)
    emissions = np.ascontiguousarray(
        np.exp(np.maximum(label_scores - label_scores.max(axis=0), -30)).T
    )
    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    forward = _normalize_rows(emissions)
    backward = np.ones_like(emissions)
    pair_sums = np.zeros(exp_transitions.shape)
    for curr, prev in step_slices:
        forward[curr] = _normalize_rows(
            forward[prev] @ exp_transitions * emissions[curr]
        )
    for curr, prev in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        unscaled_backward = weighted_backward @ exp_transitions.T
        normalizer = np.einsum("ij,ij->i", forward[prev], unscaled_backward)[:, None]
        pair_sums += (forward[prev] / normalizer).T @ weighted_backward
        backward[prev] = unscaled_backward / normalizer

    marginals = np.empty_like(scores)
    marginals[positions] = _normalize_rows(forward * backward)
    return marginals, pair_sums * exp_transitions
