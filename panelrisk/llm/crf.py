"""Linear-chain conditional random fields (Lafferty et al., 2001) on batches of sequences.

Sequences in a batch are sorted by descending length and processed together, so the Python loop
runs once per position in the longest sequence and no padding is needed.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Packing(NamedTuple):
    """Packed, time-major layout in which ``steps[t]`` selects the t-th token of every sequence."""

    tokens: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "Packing":
        """Build the packed layout for concatenated sequences with the given lengths."""
        seq_starts = (lengths.cumsum() - lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.bincount(lengths, minlength=1).cumsum()[:-1]
        offsets = np.append(0, batch_sizes.cumsum())
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        tokens = seq_starts[np.arange(offsets[-1]) - offsets[step]] + step
        return cls(tokens, [slice(*pair) for pair in pairwise(offsets.tolist())])

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) token slices for each time step after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(self.steps)
        ]

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        values = np.empty_like(packed)
        values[self.tokens] = packed
        return values


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's state on the highest-scoring path through its sequence."""
    packing = Packing.of(lengths)
    step_pairs = packing.links()
    scores = np.ascontiguousarray(emissions.take(packing.tokens, axis=0).T)
    transition_scores = transitions[:, :, None]
    for prev, step in step_pairs:
        scores[:, step] += np.maximum.reduce(scores[:, None, prev] + transition_scores)

    scores = np.ascontiguousarray(scores.T)
    transitions_t = np.ascontiguousarray(transitions.T)
    states = scores.argmax(axis=1)
    for prev, step in reversed(step_pairs):
        states[prev] = (scores[prev] + transitions_t.take(states[step], axis=0)).argmax(
            axis=1
        )
    return packing.unpack(states)


def windowed_viterbi(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    size: int,
    context: int,
) -> np.ndarray:
    """Run ``viterbi`` on windows of up to ``size`` tokens, plus ``context`` tokens on each side.

    Best paths from different starting points converge within a few tokens, so a small context
    is sufficient.
    """
    ends = lengths.cumsum()
    window_counts = -(-lengths // size)
    seq_ids = np.repeat(np.arange(len(lengths)), window_counts)
    start = (ends - lengths)[seq_ids]
    end = ends[seq_ids]
    core_start = start + size * (
        np.arange(len(seq_ids)) - (window_counts.cumsum() - window_counts)[seq_ids]
    )
    window_start = np.maximum(core_start - context, start)
    widths = np.minimum(core_start + size + context, end) - window_start

    tokens = np.arange(widths.sum()) + np.repeat(
        window_start - (widths.cumsum() - widths), widths
    )
    core_offset = tokens - np.repeat(core_start, widths)
    states = viterbi(emissions.take(tokens, axis=0), transitions, widths)
    return states[(core_offset >= 0) & (core_offset < size)]


def likelihood_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the true paths' negative log-likelihood using forward-backward.

    The gradients are the expected minus observed counts of per-token states and of transitions.
    """
    packing = Packing.of(lengths)
    step_pairs = packing.links()
    labels = labels[packing.tokens]
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        packing.tokens
    ]
    exp_transitions = np.exp(transitions)

    forward = _normalise_rows(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for prev, step in step_pairs:
        forward[step] = _normalise_rows(
            forward[prev] @ exp_transitions * exp_emissions[step]
        )

    grad_transitions = np.zeros_like(exp_transitions)
    for prev, step in reversed(step_pairs):
        weighted_backward = exp_emissions[step] * backward[step]
        prev_backward = weighted_backward @ exp_transitions.T
        normaliser = (forward[prev] * prev_backward).sum(axis=1, keepdims=True)
        grad_transitions += exp_transitions * (
            (forward[prev] / normaliser).T @ weighted_backward
        )
        np.subtract.at(grad_transitions, (labels[prev], labels[step]), 1)
        backward[prev] = _normalise_rows(prev_backward)

    grad_emissions = _normalise_rows(forward * backward)
    grad_emissions[np.arange(len(labels)), labels] -= 1
    return packing.unpack(grad_emissions), grad_transitions


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
