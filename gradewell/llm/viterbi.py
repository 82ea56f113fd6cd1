"""Viterbi decoding of long sequences with a constant penalty for switching labels."""

import numpy as np

_CHUNK_SIZE = 128


def decode_spans(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and label of each span on the Viterbi path of several concatenated sequences.

    `scores[label, step]` must be integers, and `sequence_starts` holds the distinct start offsets of the sequences.
    Ties are broken in favour of not switching, then of the lower label.
    """
    n_steps = scores.shape[1]
    penalties = np.full(n_steps, penalty, np.int32)
    penalties[sequence_starts] = 0
    gaps = _compute_score_gaps(scores, penalties)

    # Backpointers: a path switched to its current label at the last step where that label's gap exceeded the penalty.
    switches = np.roll(gaps, 1, axis=1) > penalties
    switches[:, sequence_starts] = True
    backpointers = np.maximum.accumulate(
        switches * np.arange(n_steps, dtype=np.int32), axis=1
    )

    labels = np.full(n_steps, -1)
    span_ends = np.append(sequence_starts, n_steps)[1:] - 1
    while len(span_ends):
        best_labels = gaps[:, span_ends].argmin(axis=0)
        span_starts = backpointers[best_labels, span_ends]
        labels[span_starts] = best_labels
        span_ends = span_starts[span_starts > sequence_starts] - 1
        sequence_starts = sequence_starts[span_starts > sequence_starts]
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _compute_score_gaps(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Compute the score gap between the best path overall and the best path ending in each label, after every step.

    The forward pass is vectorized over chunks of steps, each starting from a guessed state. A chunk is recomputed
    until its initial state matches the previous chunk's final state. The effect of the initial state fades quickly,
    so two passes usually suffice.
    """
    n_labels, n_steps = scores.shape
    padding = -n_steps % _CHUNK_SIZE
    chunk_scores = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_labels, -1, _CHUNK_SIZE)
        .transpose(2, 0, 1)
        .copy()
    )
    chunk_penalties = np.pad(penalties, (0, padding)).reshape(-1, _CHUNK_SIZE).T.copy()
    gaps = np.empty(chunk_scores.shape, np.int32)
    initial_gaps = np.zeros(chunk_scores.shape[1:], np.int32)
    stale_chunks = np.arange(chunk_scores.shape[2])
    while len(stale_chunks):
        gap = initial_gaps[:, stale_chunks]
        steps = chunk_scores.take(stale_chunks, axis=2)
        for step, penalty in zip(steps, chunk_penalties.take(stale_chunks, axis=1)):
            gap = np.minimum(gap, penalty) - step
            gap -= gap.min(axis=0)
            step[:] = gap
        gaps[:, :, stale_chunks] = steps
        stale_chunks = (
            np.flatnonzero((gaps[-1, :, :-1] != initial_gaps[:, 1:]).any(axis=0)) + 1
        )
        initial_gaps[:, 1:] = gaps[-1, :, :-1]
    return gaps.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_steps]
