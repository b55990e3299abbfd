"""Viterbi decoding of label sequences with a fixed penalty for each label switch."""

from collections.abc import Iterable

import numpy as np

from roadpulse.llm.arrays import lengths_to_offsets, parent_indices


def _forward_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the score of the best path ending at each label and item, relative to that item's best label.

    The forward pass is vectorised across sequences. They are sorted longest first, so those active at a step are a
    prefix of those active at the previous step, and each step operates on two contiguous slices.
    """
    lengths = np.diff(offsets)
    sequence_ids = parent_indices(offsets)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step = np.arange(offsets[-1]) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(step))
    packed_indices = step_offsets[step] + rank[sequence_ids]
    path_scores = np.empty(scores.shape, scores.dtype)
    path_scores[:, packed_indices] = scores
    bounds = step_offsets.tolist()
    for previous_start, start, stop in zip(
        bounds, bounds[1:], bounds[2:], strict=False
    ):
        previous = path_scores[:, previous_start : previous_start + stop - start]
        path_scores[:, start:stop] += np.maximum(
            previous - previous.max(axis=0), -penalty
        )
    return (path_scores - path_scores.max(axis=0)).take(packed_indices, axis=1)


def _compute_backpointers(
    blocks: Iterable[np.ndarray], offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each item, return the final label of the best path ending there and the start index of that label's span.

    Only two values per label carry over between blocks: the relative path score and the span start.
    """
    best_labels, backpointers = np.empty((2, offsets[-1]), np.int32)
    start, carry_scores, carry_starts = 0, 0.0, 0
    for scores in blocks:
        stop = start + scores.shape[1]
        sequence_starts = offsets[(start <= offsets) & (offsets < stop)] - start
        if 0 not in sequence_starts:
            scores = scores.copy()
            scores[:, 0] += np.maximum(carry_scores, -penalty)
        path_scores = _forward_scores(
            scores, np.r_[0, sequence_starts, stop - start], penalty
        )
        is_span_start = np.roll(path_scores < -penalty, 1, axis=1)
        is_span_start[:, 0] = carry_scores < -penalty
        is_span_start[:, sequence_starts] = True
        span_starts = np.maximum.accumulate(
            np.where(
                is_span_start, np.arange(start, stop, dtype=np.int32), carry_starts
            ),
            axis=1,
        )
        best_labels[start:stop] = path_scores.argmax(axis=0)
        backpointers[start:stop] = span_starts[
            best_labels[start:stop], np.arange(stop - start)
        ]
        start = stop
        carry_scores = path_scores[:, -1].copy()
        carry_starts = span_starts[:, -1:].copy()
    return best_labels, backpointers


def viterbi_decode(
    blocks: Iterable[np.ndarray], offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each item's label on the path that maximises the total score minus `penalty` per label switch.

    Scores have one row per label and one column per item. They arrive in `blocks` of one or more columns, which may
    end mid-sequence and are held in memory one at a time; `offsets` gives the sequence boundaries. On a tie, a path
    ends in the first label and keeps its current label rather than switching.
    """
    (best_labels, backpointers), n_items = (
        _compute_backpointers(blocks, offsets, penalty),
        offsets[-1],
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    first = offsets[:-1][is_nonempty]
    last = offsets[1:][is_nonempty] - 1

    # Backtrack one whole span at a time.
    span_labels = np.full(n_items, -1)
    while len(last):
        start = backpointers[last]
        span_labels[start] = best_labels[last]
        first, last = first[start > first], start[start > first] - 1
    span_starts = np.flatnonzero(span_labels >= 0)
    return np.repeat(span_labels[span_starts], np.diff(span_starts, append=n_items))
