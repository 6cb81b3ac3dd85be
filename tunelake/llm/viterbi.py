"""Batched Viterbi decoding with a constant penalty for every label transition.

The forward pass is inherently sequential, which is slow in NumPy. To vectorize it, all sequences are concatenated
and split into lanes that advance in lockstep from a guessed initial state. A lane is recomputed until its initial
state matches the previous lane's final state. The result is exact and usually takes two iterations (Maleki,
Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence", 2014).
"""

from __future__ import annotations

import numpy as np

_LANE_STEPS = 64


def decode_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and labels of the spans that maximise total score minus transition penalties.

    ``scores`` is an integer array of shape (labels, steps), and ``offsets`` holds the sequence boundaries. Ties are
    broken in favour of keeping the current label, then the lowest label index.
    """
    path_scores = _forward_pass(scores, offsets, penalty)
    step_indices = np.arange(scores.shape[1], dtype=np.int32)
    # The best path switches into a label wherever that label trailed by more than the penalty at the previous step.
    is_switch = np.roll(path_scores, 1, axis=1) < -penalty
    last_switch = np.maximum.accumulate(np.where(is_switch, step_indices, 0), axis=1)

    sequence_starts, ends = offsets[:-1], offsets[1:]
    spans = [np.empty((3, 0), np.int64)]
    while (unfinished := ends > sequence_starts).any():
        sequence_starts = sequence_starts[unfinished]
        ends = ends[unfinished]
        labels = path_scores[:, ends - 1].argmax(axis=0)
        starts = np.maximum(last_switch[labels, ends - 1], sequence_starts)
        spans.append(np.stack([starts, ends, labels]))
        ends = starts
    all_spans = np.concatenate(spans, axis=1)
    return tuple(all_spans[:, np.argsort(all_spans[0])])


def _forward_pass(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to the best score at that step."""
    num_labels, num_steps = scores.shape
    num_lanes = num_steps // _LANE_STEPS + 1
    padded_scores = np.pad(scores, [(0, 0), (0, num_lanes * _LANE_STEPS - num_steps)])
    scores_by_step = padded_scores.reshape(
        num_labels, num_lanes, _LANE_STEPS
    ).transpose(2, 0, 1)
    switch_scores = np.full(num_lanes * _LANE_STEPS, -penalty, scores.dtype)
    # There is no penalty at the start of a sequence, which also resets the state left by the previous sequence.
    switch_scores[offsets] = 0
    switch_scores = switch_scores.reshape(num_lanes, _LANE_STEPS).T

    path_scores = np.empty((_LANE_STEPS, num_labels, num_lanes), scores.dtype)
    initial_states = np.zeros((num_labels, num_lanes), scores.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = scores_by_step.take(stale_lanes, axis=2)
        for step_scores, switch_score in zip(
            lane_scores, switch_scores.take(stale_lanes, axis=1)
        ):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (path_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
