"""Batched forward-backward algorithm for linear chains.

Chains are concatenated into one matrix, with a column per step and a row per label.
"""

from __future__ import annotations

import numpy as np

_BLOCK_STEPS = 64
_CONVERGENCE_TOLERANCE = 1e-6
# Prevents label probabilities from underflowing to zero in float32.
_MIN_SCORE = -30.0


def label_posteriors(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probability of each label at each step, and the expected transition counts.

    ``scores[label, step]`` and ``transitions[label, next_label]`` are log-potentials, and ``is_start`` marks
    the first step of each chain.
    """
    potentials = np.exp(
        np.maximum(scores - scores.max(axis=0), _MIN_SCORE), dtype=np.float32
    )
    transition_matrix = np.exp(
        np.maximum(transitions - transitions.max(), _MIN_SCORE / 2), dtype=np.float32
    )
    forward = _forward_messages(potentials, is_start, transition_matrix) * potentials
    backward = _forward_messages(
        potentials[:, ::-1], np.roll(is_start, -1)[::-1], transition_matrix.T
    )[:, ::-1]

    posteriors = forward * backward
    alpha = _normalise(forward[:, :-1])
    weighted_beta = _normalise((backward * potentials)[:, 1:])
    weight = ~is_start[1:] / ((transition_matrix.T @ alpha) * weighted_beta).sum(axis=0)
    return _normalise(posteriors), transition_matrix * (
        (alpha * weight) @ weighted_beta.T
    )


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each step.

    The recursion is vectorised across short blocks of steps, so one long chain is as fast as many short
    ones. A block is recomputed whenever its incoming message changes, until all blocks converge.
    """
    n_labels, n_steps = potentials.shape
    n_blocks = -(-n_steps // _BLOCK_STEPS)
    padding = n_blocks * _BLOCK_STEPS - n_steps
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(n_labels, n_blocks, _BLOCK_STEPS).transpose(2, 0, 1)
    )
    resets = np.pad(is_start, (0, padding)).reshape(n_blocks, _BLOCK_STEPS).T
    messages = np.empty_like(step_potentials)
    incoming = np.ones((n_labels, n_blocks + 1), np.float32)

    stale = np.arange(n_blocks)
    while len(stale):
        message = incoming[:, stale]
        buffer = step_potentials[:, :, stale]
        for step, reset in enumerate(resets[:, stale]):
            message[:, reset] = 1
            next_message = transition_matrix.T @ _normalise(message * buffer[step])
            buffer[step], message = message, next_message
        messages[:, :, stale] = buffer
        changed = (
            np.abs(message - incoming[:, stale + 1]) > _CONVERGENCE_TOLERANCE * message
        ).any(axis=0)
        incoming[:, stale + 1] = message
        stale = stale[changed & (stale + 1 < n_blocks)] + 1
    return messages.transpose(1, 2, 0).reshape(n_labels, n_blocks * _BLOCK_STEPS)[
        :, :n_steps
    ]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
