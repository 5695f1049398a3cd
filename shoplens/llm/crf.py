"""A linear-chain conditional random field over numeric features, in numpy.

Sequences are handled side by side: step t works on the t-th item of every
sequence that is long enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """Scores of labels given features, and of one label after another."""

    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label before x label

    @property
    def labels(self) -> int:
        return len(self.moves)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array, filled up with zeros, and their lengths."""
    lengths = np.array([len(s) for s in sequences])
    result = np.zeros((len(sequences), lengths.max(initial=0), *sequences[0].shape[1:]), sequences[0].dtype)
    for row, s in zip(result, sequences):
        row[: len(s)] = s
    return result, lengths


def log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis)) + top.squeeze(axis)


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best labels for ``scores`` (sequences x steps x labels); items past a sequence's end are arbitrary."""
    sequences, steps, labels = scores.shape
    best = scores[:, 0].copy()
    origin = np.zeros(scores.shape, np.int8)
    origin[:] = np.arange(labels)
    for t in range(1, steps):
        going = np.flatnonzero(lengths > t)
        reached = best[going, :, None] + moves
        origin[going, t] = reached.argmax(1)
        best[going] = reached.max(1) + scores[going, t]
    path = np.zeros((sequences, steps), np.int8)
    path[:, -1] = best.argmax(1)
    rows = np.arange(sequences)
    for t in range(steps - 1, 0, -1):
        path[:, t - 1] = origin[rows, t, path[:, t]]
    return path


def marginals(scores: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each item, and expected count of each move.

    ``inside`` marks the items that exist; sequences start at their first step.
    """
    sequences, steps, labels = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, steps):
        reached = log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
        forward[:, t] = np.where(inside[:, t, None], reached, forward[:, t - 1])
    for t in range(steps - 2, -1, -1):
        follows = log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(inside[:, t + 1, None], follows, 0)
    total = log_sum(forward[:, -1], 1)[:, None, None]
    single = np.exp(forward + backward - total) * inside[..., None]
    expected = np.zeros((labels, labels))
    for t in range(1, steps):
        pair = forward[:, t - 1, :, None] + moves + (scores[:, t] + backward[:, t])[:, None, :]
        expected += (np.exp(pair - total) * inside[:, t, None, None]).sum(0)
    return single, expected


def fit(features: list[np.ndarray], labels: list[np.ndarray], n_labels: int, rounds: int = 120, prior: float = 1.0) -> ChainModel:
    """Weights of highest penalised likelihood, by gradient ascent with adaptive steps."""
    x, lengths = padded(features)
    y, _ = padded(labels)
    inside = np.arange(x.shape[1]) < lengths[:, None]
    truth = np.eye(n_labels)[y] * inside[..., None]
    seen = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
    model = ChainModel(np.zeros((x.shape[2], n_labels)), np.zeros((n_labels, n_labels)))
    parameters = [model.weights, model.moves]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, rounds + 1):
        single, expected = marginals(x @ model.weights, inside, model.moves)
        errors = np.einsum("stf,stl->fl", x, truth - single), seen - expected
        for p, error, mean, square in zip(parameters, errors, means, squares):
            slope = (error - prior * p) / inside.sum()
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model
