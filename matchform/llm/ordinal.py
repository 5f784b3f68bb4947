"""Cumulative-link ordinal regression (McCullagh, 1980) with L1 regularisation.

    P(grade > k) = sigmoid(features . weights - thresholds[k])

All grades share one weight vector and differ only in their increasing thresholds.
"""

from typing import NamedTuple

import numpy as np

from matchform.errors import ConvergenceError

MAX_STEPS = 50_000

# The fit converges when every parameter is within about this many standard errors of its optimum.
TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each grade, with one row per score."""
    p_above = sigmoid(
        scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    )
    return p_above[:, :-1] - p_above[:, 1:]


def loss_and_gradient(
    features: SparseRows, labels: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and gradient at `parameters`: weights, then thresholds."""
    weights, thresholds = np.split(parameters, [features.shape[1]])
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gaps = np.diff(cutpoints)
    class_counts = np.bincount(labels)
    if (gaps <= 0).any():
        return np.inf, np.zeros_like(parameters)
    scores = features.times(weights)
    logit_above = scores - cutpoints[labels + 1]
    logit_below = cutpoints[labels] - scores
    loss = (
        _softplus(logit_above).sum()
        + _softplus(logit_below).sum()
        - class_counts @ np.log(-np.expm1(-gaps))
    )

    p_above = sigmoid(logit_above)
    p_below = sigmoid(logit_below)
    gap_terms = class_counts * np.exp(-gaps) / -np.expm1(-gaps)
    upper_terms = np.bincount(labels, p_above) + gap_terms
    lower_terms = np.bincount(labels, p_below) + gap_terms
    gradients = [
        features.transposed_times(p_above - p_below),
        lower_terms[1:] - upper_terms[:-1],
    ]
    return loss, np.concatenate(gradients)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> list[np.ndarray]:
    """Fit the weights and thresholds that minimise the loss plus `penalty` * L1 norm of weights.

    `labels` must encode the grades as consecutive integers from 0. Uses accelerated proximal
    gradient descent with backtracking line search and gradient-based adaptive restart.
    """
    n_rows, n_weights = features.shape
    cum_counts = np.cumsum(np.bincount(labels))[:-1]
    current = np.concatenate(
        [np.zeros(n_weights), np.log(cum_counts / (n_rows - cum_counts))]
    )
    if not len(cum_counts):
        return np.split(current, [n_weights])
    squared_norms = np.bincount(features.columns, features.values**2, n_weights)
    scale = 1 / np.concatenate([1 + squared_norms, np.full(len(cum_counts), n_rows)])
    shrinkage = penalty * (np.arange(len(current)) < n_weights)

    lookahead, momentum, step_size = current, 0, 1.0
    for _ in range(MAX_STEPS):
        loss, gradient = loss_and_gradient(features, labels, lookahead)
        if loss == np.inf:
            lookahead, momentum = current, 0
            continue
        while True:
            candidate = lookahead - step_size * scale * gradient
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * scale * shrinkage, 0
            )
            step = candidate - lookahead
            upper_bound = (
                loss + gradient @ step + step @ (step / scale) / (2 * step_size)
            )
            if loss_and_gradient(features, labels, candidate)[
                0
            ] <= upper_bound + 1e-12 * abs(loss):
                break
            step_size /= 2
        if np.abs(step / np.sqrt(scale)).max() <= TOLERANCE * step_size:
            return np.split(candidate, [n_weights])
        momentum = momentum + 1 if (step / scale) @ (candidate - current) > 0 else 0
        lookahead = candidate + momentum / (momentum + 3) * (candidate - current)
        current = candidate
        step_size *= 1.1
    raise ConvergenceError("The ordinal regression", MAX_STEPS)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
