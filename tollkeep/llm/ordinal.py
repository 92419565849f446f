"""Cumulative-link ordinal regression (McCullagh's proportional odds model) on sparse features.

All grades share one score ``s = dot(w, x)``: ``P(grade > j) = sigmoid(s - thresholds[j])``, with increasing thresholds.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 200
_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row of this matrix."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_cumulative_link(
    features: SparseMatrix, grades: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights and thresholds. ``grades`` must contain every integer from 0 to its maximum."""
    return fit_by_gradient(
        partial(loss_gradient, features, grades),
        features.shape[1],
        np.bincount(grades),
        l1_penalty,
    )


def loss_gradient(
    features: SparseMatrix,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, then the thresholds. Additive across batches."""
    score_grad, threshold_grad = _score_and_threshold_gradients(
        features.dot(weights), thresholds, grades
    )
    return np.concatenate([features.transposed_dot(score_grad), threshold_grad])


def fit_by_gradient(
    gradient_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_features: int,
    grade_counts: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds, given :func:`loss_gradient` over all rows and the row count per grade.

    Weights are non-negative and L1-regularized by ``l1_penalty``, which leaves most at zero. The optimiser is
    resilient propagation (Rprop), whose step sizes do not depend on feature frequency.
    """
    cdf = np.cumsum(grade_counts)[:-1] / grade_counts.sum()
    # Parameterize the thresholds as the first value followed by positive gaps, so they stay ordered.
    params = np.concatenate(
        [np.zeros(num_features), np.diff(np.log(cdf / (1 - cdf)), prepend=0)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(len(cdf) - 1, _MIN_THRESHOLD_GAP)]
    )
    step_sizes = np.full(len(params), 0.05)
    prev_signs = np.zeros(len(params))
    for _ in range(_NUM_ITERATIONS):
        weight_grad, threshold_grad = np.split(
            gradient_fn(params[:num_features], np.cumsum(params[num_features:])),
            [num_features],
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        signs = np.sign(np.concatenate([weight_grad + l1_penalty, gap_grad]))
        signs[(params <= lower_bounds) & (signs > 0)] = 0
        sign_agreement = signs * prev_signs
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-6,
            0.5,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        params = np.maximum(params - step_sizes * prev_signs, lower_bounds)
    return params[:num_features], np.cumsum(params[num_features:])


def _score_and_threshold_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to each row's score and each threshold."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_above = sigmoid(scores - cutpoints[grades + 1])
    prob_below = sigmoid(cutpoints[grades] - scores)
    gap_term = (np.exp(-np.diff(cutpoints)) / -np.expm1(-np.diff(cutpoints)))[grades]
    cutpoint_grad = np.bincount(
        grades, prob_below + gap_term, len(cutpoints)
    ) - np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    return prob_above - prob_below, cutpoint_grad[1:-1]
