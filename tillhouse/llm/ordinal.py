"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980) on sparse binary features.

All grades share one weight per feature. The probability of a grade above the k-th is the logistic function of the
summed weights minus the k-th threshold. Thresholds are in ascending order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import permutations

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5
# Smooth noisy counts: discount the evidence for a feature, and add a pseudo-count to both sides of each ratio.
_DISCOUNT, _PSEUDO_COUNT = 0.5, 2


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def compute_log_count_ratios(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the log of how much rarer each feature is on one side of a threshold than the other side predicts.

    This is the log-count ratio of Wang and Manning ("Baselines and Bigrams", 2012), maximized over all thresholds and
    both directions. It is 0 for a feature that is equally frequent in all grades.
    """
    occurrence_labels = np.repeat(labels, np.diff(offsets))
    total_counts = np.bincount(features)
    ratios = np.ones(len(total_counts))
    for threshold in range(labels.max()):
        counts_below = np.bincount(
            features[occurrence_labels <= threshold], minlength=len(total_counts)
        )
        for reference, observed in permutations(
            (counts_below, total_counts - counts_below)
        ):
            expected = (reference - _DISCOUNT) * observed.sum() / reference.sum()
            ratios = np.maximum(
                ratios, (expected + _PSEUDO_COUNT) / (observed + _PSEUDO_COUNT)
            )
    return np.log(ratios)


def fit_cumulative_logit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    Example ``i`` has the non-empty feature list ``features[offsets[i]:offsets[i + 1]]`` and the grade ``labels[i]``.
    Features and grades must be indexed consecutively from 0, with at least two grades. ``penalty`` is either a scalar
    or one value per feature.
    """
    num_features = features.max() + 1
    num_thresholds = labels.max()
    lengths = np.diff(offsets)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Compute the thresholds from the first one and the log increments, which guarantees ascending order."""
        return np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = np.add.reduceat(params[features], offsets[:-1])
        logit_above = scores - edges[labels + 1]
        logit_below = edges[labels] - scores
        gaps = np.diff(edges)[labels]
        loss = np.sum(
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(-np.expm1(-gaps))
        )

        gap_term = 1 / np.expm1(gaps)
        edge_grad = (
            np.bincount(labels, logistic(logit_below) + gap_term)[1:]
            - np.bincount(labels, logistic(logit_above) + gap_term)[:-1]
        )
        increment_grad = edge_grad[::-1].cumsum()[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        weight_grad = np.bincount(
            features, np.repeat(logistic(logit_above) - logistic(logit_below), lengths)
        )
        return loss, np.append(weight_grad, increment_grad)

    # Diagonal preconditioner: frequent features have higher curvature, so they take smaller steps.
    scales = 1 / np.append(np.bincount(features), np.full(num_thresholds, len(labels)))
    solution = _minimize(
        loss_and_gradient,
        np.append(np.full(num_features, penalty), np.zeros(num_thresholds)),
        scales,
        max_steps,
    )
    return solution[:num_features], compute_thresholds(solution)


def _minimize(
    loss_fn: Callable, penalties: np.ndarray, scales: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimize the L1-regularized loss with OWL-QN (Andrew and Gao, 2007), starting from zero."""
    params = np.zeros(len(penalties))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    objective, grad = loss_fn(params)
    for _ in range(max_steps):
        pseudo_grad = grad + np.where(
            params == 0, -grad.clip(-penalties, penalties), penalties * np.sign(params)
        )
        direction = -_apply_inverse_hessian(pseudo_grad, history, scales)
        direction[(params == 0) & (direction * pseudo_grad >= 0)] = 0
        orthant = np.sign(np.where(params == 0, -pseudo_grad, params))
        for step_size in 0.5 ** np.arange(40) / max(np.abs(direction).max(), 1):
            candidate = params + step_size * direction
            candidate[(penalties > 0) & (candidate * orthant < 0)] = 0
            candidate_loss, candidate_grad = loss_fn(candidate)
            improvement = objective - candidate_loss - penalties @ np.abs(candidate)
            if improvement > max(1e-4 * pseudo_grad @ (params - candidate), 0):
                break
        else:
            break
        if (candidate - params) @ (candidate_grad - grad) > 0:
            history.append(
                (candidate - params, (candidate_grad - grad) * (candidate != params))
            )
        params = candidate
        objective = objective - improvement
        grad = candidate_grad
        if improvement < _TOLERANCE * objective:
            break
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    vector = vector * scales
    if history:
        step, grad_delta = history[-1]
        vector *= step @ grad_delta / (grad_delta * scales @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector += (alpha - grad_delta @ vector / (step @ grad_delta)) * step
    return vector
