"""Calibrated logistic regression on a sample of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CALIBRATION_RIDGE = 1e-3
_TOLERANCE = 1e-3
# Matrix products are computed in batches to avoid copying the entire sample.
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Classifier:
    """A linear model whose ``slope`` and ``intercept`` calibrate its margins to log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of the positive class for each row."""
        return (
            self.slope * (features.astype(np.float64) @ self.weights) + self.intercept
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds of the positive class, with Laplace smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    trusted: int,
    ridge: float,
    warm_start: Classifier | None = None,
) -> tuple[Classifier, np.ndarray]:
    """Fit on all rows and calibrate on the first ``trusted`` rows, which have ground-truth labels.

    Platt scaling (Platt 1999) needs out-of-sample margins. Instead of holding out labels, this
    approximates each row's leave-one-out margin with a single Newton step (Rad and Maleki 2020).
    Returns the classifier and the calibrated leave-one-out log-odds.
    """
    weights, hessian = _fit_newton(
        features, labels, ridge, warm_start.weights if warm_start else None
    )

    rows = features[:trusted]
    labels = labels[:trusted]
    margins = _compute_margins(rows, weights)
    probs = probability(margins)
    inv_hessian = np.linalg.inv(hessian).astype(np.float32)
    leverage = np.concatenate(
        [(block @ inv_hessian * block).sum(axis=1) for block in _blocks(rows)]
    )
    damping = np.maximum(1 - probs * (1 - probs) * leverage, _TOLERANCE)
    loo_margins = margins + (probs - labels) * leverage / damping

    n_pos = labels.sum()
    n_neg = trusted - labels.sum()
    smoothed_labels = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design_matrix = np.column_stack([loo_margins, np.ones(trusted)])
    (slope, intercept), _ = _fit_newton(
        design_matrix, smoothed_labels, _CALIBRATION_RIDGE
    )
    if slope <= 0:
        slope, intercept = 0.0, _prior_log_odds(labels)
    return Classifier(weights, slope, intercept), slope * loo_margins + intercept


def fit_stacked_classifier(base_log_odds: np.ndarray, labels: np.ndarray) -> Classifier:
    """Fit a stacking classifier on held-out log-odds, one column per base classifier."""
    weights, _ = _fit_newton(
        np.column_stack([base_log_odds, np.ones(len(labels))]), labels, ridge=1.0
    )
    return Classifier(weights[:-1], 1.0, weights[-1])


def _blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        yield rows[start : start + _ROWS_PER_BATCH].astype(np.float32)


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    block_margins = [block @ weights.astype(np.float32) for block in _blocks(features)]
    return np.concatenate(block_margins, dtype=np.float64)


def _fit_newton(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    init_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise L2-regularised log loss with Newton's method and return the weights and Hessian."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = _compute_margins(features, weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1]) if init_weights is None else init_weights
    while True:
        loss = compute_loss(weights)
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for block, block_targets in zip(_blocks(features), _blocks(targets)):
            probs = probability(block @ weights.astype(np.float32))
            scaled = block * np.sqrt(probs * (1 - probs))[:, None]
            gradient += (probs - block_targets) @ block
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        while (
            gradient @ step > _TOLERANCE
            and compute_loss(weights - step) > loss - gradient @ step / 4
        ):
            step /= 2
        if gradient @ step <= _TOLERANCE:
            return weights, hessian
        weights = weights - step
