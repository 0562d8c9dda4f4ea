"""Weighted logistic regression on a few features, for rows pre-aggregated by Spark."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_NEWTON_STEPS = 30


def probability(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: Sequence[float],
) -> tuple[float, list[float]]:
    """Fit the model with Newton's method and return the loss and weights.

    Rows are weighted by `sample_weights`. The L2 penalty is centred on `prior`, so an empty input returns the prior.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = np.array(prior, dtype=float)
    for _ in range(_NEWTON_STEPS):
        probs = probability(features, weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + weights - prior
        step = np.linalg.solve(
            features.T * (sample_weights * probs * (1 - probs)) @ features
            + np.eye(len(prior)),
            gradient,
        )
        weights = min(
            (weights - step / damping for damping in (1, 4, 16)), key=compute_loss
        )
    return compute_loss(weights), weights.tolist()
