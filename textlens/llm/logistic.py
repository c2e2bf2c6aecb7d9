"""Logistic regression on a few dense features, for small bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float, rounds: int = 30) -> np.ndarray:
    """Weights with the intercept last, by Newton steps; both classes count alike in total.

    ``labels`` may be probabilities. Without rows of both classes the weights
    are 0 but for an intercept towards the class that there is.
    """
    width = features.shape[1] + 1
    positive, negative = labels.sum(), (1 - labels).sum()
    if positive <= 0 or negative <= 0:
        return np.append(np.zeros(width - 1), 5.0 if positive > 0 else -5.0)
    x = np.column_stack([features, np.ones(len(features))])
    share = labels / positive + (1 - labels) / negative
    share *= len(labels) / share.sum()
    ridge = np.full(width, penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(width)
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        gradient = x.T @ (share * (p - labels)) + ridge * weights
        curvature = (x * (share * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return weights
