"""Logistic regression for a small number of features and a bounded, in-memory training set."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
    prior: np.ndarray | float = 0.0,
    precision: float = 1e-9,
) -> np.ndarray:
    """Fit MAP weights by damped Newton steps, under a Gaussian prior with mean ``prior`` and the given ``precision``.

    ``sample_weights`` is the number of examples each row of ``features`` represents. Empty input returns the prior.
    """
    weights = np.zeros(features.shape[1]) + prior
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (targets - probs)) - precision * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + precision * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights
