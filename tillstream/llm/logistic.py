"""Logistic regression for small models fitted on a bounded sample."""

import numpy as np

MAX_ITERATIONS = 100


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, precision: float
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior using Newton's method. Empty input returns the prior weights."""

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ weights)
        return (
            np.logaddexp(0, -margins).sum()
            + precision * np.square(weights - prior).sum() / 2
        )

    weights = prior.astype(float)
    for _ in range(MAX_ITERATIONS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + precision * (weights - prior)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + precision * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights.round(6)
