"""Helpers for fitting small linear classifiers on a bounded sample."""

from collections.abc import Callable

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def run_gradient_descent(
    step: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run gradient descent with Nesterov momentum. `step` may also apply a projection."""
    weights = lookahead = initial_weights
    for iteration in range(iterations):
        weights, previous_weights = step(lookahead), weights
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    return weights
