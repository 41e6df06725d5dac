"""Newton's method for smooth, strictly convex losses with a bounded number of weights."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np

Derivatives = tuple[float, np.ndarray, np.ndarray]
Hessian = TypeVar("Hessian")

_MAX_ITERATIONS = 200

# Convergence is quadratic, so the error after a step of this size is about its square.
_STEP_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, Hessian]],
    num_weights: int,
    solve: Callable[[Hessian, np.ndarray], np.ndarray] = np.linalg.solve,
) -> np.ndarray:
    """Return the weights that minimise the loss.

    ``objective`` returns the loss, the gradient, and the Hessian in the format ``solve`` expects.
    """
    weights = np.zeros(num_weights)
    loss, gradient, hessian = objective(weights)
    step = solve(hessian, -gradient)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
        new_loss, gradient, hessian = objective(weights + step)
        if new_loss > loss + 1e-12 * abs(loss):
            step = step / 2
        else:
            weights, loss = weights + step, new_loss
            step = solve(hessian, -gradient)
    raise ArithmeticError(f"no minimum within {_MAX_ITERATIONS} steps")
