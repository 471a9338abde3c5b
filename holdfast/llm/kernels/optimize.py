"""Optimisation routines for fitting small convex models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy for targets in [0, 1], and its gradient with respect to the logits."""
    return weights @ (np.logaddexp(0, logits) - targets * logits), weights * (
        sigmoid(logits) - targets
    )


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the minimiser of a strictly convex function by L-BFGS. ``objective`` returns its value and gradient."""
    point, (value, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=_HISTORY_SIZE),
    )
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step /= 2
        if value - trial[0] <= tolerance * abs(value):
            return point + step
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
