"""Limited-memory BFGS (L-BFGS) optimizer, used to fit the classifiers on size-limited samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def minimize(objective: Objective, x0: np.ndarray, iterations: int) -> np.ndarray:
    """Minimize a smooth `objective` that returns its value and gradient, starting from `x0`."""
    x = x0
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        while True:
            if -(gradient @ step) <= _TOLERANCE * max(abs(value), 1.0):
                return x
            new_value, new_gradient = objective(x + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
