"""L-BFGS optimisation and probability calibration shared by the lightweight classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_HISTORY_SIZE = 8
_MAX_BACKTRACK_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Use L-BFGS to minimise a convex ``objective`` that returns its value and gradient."""
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        for _ in range(_MAX_BACKTRACK_STEPS):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if value - new_value <= 1e-7 * abs(value):
            break
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few raw scores to a probability (Platt scaling)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        penalties: np.ndarray | float = 0.1,
        counts: np.ndarray | int = 1,
    ):
        """Fit the model on one row of ``scores`` per label.

        ``counts`` are the sample weights and ``penalties`` are the L2 penalties on the slopes.
        """
        design = np.column_stack([scores, np.ones(len(scores))])
        l2_penalties = np.append(np.broadcast_to(penalties, scores.shape[1]), 1e-3)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = design @ weights
            loss = (counts * np.logaddexp(0, np.where(labels, -logits, logits))).sum()
            gradient = counts * (sigmoid(logits) - labels) @ design
            return (
                loss + l2_penalties @ weights**2 / 2,
                gradient + l2_penalties * weights,
            )

        weights = minimise(objective, np.zeros(len(l2_penalties)), max_steps=200)
        return cls(weights[:-1], float(weights[-1]))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores @ self.slopes + self.intercept)
