"""Loss functions and early stopping for gradient boosting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from nightrate.models.encoding import Encoding

EARLY_STOPPING_ROUNDS = 20


def quantize(values: np.ndarray, bits: int = 30) -> np.ndarray:
    """Round to multiples of ``2**-bits`` so sums do not depend on how rows are partitioned."""
    return np.rint(values * 2**bits) / 2**bits


@dataclass(frozen=True)
class Loss:
    """Squared error if ``level`` is None, otherwise the pinball loss for that quantile."""

    level: float | None

    def __post_init__(self):
        if self.level is not None and not 0 < self.level < 1:
            raise ValueError(f"a quantile must lie between 0 and 1, got {self.level}")

    @classmethod
    def named(cls, name: str) -> Loss:
        levels = {"squared": None, "absolute": 0.5}
        if name not in levels:
            raise ValueError(
                f"unknown loss {name!r}; the known ones are {', '.join(levels)}"
            )
        return cls(levels[name])

    def start(self, encoding: Encoding) -> float:
        """Return the initial prediction: the mean price or its quantile, interpolated if needed."""
        if self.level is None:
            return encoding.mean_price
        return float(np.interp(self.level, *zip(*encoding.price_quantiles.items())))

    def gradient(self, residual: np.ndarray) -> np.ndarray:
        """Return each row's negative gradient, the target the trees are fitted to."""
        if self.level is None:
            return quantize(residual)
        return quantize((self.level - (residual < 0)) * (residual != 0))

    def watched_error(self, residuals: np.ndarray) -> np.ndarray:
        """Sum absolute error over the last axis, weighted asymmetrically for non-median quantiles."""
        asymmetry = 0 if self.level is None else 2 * self.level - 1
        return np.abs(residuals).sum(axis=-1) + (
            asymmetry * residuals.sum(axis=-1) if asymmetry else 0
        )


def find_best_round(losses: Sequence[float]) -> int:
    """Return the best round (1-based), stopping after ``EARLY_STOPPING_ROUNDS`` without improvement."""
    best_idx = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_idx] * (1 - 1e-9):
            best_idx = index
        elif index - best_idx >= EARLY_STOPPING_ROUNDS:
            break
    return best_idx + 1
