"""Aggregate statistics used to fit a batch of boosting rounds.

For each leaf of each candidate tree, these hold the gradient sum and the Hessian terms shared with
every other leaf. Pinball loss adds a residual histogram per leaf, whose quantile gives its update.
"""

from __future__ import annotations

import numpy as np

from nightrate.models.losses import Loss, quantize
from nightrate.models.shapes import L2_REGULARIZATION, assign_leaves, build_overlays

# Residual bins, in units of the mean absolute residual: narrow near zero, then 6 percent wide.
_BIN_EDGES = np.sinh(np.arange(-96, 97) / 16) / 8
# Maximum leaf update, as a multiple of its Newton step.
_MAX_STRETCH = 3.0
# Lower bound on residual magnitude in the Hessian weights, in units of the mean absolute residual.
_NEAR_ZERO = 0.5


def compute_block_stats(
    loss: Loss, shapes, codes, residual: np.ndarray, unit: float
) -> np.ndarray:
    """Return a block's sums, one column per leaf; ``unit`` is the global mean absolute residual."""
    overlays = list(build_overlays(assign_leaves(shapes, codes), shapes.shape[1] + 1))
    gradient = loss.gradient(residual)
    leaf_gradients = np.hstack(
        [
            membership @ np.bincount(cell_ids, gradient)
            for cell_ids, membership in overlays
        ]
    )
    if loss.level is None:
        return np.vstack([leaf_gradients, _leaf_overlap_weights(overlays, None)])

    # Pinball loss has a zero Hessian, so use the reweighted least squares (IRLS) approximation.
    weights = np.abs(loss.level - (residual < 0)) / np.maximum(
        np.abs(residual) / unit, _NEAR_ZERO
    )
    overlaps = _leaf_overlap_weights(overlays, quantize(np.sqrt(weights), bits=10) ** 2)
    bins = np.searchsorted(_BIN_EDGES[1:-1], residual / unit)
    counts = [
        _sum_weights_per_leaf(bins, len(_BIN_EDGES) - 1, *overlay, None)
        for overlay in overlays
    ]
    return np.vstack([leaf_gradients, overlaps, np.hstack(counts)])


def _sum_weights_per_leaf(
    group_ids: np.ndarray, n_groups: int, cell_ids, membership, weights
) -> np.ndarray:
    """Sum row weights by group and leaf for one overlay."""
    n_cells = membership.shape[1]
    sums = np.bincount(group_ids * n_cells + cell_ids, weights, n_groups * n_cells)
    return sums.reshape(n_groups, n_cells) @ membership.T


def _leaf_overlap_weights(
    overlays: list[tuple], weights: np.ndarray | None
) -> np.ndarray:
    """Return the total weight of the rows shared by each pair of leaves."""
    blocks = [[None] * len(overlays) for _ in overlays]
    for i, (cell_ids, membership) in enumerate(overlays):
        blocks[i][i] = membership * np.bincount(cell_ids, weights) @ membership.T
        for j in range(i):
            overlap = membership @ _sum_weights_per_leaf(
                cell_ids, membership.shape[1], *overlays[j], weights
            )
            blocks[i][j], blocks[j][i] = overlap, overlap.T
    return np.block(blocks)


class LeafStats:
    """Merged leaf statistics, updated as trees are added. The mean Hessian per row is 1."""

    def __init__(self, loss: Loss, shapes: np.ndarray, sums: np.ndarray, unit: float):
        self._layout = len(shapes), shapes.shape[1] + 1
        sums = sums.reshape(-1, np.prod(self._layout))
        (gradient,), overlap, counts = np.split(sums, [1, 1 + sums.shape[1]])
        step_scale = np.ones(len(gradient))
        if loss.level is not None:
            overlap = overlap * (counts.sum() / overlap.trace())
            quantiles = unit * _histogram_quantiles(counts, loss.level)
            target_gradient = quantiles * (overlap.diagonal() + L2_REGULARIZATION)
            # Rescale all gradients to euros by one factor to keep overlapping leaves consistent.
            gains = gradient * quantiles
            gradient = gradient * (
                target_gradient @ quantiles / max(np.abs(gains).sum(), unit)
            )
            same_sign = gains > 0
            step_scale[same_sign] = np.minimum(
                target_gradient[same_sign] / gradient[same_sign], _MAX_STRETCH
            )
        self._gradient = gradient.reshape(self._layout).copy()
        self._overlap = overlap.reshape(*self._layout, -1)
        self._curvature = overlap.diagonal().reshape(self._layout) + L2_REGULARIZATION
        self._stretch = step_scale.reshape(self._layout)

    def most_gainful(self) -> int:
        return int((self._gradient**2 / self._curvature).sum(axis=1).argmax())

    def add(self, shape_idx: int, learning_rate: float) -> np.ndarray:
        """Add a tree with the given shape, update the gradients and return its leaf values."""
        values = (
            learning_rate
            * self._stretch[shape_idx]
            * self._gradient[shape_idx]
            / self._curvature[shape_idx]
        )
        self._gradient -= (values @ self._overlap[shape_idx]).reshape(self._layout)
        return values


def _histogram_quantiles(counts: np.ndarray, level: float) -> np.ndarray:
    """Estimate each column's quantile, assuming uniform values within a bin; zero if empty."""
    cum_counts = counts.cumsum(axis=0)
    leaves = np.arange(counts.shape[1])

    def value_at_rank(rank: np.ndarray) -> np.ndarray:
        bin_idx = (cum_counts > rank).argmax(axis=0)
        fraction_above = (cum_counts[bin_idx, leaves] - rank - 0.5) / np.maximum(
            counts[bin_idx, leaves], 1
        )
        return _BIN_EDGES[bin_idx + 1] - fraction_above * np.diff(_BIN_EDGES)[bin_idx]

    rank = level * (cum_counts[-1] - 1)
    low = value_at_rank(np.floor(rank))
    high = value_at_rank(np.ceil(rank))
    return np.where(cum_counts[-1] > 0, low + rank % 1 * (high - low), 0)
