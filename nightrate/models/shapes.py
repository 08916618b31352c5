"""NumPy kernels for boosting on one block: assign rows to leaves and build node histograms.

A *shape* is a tree structure without leaf values: a list of splits (leaf, feature, low, high).
Split j moves the rows of ``leaf`` whose code is in ``low..high`` to the new leaf j + 1; unused
splits have a leaf of -1. ``codes`` is indexed as ``[feature, row]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np

from nightrate.domain import FEATURES
from nightrate.models.encoding import N_NUMERIC, Encoding, design_label
from nightrate.models.ensemble import Node
from nightrate.operators.vectors import take_unchecked

# Added to each leaf's Hessian to shrink the values of leaves with very few rows.
L2_REGULARIZATION = 1.0
# Maximum cells per overlay and rows per batch; both keep the working set in the CPU cache.
MAX_OVERLAY_CELLS = 200
_CACHED_ROWS = 1_024

# A split is (feature, low, high). A path identifies a node by its ancestors' splits and outcomes.
Split = tuple[int, int, int]
Path = tuple[tuple[Split, bool], ...]
ROOT: Path = ()


def _split_mask(codes: np.ndarray, feature: int, low: int, high: int) -> np.ndarray:
    return codes[feature] == low if low else codes[feature] <= high


def assign_leaves(shapes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in every shape."""
    leaf_ids = np.zeros(
        (len(shapes), codes.shape[1]), np.min_scalar_type(shapes.shape[1])
    )
    get_mask = cache(partial(_split_mask, codes))
    for row_leaves, shape in zip(leaf_ids, shapes.tolist()):
        for new_leaf, (leaf, *split) in enumerate(shape, start=1):
            if leaf >= 0:
                mask = (
                    get_mask(*split)
                    if new_leaf == 1
                    else get_mask(*split) & (row_leaves == leaf)
                ).view("u1")
                row_leaves += (
                    mask
                    if new_leaf - leaf == 1
                    else mask * row_leaves.dtype.type(new_leaf - leaf)
                )
    return leaf_ids


def build_overlays(
    leaf_ids: np.ndarray, n_leaves: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge consecutive shapes into overlays while they fit within ``MAX_OVERLAY_CELLS`` cells.

    A cell groups rows that share a leaf in every merged shape. An overlay holds each row's cell
    index and a leaf-by-cell indicator matrix, so one aggregation by cell serves all of its shapes.
    """
    cell_ids = np.zeros(leaf_ids.shape[1], np.intp)
    membership = np.zeros((0, 1))
    for row_leaves in leaf_ids:
        refined_ids = cell_ids * n_leaves + row_leaves
        occupied = np.bincount(refined_ids) > 0
        if len(membership) and np.count_nonzero(occupied) > MAX_OVERLAY_CELLS:
            yield cell_ids, membership
            refined_ids = row_leaves
            occupied = np.bincount(row_leaves) > 0
            membership = np.zeros((0, 1))
        parent_cell, leaf = np.divmod(np.flatnonzero(occupied), n_leaves)
        membership = np.vstack(
            [membership[:, parent_cell], np.arange(n_leaves)[:, None] == leaf]
        )
        cell_ids = take_unchecked(occupied.cumsum() - 1, refined_ids)
    yield cell_ids, membership


def build_histograms(
    paths: Sequence[Path], codes, gradient: np.ndarray, first_slot: np.ndarray
):
    """Return per-node histograms, indexed as ``[node, row count or gradient sum, slot]``."""
    max_grad = gradient.max(initial=0)
    min_grad = gradient.min(initial=0)
    if ((gradient == max_grad) | (gradient == min_grad) | (gradient == 0)).all():
        n_zero, n_pos, n_neg = _counts_by_sign(paths, codes, gradient, first_slot)
        return np.stack(
            [n_zero + n_pos + n_neg, max_grad * n_pos + min_grad * n_neg], axis=1
        )

    slots = np.ascontiguousarray(codes.T) + first_slot[:-1].astype("u2")
    # Pack count and gradient into one complex number so a single addition accumulates both.
    sums = np.zeros((len(paths), first_slot[-1]), complex)
    row_stats = 1 + 1j * gradient
    for node, row_idx in _iter_node_rows(paths, codes, _CACHED_ROWS):
        bin_idx = take_unchecked(slots, row_idx, axis=0).ravel().astype(np.intp)
        np.add.at(sums[node], bin_idx, row_stats[row_idx].repeat(len(FEATURES)))
    return np.stack([sums.real, sums.imag], axis=1)


def _counts_by_sign(
    paths: Sequence[Path], codes, gradient: np.ndarray, first_slot: np.ndarray
):
    """Return ``counts[sign, node, slot]``, a sufficient statistic for pinball loss gradients."""
    n_slots = int(first_slot[-1])
    index_dtype = np.min_scalar_type(3 * n_slots)
    bin_idx = codes + first_slot[:-1, None].astype(index_dtype)
    bin_idx += ((gradient > 0) * n_slots + (gradient < 0) * (2 * n_slots)).astype(
        index_dtype
    )
    bin_idx = np.ascontiguousarray(bin_idx.T)
    counts = np.zeros((len(paths), 3 * n_slots), int)
    for node, row_idx in _iter_node_rows(paths, codes, 4 * _CACHED_ROWS):
        counts[node] += np.bincount(
            take_unchecked(bin_idx, row_idx, axis=0).ravel(), minlength=3 * n_slots
        )
    return counts.reshape(len(paths), 3, n_slots).swapaxes(0, 1)


def _iter_node_rows(
    paths: Sequence[Path], codes, batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node's index with the indices of its rows, in batches of ``batch_size``."""
    get_branch_mask = cache(
        lambda split, matches: (
            _split_mask(codes, *split) if matches else ~_split_mask(codes, *split)
        )
    )
    for node, path in enumerate(paths):
        in_node = np.ones(codes.shape[1], bool)
        for branch in path:
            in_node &= get_branch_mask(*branch)
        row_idx = np.flatnonzero(in_node)
        yield from (
            (node, row_idx[start : start + batch_size])
            for start in range(0, len(row_idx), batch_size)
        )


def shape_to_tree(
    shape: np.ndarray, values: np.ndarray, encoding: Encoding
) -> dict[int, Node]:
    """Convert a shape to the stored model format, with decoded thresholds and leaf values."""
    nodes, leaf_to_node = {}, [0]
    for leaf, feature, _, code in shape[shape[:, 0] >= 0].tolist():
        name = FEATURES[feature]
        left = 2 * len(nodes) + 1
        right = 2 * len(nodes) + 2
        if feature < N_NUMERIC:
            condition = (name, float(encoding.edges[feature][code]))
            matched_child = left
            unmatched_child = right
        else:
            label = design_label(name, encoding.categories(name)[code])
            condition = (label, 0.5)
            matched_child = right
            unmatched_child = left
        nodes[leaf_to_node[leaf]] = Node(*condition, left, right, 0.0)
        leaf_to_node[leaf] = unmatched_child
        leaf_to_node.append(matched_child)
    leaves = zip(leaf_to_node, values.tolist())
    return nodes | {node_no: Node("", 0.0, -1, -1, value) for node_no, value in leaves}
