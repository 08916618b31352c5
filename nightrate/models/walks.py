"""Tree traversal for each original row and for one permuted variant per feature.

Path 0 is the original row; path f + 1 replaces feature f with a donor row's value. The ``walks``
field is a bitmask of the paths a record represents, so paths share one record while they take the
same branches. A path that diverges continues in its own copy, whose codes hold the donor's value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nightrate.domain import FEATURES
from nightrate.models.trees import RoutingTable
from nightrate.operators.vectors import concat_records, take_unchecked

PLAIN_WALK = 1
EVERY_WALK = (2 << len(FEATURES)) - 1
# Number of levels to descend before removing rows that have reached a leaf from the active set.
_STEPS = 3


class DivergentPaths(NamedTuple):
    """Paths that diverge from ``row`` when ``feature`` is permuted, with ``codes`` and ``leaf``."""

    row: np.ndarray
    feature: np.ndarray
    codes: np.ndarray
    leaf: np.ndarray


def traverse(
    routing_table: RoutingTable, rows: np.ndarray
) -> tuple[np.ndarray, DivergentPaths]:
    """Return the leaf each row reaches from its current node, and the paths that diverge."""
    codes = rows["codes"].copy()
    donors = rows["donor"].copy()
    end_nodes = rows["node"].astype(np.intp)
    row_idx = np.flatnonzero(np.bitwise_count(rows["walks"]) > 1)
    nodes = end_nodes[row_idx]
    path_mask = rows["walks"][row_idx] >> 1
    flat_indices = [row_idx[:0]]
    start_nodes = [row_idx[:0]]
    while len(row_idx):
        offset = row_idx * len(FEATURES)
        for _ in range(_STEPS):
            entries = take_unchecked(routing_table.posts, nodes)
            feature = routing_table.feature(entries)
            flat_idx, feature_bit = offset + feature, path_mask & 1 << feature
            nodes, donor_nodes = (
                routing_table.follow(entries, take_unchecked(x, flat_idx))
                for x in (codes, donors)
            )
            diverging = np.flatnonzero((nodes != donor_nodes) & (feature_bit != 0))
            path_mask[diverging] ^= feature_bit[diverging]
            flat_indices.append(flat_idx[diverging])
            start_nodes.append(donor_nodes[diverging])
        end_nodes[row_idx], active = nodes, np.flatnonzero(
            take_unchecked(routing_table.is_cut, nodes)
        )
        row_idx = row_idx[active]
        nodes = nodes[active]
        path_mask = path_mask[active]

    flat_idx = np.concatenate(flat_indices)
    row_idx, feature = np.divmod(flat_idx, len(FEATURES))
    permuted = take_unchecked(codes, row_idx, axis=0)
    permuted.ravel()[np.arange(0, permuted.size, len(FEATURES)) + feature] = (
        take_unchecked(donors, flat_idx)
    )
    diverged = DivergentPaths(
        row_idx,
        feature,
        permuted,
        routing_table.descend(np.concatenate(start_nodes), permuted),
    )
    return routing_table.descend(end_nodes, codes), diverged


def find_diverged_paths(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each diverged path, for rows that began with all paths."""
    diverged_mask = ((rows["walks"] ^ EVERY_WALK) >> 1).astype("<u4").view("u1")
    return np.divmod(
        np.flatnonzero(np.unpackbits(diverged_mask, bitorder="little").view(bool)), 32
    )


def route_to_leaves(routing_table: RoutingTable, rows: np.ndarray) -> np.ndarray:
    """Route rows to their leaves, appending a copy of the row for each path that diverges."""
    if "walks" not in rows.dtype.names:
        rows["node"] = routing_table.descend(rows["node"], rows["codes"])
        return rows
    rows["node"], diverged = traverse(routing_table, rows)
    copies = rows.take(diverged.row)
    path_bits = 2 << diverged.feature
    copies["node"], copies["codes"], copies["walks"] = (
        diverged.leaf,
        diverged.codes,
        path_bits,
    )
    # Single-path records never use these fields, and zeros compress well in the shuffle.
    copies["donor"] = copies["price_eur"] = 0
    np.subtract.at(rows["walks"], diverged.row, path_bits)
    return concat_records([rows, copies])
