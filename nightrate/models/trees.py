"""NumPy kernels for growing squared-error trees: score splits, add children and route rows.

``forest`` runs them in Spark tasks, either on merged histograms or on a bounded set of rows.
Prices are summed as whole micro-euros and randomness comes from a hash of the node's path, so both
modes choose the same splits and a tree does not depend on how the data was partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from nightrate.domain import FEATURES
from nightrate.models.encoding import MAX_BINS, N_NUMERIC, Encoding
from nightrate.operators.vectors import concat_records, take_unchecked

MICRO = 1e6

# Rows whose ``feature`` code is in ``low..high`` go left; ``weight`` and ``total`` are
# their count and price sum. A gain of -1 means there is no split.
SPLIT_DTYPE = np.dtype(
    [("gain", "f8"), ("weight", "f8"), ("total", "f8")]
    + [("feature", "i4"), ("low", "u2"), ("high", "u2")]
)
# The right child is at ``left + 1``; ``left`` is -1 for a leaf. ``m`` columns are sampled per split.
# A split needs remaining depth (``levels``) and a sample weight of at least ``min_leaf`` per side.
NODE_DTYPE = np.dtype(
    [
        ("node_no", "i8"),
        ("key", "u8"),
        ("weight", "f8"),
        ("total", "f8"),
        ("gain", "f8"),
    ]
    + [
        (name, "i4")
        for name in ("tree", "cohort", "m", "levels", "min_leaf", "parent", "left")
    ]
    + [("low", "u2"), ("high", "u2"), ("feature", "i8")],
    align=True,
)
# Bit widths of the feature field and of each of the two code fields in a routing table entry.
_FEATURE_BITS = (len(FEATURES) - 1).bit_length()
_CODE_BITS = 16

# Batch sizes for routing rows and building histograms; they keep working arrays in the CPU cache.
_SENT_ROWS, _COUNTED_ROWS = 16_384, 1_000
# Limits per split search batch: rows, values to sort, and nodes times design columns.
_SLICE_ROWS = 131_072
_SLICE_VALUES = 400_000
_SLICE_CELLS = 600_000
# Use sort-based split search unless a node has more than this many values per histogram slot.
SORTED_PER_SLOT = 3
# Size classes for ordering nodes: the smallest by exact size, then other small nodes, then large.
_SMALL, _LARGE, _FINAL = 8, 9, 10


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


class _Sample(NamedTuple):
    """Sampled rows as plain arrays.

    Each row's sample weight and weighted price in micro-euros are packed into one complex number,
    so a single copy or addition handles both.
    """

    codes: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> _Sample:
        sums = rows["draws"].astype(complex)
        sums.imag = sums.real * np.rint(rows["price_eur"] * MICRO)
        return cls(rows["codes"].copy(), sums)

    @property
    def price(self) -> np.ndarray:
        return self.sums.imag / self.sums.real

    def take(self, row_idx: np.ndarray) -> _Sample:
        return _Sample(
            take_unchecked(self.codes, row_idx, axis=0),
            take_unchecked(self.sums, row_idx),
        )

    def between(self, start: int, end: int) -> _Sample:
        return _Sample(self.codes[start:end], self.sums[start:end])


def mean_prices(nodes: np.ndarray) -> np.ndarray:
    """Return each node's mean price; zero for roots of other tree batches, which have no rows."""
    return nodes["total"] / np.maximum(nodes["weight"], 1) / MICRO


class RoutingTable:
    """Bit-packed node splits for vectorised tree traversal.

    Leaves point to themselves, so finished rows only need to be filtered out periodically.
    Each entry in ``posts`` is one integer. From high to low bits it holds the left child, a margin
    that carries into the child index for codes that go right, the ``low`` code and the feature.
    """

    def __init__(self, nodes: np.ndarray):
        self.is_cut = nodes["left"] >= 0
        left = np.where(self.is_cut, nodes["left"], np.arange(len(nodes)))
        margin = ~(nodes["high"] - nodes["low"]) * self.is_cut
        packed = (left << _CODE_BITS | margin) << _CODE_BITS | nodes["low"]
        self.posts = packed << _FEATURE_BITS | nodes["feature"]

    @staticmethod
    def feature(entries: np.ndarray) -> np.ndarray:
        return entries & (1 << _FEATURE_BITS) - 1

    @staticmethod
    def follow(entries: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Return each code's child. Splits start at zero or match one code, so XOR handles both."""
        child = entries >> _FEATURE_BITS
        distance = child.astype("u2")
        distance ^= code
        child >>= _CODE_BITS
        child += distance
        child >>= _CODE_BITS
        return child

    def descend(self, start_nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the leaf that each row of ``codes`` reaches from its start node."""
        flat_codes = codes.ravel()
        row_nodes = start_nodes.astype(np.intp)
        active_rows = np.flatnonzero(take_unchecked(self.is_cut, row_nodes))
        n_steps = 2
        while len(active_rows):
            for start in range(0, len(active_rows), _SENT_ROWS):
                batch = active_rows[start : start + _SENT_ROWS]
                node_idx = take_unchecked(row_nodes, batch)
                offset = batch * codes.shape[1]
                for _ in range(n_steps):
                    entries = take_unchecked(self.posts, node_idx)
                    node_idx = self.follow(
                        entries,
                        take_unchecked(flat_codes, offset + self.feature(entries)),
                    )
                row_nodes[batch] = node_idx
            active_rows = active_rows.compress(
                take_unchecked(self.is_cut, take_unchecked(row_nodes, active_rows))
            )
            n_steps = min(n_steps + 1, 6)
        return row_nodes


def descend(
    nodes: np.ndarray, start_nodes: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    return RoutingTable(nodes).descend(start_nodes, codes)


def split(
    nodes: np.ndarray, node_idx: np.ndarray, splits: np.ndarray, first_child: int
) -> np.ndarray:
    """Apply ``splits`` in place to ``nodes`` (global indices ``node_idx``) and return the children."""
    split_idx = np.flatnonzero(splits["gain"] >= 0)
    children = nodes.take(split_idx.repeat(2))
    children["parent"] = node_idx[split_idx].repeat(2)
    children["levels"] -= 1
    children["key"] = mix64(~children["key"] + np.arange(len(children), dtype="u8") % 2)
    for name in ("weight", "total"):
        children[name][0::2] = splits[name][split_idx]
        children[name][1::2] -= splits[name][split_idx]
    for name in ("gain", "feature", "low", "high"):
        nodes[name][split_idx] = splits[name][split_idx]
    nodes["left"][split_idx] = first_child + 2 * np.arange(len(split_idx))
    return children


def build_histograms(
    rows: np.ndarray, row_nodes: np.ndarray, is_active: np.ndarray, encoding: Encoding
):
    """Return the active nodes that appear in ``row_nodes`` and a histogram for each.

    Each holds the maximum price, the negated minimum price and ``sums[weight or total, slot]``.
    """
    row_idx = np.flatnonzero(is_active[row_nodes])
    has_rows = np.bincount(row_nodes[row_idx], minlength=len(is_active)) > 0
    dense_idx = (np.cumsum(has_rows) - 1)[row_nodes[row_idx]]
    sample = _Sample.of(rows.take(row_idx))
    n_nodes = np.count_nonzero(has_rows)
    price = sample.price
    sums = _sum_by_bin(sample, encoding, dense_idx, n_nodes)
    extremes = np.full((2, n_nodes), -np.inf)
    np.maximum.at(extremes[0], dense_idx, price)
    np.maximum.at(extremes[1], dense_idx, -price)
    return np.flatnonzero(has_rows), np.hstack([extremes.T, sums.real, sums.imag])


def add_tallies(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    merged = ours + theirs
    merged[:2] = np.maximum(ours[:2], theirs[:2])
    return merged


def find_splits_from_histograms(
    nodes: np.ndarray, histograms: np.ndarray, encoding: Encoding
) -> np.ndarray:
    """Set node weights and totals, and find splits for impure nodes even if the gain is zero."""
    weights, totals = np.split(histograms[:, 2:], 2, axis=1)
    sums = weights.astype(complex)
    sums.imag = totals
    return _find_splits_by_histogram(
        nodes, histograms[:, 0] > -histograms[:, 1], sums, encoding
    )


def grow_subtrees(
    nodes: np.ndarray, rows: np.ndarray, encoding: Encoding
) -> np.ndarray:
    """Grow subtrees from the leaves containing ``rows``, level by level, until no split remains.

    Each active node's rows are stored contiguously. Small nodes use batched sort-based split
    search, and large nodes use histograms.
    """
    sizes = np.bincount(rows["node"], minlength=len(nodes))
    roots = node_idx = np.flatnonzero(sizes)
    levels = [nodes.take(roots)]
    n_nodes = len(nodes)
    parent_histograms = {}
    values_per_row = 1 + N_NUMERIC * levels[0]["m"].max(initial=0) / len(
        encoding.columns
    )
    max_sort_rows = 1 + int(SORTED_PER_SLOT * encoding.first_slot[-1] / values_per_row)
    max_batch_rows = min(int(_SLICE_VALUES / values_per_row), _SLICE_ROWS)

    order = np.argsort(sizes[roots], stable=True)
    rank = np.zeros(len(nodes), np.min_scalar_type(len(order)))
    rank[roots[order]], sizes = np.arange(len(order)), sizes[roots[order]]
    sample = _Sample.of(rows).take(np.argsort(rank[rows["node"]], stable=True))
    while len(order):
        level = levels[-1]
        bounds = np.append(0, sizes.cumsum())
        ordered_nodes = level.take(order)
        n_small = np.count_nonzero(sizes <= max_sort_rows)
        ordered_splits = []
        for batch in _iter_node_batches(
            bounds[: n_small + 1], max_batch_rows, len(encoding.columns)
        ):
            batch_rows = sample.between(bounds[batch.start], bounds[batch.stop])
            ordered_splits.append(
                _find_splits_by_sorting(
                    ordered_nodes[batch], sizes[batch], batch_rows, encoding
                )
            )
        if len(large_idx := order[n_small:]):
            spans = np.empty((2, len(level)), int)
            spans[0, order], spans[1, order] = bounds[:-1], bounds[1:]
            is_impure, sums = _build_level_histograms(
                level, large_idx, spans.T, parent_histograms, sample, encoding
            )
            parent_histograms = dict(zip(node_idx[large_idx].tolist(), sums))
            ordered_splits.append(
                _find_splits_by_histogram(
                    ordered_nodes[n_small:], is_impure, sums, encoding
                )
            )
        ordered_splits = concat_records(ordered_splits)
        splits = empty_splits(len(level))
        splits.put(order, ordered_splits)
        levels.append(split(level, node_idx, splits, n_nodes))

        child, sizes, sample = _partition_child_rows(
            ordered_splits, sizes, sample, max_sort_rows
        )
        order = level["left"][order[child >> 1]] - n_nodes + (child & 1)
        node_idx = n_nodes + np.arange(len(levels[-1]))
        n_nodes += len(node_idx)
    all_nodes = concat_records([nodes, *levels[1:]])
    all_nodes[roots] = levels[0]
    return all_nodes


def _partition_child_rows(
    splits: np.ndarray, sizes: np.ndarray, sample: _Sample, max_sort_rows: int
):
    """Return the active children, their sizes and their rows; node n has children 2n and 2n + 1.

    A single-row child is kept only if its parent is large, as histogram subtraction needs it.
    """
    codes = sample.codes
    starts = sizes.cumsum() - sizes
    flat_idx = splits["feature"].astype(np.intp).repeat(sizes)
    flat_idx += np.arange(0, codes.size, codes.shape[1])
    low, high = (splits[name].astype(codes.dtype) for name in ("low", "high"))
    goes_right = take_unchecked(codes, flat_idx) - low.repeat(sizes) > (
        high - low
    ).repeat(sizes)

    n_right = np.add.reduceat(goes_right, starts, dtype="i4")
    sizes_by_side = (sizes - n_right, n_right)
    labels = []
    for side, child_sizes in enumerate(sizes_by_side):
        size_class = np.where(
            child_sizes > max_sort_rows, _LARGE, np.minimum(child_sizes, _SMALL)
        )
        is_active = (splits["gain"] >= 0) & (
            (child_sizes > 1) | (sizes > max_sort_rows)
        )
        labels.append((2 * np.where(is_active, size_class, _FINAL) + side).astype("u1"))
    row_labels = labels[0].repeat(sizes) + goes_right * (labels[1] - labels[0]).repeat(
        sizes
    )
    labels = np.column_stack(labels).ravel()
    sizes = np.column_stack(sizes_by_side).ravel()
    child = np.argsort(labels, stable=True)[: np.count_nonzero(labels < 2 * _FINAL)]
    sizes = sizes[child]
    return child, sizes, sample.take(np.argsort(row_labels, stable=True)[: sizes.sum()])


def _iter_node_batches(
    bounds: np.ndarray, max_rows: int, n_columns: int
) -> Iterator[slice]:
    """Yield slices of nodes spanning up to ``max_rows`` rows, given the row offsets in ``bounds``."""
    start = 0
    while start < len(bounds) - 1:
        end = bounds.searchsorted(bounds[start] + max_rows, "right") - 1
        end = max(min(end, start + _SLICE_CELLS // n_columns), start + 1)
        yield slice(start, end)
        start = end


def _sum_by_bin(
    sample: _Sample, encoding: Encoding, row_nodes=None, n_nodes: int = 1
) -> np.ndarray:
    """Sum sample weights and weighted prices by node and histogram slot."""
    n_slots = encoding.first_slot[-1]
    n_features = sample.codes.shape[1]
    sums = np.zeros(n_nodes * n_slots, complex)
    slot_offsets = np.tile(
        encoding.first_slot[:-1], min(len(sample.sums), _COUNTED_ROWS)
    )
    for start in range(0, len(sample.sums), _COUNTED_ROWS):
        codes, row_stats = sample.between(start, start + _COUNTED_ROWS)
        bin_idx = slot_offsets[: codes.size] + codes.ravel()
        if n_nodes > 1:
            bin_idx += (row_nodes[start : start + _COUNTED_ROWS] * n_slots).repeat(
                n_features
            )
        np.add.at(sums, bin_idx, row_stats.repeat(n_features))
    return sums.reshape(n_nodes, n_slots)


def _build_level_histograms(
    level,
    large_idx,
    spans,
    parent_histograms: dict,
    sample: _Sample,
    encoding: Encoding,
):
    """Return an impurity flag (whether prices differ) and a histogram for each large node.

    If the parent's histogram is cached, the larger child's is derived by subtracting its sibling's.
    """

    @cache
    def get_histogram(node: int) -> np.ndarray:
        return _sum_by_bin(sample.between(*spans[node]), encoding)[0]

    is_impure = []
    sums = []
    sizes = spans[:, 1] - spans[:, 0]
    for node, parent in zip(large_idx.tolist(), level["parent"][large_idx].tolist()):
        node_rows = sample.between(*spans[node])
        first_price, second_price = node_rows.between(0, 2).price
        is_impure.append(
            first_price != second_price or (node_rows.price != first_price).any()
        )
        use_subtraction = parent in parent_histograms and sizes[node] > sizes[node ^ 1]
        sums.append(
            parent_histograms[parent] - get_histogram(node ^ 1)
            if use_subtraction
            else get_histogram(node)
        )
    return np.array(is_impure), np.array(sums)


class _SplitCandidates(NamedTuple):
    """Candidate splits at ``slot``, with the next non-empty slot (``following``) and left sums."""

    node: np.ndarray
    slot: np.ndarray
    following: np.ndarray
    gain: np.ndarray
    left: np.ndarray


def _find_splits_by_histogram(
    nodes, is_impure: np.ndarray, sums: np.ndarray, encoding: Encoding
):
    """Set node weights and totals from per-slot ``sums`` and find each impure node's best split."""
    node_sums = sums[:, : encoding.widths[0]].sum(axis=1)
    nodes["weight"], nodes["total"] = node_sums.real, node_sums.imag
    is_candidate = (
        is_impure[:, None] & (sums.real > 0) & (sums.real < node_sums.real[:, None])
    )
    is_candidate[:, encoding.slot_column == len(encoding.columns)] = False
    varies = _empty_column_mask(len(nodes), encoding)
    varies[:, :-1] = np.logical_or.reduceat(is_candidate, encoding.column_slot, axis=1)
    is_candidate &= take_unchecked(
        _sample_columns(nodes["key"], nodes["m"], varies), encoding.slot_column, axis=1
    )
    node, slot = _nonzero_2d(is_candidate)
    left_sums = take_unchecked(sums, node * sums.shape[1] + slot)

    numeric_idx = np.flatnonzero(slot < encoding.first_slot[N_NUMERIC])
    bin_sums = left_sums[numeric_idx]
    bin_nodes = node[numeric_idx]
    run_ends = np.flatnonzero(
        np.diff(bin_nodes * N_NUMERIC + encoding.slot_feature[slot[numeric_idx]])
    )
    bin_sums[run_ends + 1] -= node_sums[bin_nodes[run_ends]]
    left_sums[numeric_idx] = bin_sums.cumsum()
    gain = _split_gains(nodes, node, left_sums)
    gain[left_sums.real == node_sums.real[node]] = -1
    return _choose(
        nodes,
        _SplitCandidates(node, slot, np.roll(slot, -1), gain, left_sums),
        encoding,
    )


def _find_splits_by_sorting(
    nodes, sizes: np.ndarray, sample: _Sample, encoding: Encoding
) -> np.ndarray:
    """Find each node's best split by sorting. Rows must be grouped by node, with counts ``sizes``."""
    starts = sizes.cumsum() - sizes
    varies = _empty_column_mask(len(nodes), encoding)
    is_impure = _varies_by_segment(sample.price.view("u8")[:, None], starts)
    feature_varies = _varies_by_segment(sample.codes, starts)
    varies[:, :N_NUMERIC] = feature_varies[:, :N_NUMERIC]
    node_offsets = np.arange(0, varies.size, varies.shape[1]).repeat(sizes)
    # Safe to leave uninitialised: only the entries that rows map to are ever read.
    sums = np.empty(varies.size, complex)
    for feature in range(N_NUMERIC, sample.codes.shape[1]):
        flat_idx = take_unchecked(
            encoding.slot_column[encoding.first_slot[feature] :],
            sample.codes[:, feature],
        )
        flat_idx += node_offsets
        varies.ravel()[flat_idx], sums[flat_idx] = True, 0
        varies.ravel()[flat_idx[starts]] = feature_varies[:, feature]
        np.add.at(sums, flat_idx, sample.sums)
    varies[np.flatnonzero(~is_impure)] = False
    # All splits of a two-row node have equal gain, so use the first column that separates the rows.
    is_sampled = _sample_columns(
        nodes["key"], np.where(sizes > 2, nodes["m"], 1), varies
    )

    node, column = _nonzero_2d(is_sampled)
    numeric_idx = np.flatnonzero(column < N_NUMERIC)
    categorical_idx = np.flatnonzero(column >= N_NUMERIC)
    numeric_splits = _best_thresholds(
        nodes, sizes, sample, node[numeric_idx], column[numeric_idx], encoding
    )
    node = node[categorical_idx]
    column = column[categorical_idx]
    slot = encoding.column_slot[column]
    left_sums = take_unchecked(sums, node * varies.shape[1] + column)
    categorical_splits = _SplitCandidates(
        node, slot, slot, _split_gains(nodes, node, left_sums), left_sums
    )
    return _choose(
        nodes,
        _SplitCandidates(*map(np.concatenate, zip(numeric_splits, categorical_splits))),
        encoding,
    )


def _varies_by_segment(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each column varies within each row segment, comparing eight bytes at a time."""
    words = values.view("u8")
    changes = np.empty_like(words)
    np.bitwise_xor(words[1:], words[:-1], out=changes[1:])
    merged = np.empty((len(starts), words.shape[1]), "u8")
    for row_changes, segment_changes in zip(changes.T, merged.T):
        row_changes[starts] = 0
        np.bitwise_or.reduceat(row_changes, starts, out=segment_changes)
    return merged.view(values.dtype) != 0


def _best_thresholds(
    nodes, sizes, sample: _Sample, node, feature, encoding: Encoding
) -> _SplitCandidates:
    """Sort the rows of each ``node`` by its ``feature`` and return the best candidates per node."""
    starts = sizes.cumsum() - sizes
    lengths = sizes[node]
    bounds = np.append(0, lengths.cumsum())
    code, row_idx = _sorted_runs(sample.codes, starts[node], feature, bounds)
    # Subtract the previous run's total at the start of each run to reset the cumulative sum.
    running_sums = take_unchecked(sample.sums, row_idx)
    running_sums[bounds[1:-1]] -= take_unchecked(
        np.add.reduceat(sample.sums, starts), node[:-1]
    )
    np.cumsum(running_sums, out=running_sums)

    is_candidate = code[:-1] != code[1:]
    is_candidate[bounds[1:-1] - 1] = False
    split_pos = np.flatnonzero(is_candidate)
    run = take_unchecked(np.arange(len(node)).repeat(lengths), split_pos)
    split_nodes = take_unchecked(node, run)
    left_sums = take_unchecked(running_sums, split_pos)
    gain = _split_gains(nodes, split_nodes, left_sums)
    best_idx = _best_split_indices(gain, split_nodes, len(nodes))
    split_pos = split_pos[best_idx]
    first_slot = encoding.first_slot[feature[run[best_idx]]]
    slots = first_slot + code[split_pos], first_slot + code[split_pos + 1]
    return _SplitCandidates(
        split_nodes[best_idx], *slots, gain[best_idx], left_sums[best_idx]
    )


def _sorted_runs(
    codes: np.ndarray, first_row, feature, bounds
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``feature`` codes and row indices per run in ``bounds``, from ``first_row`` on."""
    # Keys pack (run index, code, row). The run index overflows, so sort each wraparound separately.
    row_bits = (len(codes) - 1).bit_length()
    code_bits = (MAX_BINS - 1).bit_length()
    run_shift = row_bits + code_bits
    width = codes.shape[1]
    base_keys = (
        (np.arange(len(feature)) << run_shift)
        + (first_row - bounds[:-1]) * width
        + feature
    )
    keys = base_keys.astype("u4").repeat(bounds[1:] - bounds[:-1])
    keys += np.arange(0, len(keys) * width, width, dtype="u4")
    flat_idx = keys & (1 << run_shift) - 1
    keys -= flat_idx
    keys += take_unchecked(codes, flat_idx).astype("u4") << row_bits
    keys += flat_idx // width
    for start, end in pairwise(
        [*bounds[: -1 : 1 << 32 - run_shift].tolist(), len(keys)]
    ):
        keys[start:end].sort()
    return keys >> row_bits & (1 << code_bits) - 1, keys & (1 << row_bits) - 1


def _empty_column_mask(n_nodes: int, encoding: Encoding) -> np.ndarray:
    """Return a false flag per node and design column, plus a last column for unknown categories."""
    return np.zeros((n_nodes, len(encoding.columns) + 1), bool)


def _nonzero_2d(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, which is slow on 2D arrays."""
    flat_idx = np.flatnonzero(mask)
    row_idx = flat_idx // mask.shape[1]
    return row_idx, flat_idx - row_idx * mask.shape[1]


def _random_column_order(keys: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Hash node keys and columns into priorities that set each node's column sampling order."""
    hashes = keys.astype("u4") ^ columns.astype("u4") * 0x9E3779B1
    hashes *= 0x85EBCA6B
    hashes ^= hashes >> 15
    hashes *= 0xC2B2AE35
    return hashes


def _sample_columns(
    keys: np.ndarray, max_features: np.ndarray, varies: np.ndarray
) -> np.ndarray:
    """Sample ``max_features`` columns per node; keep those that vary, or else the next that does."""
    varies[:, -1] = False
    subsampled_idx = np.flatnonzero(max_features < varies.shape[1] - 1)
    if not len(subsampled_idx):
        return varies
    node_slice = slice(subsampled_idx[0], subsampled_idx[-1] + 1)
    priority = _random_column_order(keys[node_slice, None], np.arange(varies.shape[1]))
    max_features = max_features[node_slice]
    priority[:, -1] = np.iinfo("u4").max
    node_offsets = np.arange(0, priority.size, priority.shape[1])
    masked_priority = priority | varies[node_slice].astype("u4") - 1
    cutoff = np.minimum.reduceat(masked_priority.ravel(), node_offsets)
    multi_idx = np.flatnonzero(max_features > 1)
    sorted_priority = take_unchecked(priority, multi_idx, axis=0)
    sorted_priority.sort()
    cutoff[multi_idx] = np.maximum(
        cutoff[multi_idx],
        take_unchecked(
            sorted_priority,
            node_offsets[: len(multi_idx)] + max_features[multi_idx] - 1,
        ),
    )
    varies[node_slice] &= priority <= cutoff[:, None]
    return varies


def _split_gains(
    nodes: np.ndarray, node: np.ndarray, left_sums: np.ndarray
) -> np.ndarray:
    """Compute each split's gain from its left child's sums; invalid splits get -1.

    Gains are returned as float bits viewed as integers. They are never negative, so order is kept.
    """
    weight = left_sums.real.copy()
    node_weight = take_unchecked(nodes["weight"], node)
    denominator = node_weight - weight
    min_weight = np.where(nodes["levels"] > 0, nodes["min_leaf"], np.inf)
    is_invalid = (
        np.minimum(weight, denominator) < min_weight[node]
        if (min_weight > 1).any()
        else False
    )
    denominator *= weight
    denominator *= node_weight
    weight *= take_unchecked(nodes["total"], node)
    gain = np.multiply(node_weight, left_sums.imag, out=node_weight)
    gain -= weight
    gain *= gain
    with np.errstate(divide="ignore", invalid="ignore"):
        gain /= denominator
    gain_bits = gain.view("i8")
    gain_bits[is_invalid] = -1
    return gain_bits


def _best_split_indices(gain: np.ndarray, node: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the indices of the valid splits with the highest gain per node, including ties."""
    max_gain = np.zeros(n_nodes, "i8")
    np.maximum.at(max_gain, node, gain)
    return np.flatnonzero(gain == take_unchecked(max_gain, node))


def _choose(
    nodes: np.ndarray, candidates: _SplitCandidates, encoding: Encoding
) -> np.ndarray:
    """Select each node's best split. Each column's candidates must be in ascending order.

    Ties are broken by column sampling order, then by lowest threshold.
    """
    node, slot, next_slot, gain, left_sums = candidates
    best_idx = _best_split_indices(gain, node, len(nodes))
    best_key = np.full(len(nodes), np.iinfo(np.intp).max)
    priority = _random_column_order(
        nodes["key"][node[best_idx]], encoding.slot_column[slot[best_idx]]
    ).astype(np.intp)
    np.minimum.at(best_key, node[best_idx], priority << 30 | best_idx)
    best_idx = best_key[best_key < 1 << 62] & (1 << 30) - 1

    node = node[best_idx]
    slot = slot[best_idx]
    left_sums = left_sums[best_idx]
    feature = encoding.slot_feature[slot]
    code = slot - encoding.first_slot[feature]
    is_numeric = feature < N_NUMERIC
    half_gap = (next_slot[best_idx] - slot) // 2
    low = np.where(is_numeric, 0, code)
    high = np.where(is_numeric, code + half_gap, code)
    field_values = (
        gain[best_idx].view(float),
        left_sums.real,
        left_sums.imag,
        feature,
        low,
        high,
    )
    splits = empty_splits(len(nodes))
    for name, values in zip(SPLIT_DTYPE.names, field_values):
        splits[name][node] = values
    return splits


def empty_splits(n_nodes: int) -> np.ndarray:
    splits = np.zeros(n_nodes, SPLIT_DTYPE)
    splits["gain"] = -1
    return splits
