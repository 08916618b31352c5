"""Reports computed during tree training: row predictions, node errors and evaluation metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from nightrate.domain import FEATURES
from nightrate.models import trees, walks
from nightrate.models.blocks import FIT, TEST
from nightrate.models.forest import ReportSpec
from nightrate.models.ledgers import FIRST_TREE_SEAT, Entries, Ledger
from nightrate.models.pruning import topmost

# Predictions are summed as whole nano-euros so the ensemble mean does not depend on row order.
NANO = 1e9

RESIDUAL_KINDS = "signed", "absolute", "drawn"
_BAG_COLUMNS = "other_total", "out_total", "n_out", "first_total"


def verdicts(*roles: int) -> ReportSpec:
    """Build a report with one prediction per tree and listing, filtered to the given roles."""

    def build_batches(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[dict]:
        means = trees.mean_prices(nodes)
        for rows in chunks:
            rows = rows.compress(np.isin(rows["role"], roles))
            leaf = trees.descend(nodes, rows["node"], rows["codes"])
            yield {
                "tree": nodes["tree"][leaf],
                "listing_id": rows["listing_id"],
                "price_eur": rows["price_eur"],
                "is_test": rows["role"] != FIT,
                "draws": rows["draws"].astype("i4"),
                "leaf_id": nodes["node_no"][leaf],
                "verdict": means[leaf],
            }

    schema = (
        "tree int, listing_id long, price_eur double, is_test boolean, draws int,"
        " leaf_id long, verdict double"
    )
    return ReportSpec(schema, build_batches, roles)


def holdout_prediction_sums(scale: float, with_squares: bool = False) -> Ledger:
    """Sum each test listing's predictions into ``total``, in whole units of ``1 / scale`` euros."""

    def build_entries(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[Entries]:
        test_chunks = (rows.compress(rows["role"] == TEST) for rows in chunks)
        for rows, tree, prediction in _predict_chunks(nodes, test_chunks):
            value = np.rint(prediction * scale)
            yield Entries(tree, rows["listing_id"], 0, value)
            if with_squares:
                yield Entries(tree, rows["listing_id"], 1, value * value)

    return Ledger(
        ("total", "squares") if with_squares else ("total",), build_entries, (TEST,)
    )


def bagging_prediction_sums(n_first: int = 0) -> Ledger:
    """Sum each listing's predictions in nano-euros.

    ``out_total`` covers the ``n_out`` trees for which the listing is out-of-bag, and
    ``other_total`` the rest. For test listings, ``first_total`` covers the first ``n_first`` trees.
    """

    def build_entries(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[Entries]:
        for rows, tree, prediction in _predict_chunks(nodes, chunks):
            yield from _bag_entries(rows, tree, np.rint(prediction * NANO), n_first)

    return Ledger(_BAG_COLUMNS, build_entries, (FIT, TEST))


def out_of_bag_predictions(n_trees: int) -> Ledger:
    """Collect out-of-bag predictions for training listings, in tree columns numbered from 1."""

    def build_entries(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[Entries]:
        oob_chunks = (rows.compress(rows["draws"] == 0) for rows in chunks)
        for rows, tree, prediction in _predict_chunks(nodes, oob_chunks):
            yield Entries(tree, rows["listing_id"], tree + 1, prediction)

    return Ledger(tuple(f"tree_{i}" for i in range(n_trees + 1)), build_entries, (FIT,))


def residual_sums(sizes: Sequence[int], n_shown: int, n_first: int = 0) -> Ledger:
    """Sum each listing's signed and absolute residuals in nano-euros and count its in-bag trees.

    A column such as ``signed_10`` covers only the trees added since the previous ensemble size.
    For test listings, ``miss_0`` onwards hold the residuals of the first ``n_shown`` trees, and
    ``first_total`` sums the predictions of the first ``n_first`` trees.
    """
    sum_columns = (f"{kind}_{size}" for size in sizes for kind in RESIDUAL_KINDS)
    columns = *sum_columns, *(f"miss_{i}" for i in range(n_shown)), "first_total"

    def build_entries(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[Entries]:
        for rows, tree, prediction in _predict_chunks(nodes, chunks):
            residual = np.rint((prediction - rows["price_eur"]) * NANO)
            listing_ids = rows["listing_id"].copy()
            column_offset = len(RESIDUAL_KINDS) * np.searchsorted(sizes, tree, "right")
            nonzero_idx = np.flatnonzero(residual != 0)
            in_bag_idx = np.flatnonzero(rows["draws"] > 0)
            shown_idx = np.flatnonzero((tree < n_shown) & (rows["role"] == TEST))
            for row_idx, column, value in (
                (nonzero_idx, column_offset[nonzero_idx], residual[nonzero_idx]),
                (
                    nonzero_idx,
                    column_offset[nonzero_idx] + 1,
                    np.abs(residual[nonzero_idx]),
                ),
                (in_bag_idx, column_offset[in_bag_idx] + 2, 1.0),
                (
                    shown_idx,
                    len(RESIDUAL_KINDS) * len(sizes) + tree[shown_idx],
                    residual[shown_idx],
                ),
            ):
                yield Entries(tree[row_idx], listing_ids[row_idx], column, value)
            yield _first_trees_entries(
                rows, tree, len(columns) - 1, np.rint(prediction * NANO), n_first
            )

    return Ledger(columns, build_entries, (FIT, TEST))


def _bag_entries(
    rows: np.ndarray, tree, prediction: np.ndarray, n_first: int
) -> Iterator[Entries]:
    listing_ids = rows["listing_id"].copy()
    is_oob = (rows["role"] == FIT) & (rows["draws"] == 0)
    yield Entries(tree, listing_ids, is_oob, prediction)
    yield Entries(tree.compress(is_oob), listing_ids.compress(is_oob), 2, 1.0)
    yield _first_trees_entries(rows, tree, 3, prediction, n_first)


def _first_trees_entries(
    rows: np.ndarray, tree, column: int, prediction: np.ndarray, n_first: int
) -> Entries:
    """Return the predictions of the first ``n_first`` trees for test listings."""
    row_idx = np.flatnonzero((tree < n_first) & (rows["role"] == TEST))
    return Entries(
        tree[row_idx], rows["listing_id"][row_idx], column, prediction[row_idx]
    )


def _predict_chunks(nodes: np.ndarray, chunks: Iterator[np.ndarray]) -> Iterator[tuple]:
    """Yield each chunk with the tree index and prediction for each of its rows."""
    routing_table = trees.RoutingTable(nodes)
    means = trees.mean_prices(nodes)
    for rows in chunks:
        leaf = routing_table.descend(rows["node"], rows["codes"])
        yield rows, nodes["tree"][rows["node"]], means[leaf]


def node_errors() -> ReportSpec:
    """Build a report of the train and test error sums each node would have as a leaf.

    ``piece`` identifies a subtree grown within a single row bundle by its root node. Sums are
    complete for nodes in such a subtree and partial for nodes whose ``piece`` is null.
    """
    metrics = ["n_rows", "train_abs", "train_squared", "test_abs", "test_squared"]

    def build_batches(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[dict]:
        means = trees.mean_prices(nodes)
        sums = np.zeros((len(metrics), len(nodes)))
        is_subtree_root = np.zeros(len(nodes), bool)
        for rows in chunks:
            node_idx = trees.descend(nodes, rows["node"], rows["codes"])
            is_subtree_root[rows["node"]] = node_idx != rows["node"]
            price = rows["price_eur"]
            is_train = rows["role"] == FIT
            while len(node_idx):
                error = np.abs(price - means[node_idx])
                row_metrics = [
                    is_train,
                    error * is_train,
                    error**2 * is_train,
                    error * ~is_train,
                    error**2 * ~is_train,
                ]
                start, end = node_idx.min(), node_idx.max() + 1
                for total, values in zip(sums, row_metrics):
                    total[start:end] += np.bincount(node_idx - start, values)
                has_parent = nodes["parent"][node_idx] >= 0
                node_idx = nodes["parent"][node_idx[has_parent]]
                price = price[has_parent]
                is_train = is_train[has_parent]
        visited = np.flatnonzero(sums.any(axis=0))
        parent = nodes["parent"][visited]
        subtree_root = topmost(np.where(is_subtree_root, -1, nodes["parent"]))[visited]
        yield {
            "tree": nodes["tree"][visited],
            "node_no": nodes["node_no"][visited],
            "parent_no": pa.array(nodes["node_no"][parent], mask=parent < 0),
            "piece": pa.array(
                nodes["node_no"][subtree_root], mask=~is_subtree_root[subtree_root]
            ),
            "mean_price": means[visited],
            **dict(zip(metrics, sums[:, visited])),
        }

    schema = "tree int, node_no long, parent_no long, piece long, "
    return ReportSpec(
        schema + _double_columns_ddl("mean_price", *metrics), build_batches, (TEST,)
    )


def evaluation_sums(n_first: int = 0) -> Ledger:
    """Aggregate forest evaluation metrics in one pass over blocks with permutation donor rows.

    Each listing gets its ``bagging_prediction_sums`` plus the change in ``out_total`` from
    permuting each feature. Each tree gets its split gain per feature, rounded to thousandths
    within each row bundle.
    """

    def build_entries(
        nodes: np.ndarray, chunks: Iterator[np.ndarray]
    ) -> Iterator[Entries]:
        routing_table = trees.RoutingTable(nodes)
        node_values = np.rint(trees.mean_prices(nodes) * NANO)
        for rows in chunks:
            leaf, divergent_paths = walks.traverse(routing_table, rows)
            tree = nodes["tree"][rows["node"]]
            prediction = node_values[leaf]
            baseline_idx = np.flatnonzero(rows["walks"] & walks.PLAIN_WALK)
            yield from _bag_entries(
                rows.take(baseline_idx),
                tree[baseline_idx],
                prediction[baseline_idx],
                n_first,
            )
            for row_idx, feature, delta in _permutation_deltas(
                rows, prediction, divergent_paths, node_values[divergent_paths.leaf]
            ):
                column = len(_BAG_COLUMNS) + feature
                yield Entries(tree[row_idx], rows["listing_id"][row_idx], column, delta)
            if rows["draws"].any():
                yield _gain_entries(nodes, rows)

    return Ledger(
        (*_BAG_COLUMNS, *FEATURES), build_entries, (FIT, TEST), row_wise=False
    )


def _permutation_deltas(
    rows: np.ndarray,
    prediction: np.ndarray,
    paths: walks.DivergentPaths,
    permuted_prediction: np.ndarray,
):
    """Yield row indices, features and the change in prediction from permuting each feature.

    When a permuted path diverges in the tree's shared upper levels, the delta comes in two parts:
    a copy of the row adds the new prediction and the original row subtracts the old one.
    """
    yield paths.row, paths.feature, permuted_prediction - prediction[paths.row]
    is_baseline = rows["walks"] & walks.PLAIN_WALK != 0
    copy_idx = np.flatnonzero(~is_baseline)
    yield copy_idx, np.bitwise_count(rows["walks"][copy_idx] - 1) - 1, prediction[
        copy_idx
    ]
    oob_idx = np.flatnonzero(is_baseline & (rows["role"] == FIT) & (rows["draws"] == 0))
    row_idx, feature = walks.find_diverged_paths(rows.take(oob_idx))
    yield oob_idx[row_idx], feature, -prediction[oob_idx[row_idx]]


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


def _gain_entries(nodes: np.ndarray, rows: np.ndarray) -> Entries:
    """Sum split gain per tree and feature, prorating splits shared across bundles by sample weight."""
    start_weights = np.bincount(rows["node"], rows["draws"])
    split_weights = np.zeros(len(nodes))
    node_idx = np.flatnonzero(start_weights)
    weights = start_weights[node_idx]
    left_child = nodes["left"][node_idx]
    # Nodes grown in this bundle come last, and all of their sample weight belongs to it.
    local_nodes = slice(left_child.min(initial=len(nodes), where=left_child >= 0), None)
    split_weights[local_nodes] = nodes["weight"][local_nodes] * (
        nodes["left"][local_nodes] >= 0
    )
    split_weights[node_idx] = weights * (left_child >= 0)
    while len(non_root := np.flatnonzero(nodes["parent"][node_idx] >= 0)):
        node_idx = nodes["parent"][node_idx[non_root]]
        weights = weights[non_root]
        np.add.at(split_weights, node_idx, weights)
    splits = nodes.compress(split_weights > 0)
    flat_idx = splits["tree"] * len(FEATURES) + splits["feature"]
    gains = np.bincount(
        flat_idx, splits["gain"] * split_weights[split_weights > 0] / splits["weight"]
    )
    tree, feature = np.divmod(np.flatnonzero(gains), len(FEATURES))
    scaled_gains = np.rint(gains[gains != 0] / trees.MICRO**2 * 1000)
    return Entries(
        tree, FIRST_TREE_SEAT + tree, len(_BAG_COLUMNS) + feature, scaled_gains
    )
