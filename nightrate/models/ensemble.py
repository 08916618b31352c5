"""Serialization, loading and scoring of tree ensembles that are small enough to broadcast."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate.domain import FEATURES
from nightrate.operators.bounded import collect_bounded, create_local_df
from nightrate.session import ship_package
from nightrate.sources import schemas

MAX_MODELS = 10_000
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A tree node. Rows with a value <= ``threshold`` go to ``left_no``, which is -1 at a leaf."""

    cut_column: str
    threshold: float
    left_no: int
    right_no: int
    leaf_value: float


@dataclass(frozen=True)
class Ensemble:
    """A boosted or averaged tree ensemble. Each tree maps zero-based node numbers to nodes."""

    model_name: str
    recipe: str
    slicing: int
    slice_no: int
    n_train: int
    base_price: float
    medians: dict[str, float]
    trees: list[dict[int, Node]]

    def verdicts(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each tree's predictions (leaf values) for the batch."""
        return self._apply(self.trees, batch)

    def staged(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the predictions after each boosting round, starting with round 0."""
        running_totals = accumulate(self.verdicts(batch), initial=np.zeros(len(batch)))
        return (self.base_price + total for total in running_totals)

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        total = sum(self._apply(self._merged_trees, batch), np.zeros(len(batch)))
        return (
            self.base_price + total
            if self.recipe == "boosting"
            else total / len(self.trees)
        )

    @cached_property
    def _merged_trees(self) -> list[dict[int, Node]]:
        """Sum trees with identical splits, common in boosting, so they are traversed once."""
        leaf_sums = defaultdict(float)
        for tree in self.trees:
            nodes = sorted(tree.items())
            splits = tuple((node_no, node[:-1]) for node_no, node in nodes)
            leaf_sums[splits] += np.array([node.leaf_value for _, node in nodes])
        return [
            {
                node_no: Node(*split, value)
                for (node_no, split), value in zip(splits, values)
            }
            for splits, values in leaf_sums.items()
        ]

    def _apply(
        self, trees: list[dict[int, Node]], batch: pa.RecordBatch
    ) -> Iterator[np.ndarray]:
        @cache
        def get_values(label: str) -> np.ndarray:
            feature, is_category, category = label.partition("=")
            if is_category:
                matches = pc.equal(batch[feature], category).fill_null(False)
                return matches.cast(pa.float64()).to_numpy()
            return batch[feature].fill_null(self.medians[feature]).to_numpy()

        return (
            np.broadcast_to(_predict_tree(tree, get_values), len(batch))
            for tree in trees
        )


def _predict_tree(
    tree: dict[int, Node], get_values: Callable[[str], np.ndarray]
) -> np.ndarray:
    """Evaluate a tree bottom-up with vectorized comparisons, which outperform per-row traversal."""
    order = [0]
    for node in map(tree.__getitem__, order):
        if node.left_no >= 0:
            order += node.left_no, node.right_no
        if len(order) > len(tree):
            raise ValueError("a saved tree reaches one of its nodes twice")
    index_type = np.min_scalar_type(-len(order)).type
    leaf_indices = {node_no: index_type(index) for index, node_no in enumerate(order)}
    for node_no in reversed(order):
        column, threshold, left_no, right_no, _ = tree[node_no]
        if left_no >= 0:
            left = leaf_indices.pop(left_no)
            right = leaf_indices.pop(right_no)
            leaf_indices[node_no] = right + (get_values(column) <= threshold).view(
                "i1"
            ) * (left - right)
    return np.array([tree[node_no].leaf_value for node_no in order]).take(
        leaf_indices[0]
    )


def load_ensembles(models_df: DataFrame, nodes_df: DataFrame) -> dict[str, Ensemble]:
    """Load the ensembles in ``models_df``, keyed by name, enforcing size limits on collection."""
    model_rows = collect_bounded(
        models_df.select(schemas.SAVED_MODELS.names), MAX_MODELS, "saved_models"
    )
    ensembles = {
        row.model_name: Ensemble(**row.asDict(recursive=True), trees=[])
        for row in model_rows
    }
    model_nodes_df = nodes_df.where(col("model_name").isin(list(ensembles))).select(
        schemas.SAVED_NODES.names
    )
    table = model_nodes_df.limit(MAX_NODES + 1).toArrow()
    if len(table) > MAX_NODES:
        raise ValueError(
            f"the models have more than {MAX_NODES:,} nodes, too many to broadcast"
        )
    for name, tree_no, node_no, *node in zip(
        *table.sort_by("tree_no").to_pydict().values()
    ):
        trees = ensembles[name].trees
        if tree_no > len(trees):
            trees.append({})
        trees[tree_no - 1][node_no] = Node(*node)
    return dict(sorted(ensembles.items()))


def load_named_ensembles(
    models_df: DataFrame, nodes_df: DataFrame, names: Sequence[str]
) -> list[Ensemble]:
    ensembles = load_ensembles(
        models_df.where(col("model_name").isin(*names)), nodes_df
    )
    if missing := [name for name in names if name not in ensembles]:
        raise ValueError(f"no saved model is named {', '.join(missing)}")
    return [ensembles[name] for name in names]


def as_tables(
    spark: SparkSession, ensembles: Sequence[Ensemble]
) -> tuple[DataFrame, DataFrame]:
    """Serialize ensembles to the model and node DataFrames that ``load_ensembles`` reads."""
    model_rows = [
        [getattr(model, name) for name in schemas.SAVED_MODELS.names]
        for model in ensembles
    ]
    node_rows = [
        (model.model_name, tree_no, node_no, *node)
        for model in ensembles
        for tree_no, tree in enumerate(model.trees, start=1)
        for node_no, node in sorted(tree.items())
    ]
    models_df = create_local_df(spark, model_rows, schemas.SAVED_MODELS)
    return models_df, create_local_df(spark, node_rows, schemas.SAVED_NODES)


def predict_ensembles(spark: SparkSession, ensembles: Sequence[Ensemble]) -> Column:
    """Return a struct of predictions from the row's 16 features, with one field per model name."""
    names = [model.model_name for model in ensembles]

    def predict(models: Sequence[Ensemble], batch: pa.RecordBatch) -> pa.Array:
        return pa.StructArray.from_arrays(
            [model.predict(batch) for model in models], names
        )

    return_type = StructType([StructField(name, DoubleType()) for name in names])
    return _feature_udf(spark, ensembles, predict, return_type)


def predict_per_tree(spark: SparkSession, ensemble: Ensemble) -> Column:
    """Return an array column of per-tree predictions, in tree order."""

    def predict(model: Ensemble, batch: pa.RecordBatch) -> pa.Array:
        flat = np.array(list(model.verdicts(batch)), dtype=float).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(model.trees), flat
        )

    return _feature_udf(spark, ensemble, predict, ArrayType(DoubleType()))


def _feature_udf(
    spark: SparkSession, models, predict_fn, return_type: DataType
) -> Column:
    ship_package(spark)
    models_bc = spark.sparkContext.broadcast(models)

    @arrow_udf(return_type)
    def score(features: pa.Array) -> pa.Array:
        return predict_fn(models_bc.value, pa.RecordBatch.from_struct_array(features))

    # Mark as nondeterministic so Catalyst does not rerun the UDF for every filter on the result.
    return score.asNondeterministic()(struct(*FEATURES))


def partial_sums(
    listings_df: DataFrame,
    ensembles: Sequence[Ensemble],
    agg_fn: Callable[[Sequence[Ensemble], pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Pre-aggregate each batch of listings to avoid shuffling one row per listing and tree."""
    ship_package(listings_df.sparkSession)
    models_bc = listings_df.sparkSession.sparkContext.broadcast(ensembles)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(arrow_schema.names, row))
                for row in agg_fn(models_bc.value, batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return listings_df.select(*FEATURES, "price_eur").mapInArrow(
        aggregate_partition, schema
    )
