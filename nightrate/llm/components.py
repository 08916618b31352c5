"""Connected components using union-find within partitions and graph contraction across them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, min_by

from nightrate.llm import frames
from nightrate.llm.arrays import mix64, generate_salts
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import store, store_and_count

LINKS_PER_TASK = 500_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return the smallest member of each node's set."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := parents[parents], parents):
            parents = compressed
        left, right = parents[left], parents[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parents


def connected_components(edges_df: DataFrame, level: int = 0) -> tuple[DataFrame, int]:
    """Return the component id (``root``) of each ``node`` with an edge, and the node count.

    ``edges_df`` has the columns ``node`` and ``other``. Edges are partitioned evenly regardless of
    their endpoints, so a very large component causes no skew. Each node is then contracted into
    its local root with the lowest hash, which shrinks the graph by a constant factor in expectation.
    """
    edges_df, n_edges = store_and_count(edges_df.select("node", "other"))
    n_partitions = max(math.ceil(n_edges / LINKS_PER_TASK), 1)
    forests_df = frames.map_batches(
        edges_df.repartition(n_partitions),
        partial(_build_spanning_forest, level),
        "node long, root long, luck long",
    )
    if n_partitions == 1:
        return store_and_count(forests_df.drop("luck"))

    forests_df = store(forests_df)
    parents_df, n_nodes = store_and_count(
        forests_df.groupBy("node").agg(min_by("root", "luck").alias("to"))
    )
    for endpoint in ("node", "root"):
        forests_df = lookup_join(
            forests_df, parents_df.toDF(endpoint, f"{endpoint}_to"), [endpoint], n_nodes
        )
    contracted_edges_df = forests_df.filter("node_to <> root_to").select(
        greatest("node_to", "root_to").alias("node"),
        least("node_to", "root_to").alias("other"),
    )
    parent_roots_df, n_parents = connected_components(
        contracted_edges_df.distinct(), level + 1
    )
    resolved_df = lookup_join(
        parents_df, parent_roots_df.toDF("to", "root"), ["to"], n_parents, "left"
    )
    return (
        store(resolved_df.select("node", coalesce("root", "to").alias("root"))),
        n_nodes,
    )


def _build_spanning_forest(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        endpoints = np.hstack(endpoints).ravel()
        hashes = mix64(endpoints.view(np.uint64) + generate_salts(1, level)).view(
            np.int64
        )
        unique_hashes, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = union_find(len(unique_hashes), *inverse_idx.reshape(2, -1))
        yield {
            "node": endpoints[first_idx],
            "root": endpoints[first_idx][roots],
            "luck": unique_hashes[roots],
        }


def with_representatives(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``head``: the minimum ``first`` in the node's component, or null for isolated nodes."""
    roots_df, n_connected = connected_components(edges_df)
    connected_df = roots_df.join(nodes_df.select("node", "first"), "node")
    representatives_df = connected_df.groupBy("root").agg(F.min("first").alias("head"))
    return nodes_df.join(
        lookup_join(roots_df, representatives_df, ["root"], n_connected).drop("root"),
        "node",
        "left",
    )
