"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

Identical vectors are first deduplicated into one node. In a large candidate group, the nodes within
half the threshold angle of the centroid form a *core*. By the triangle inequality every pair in a
core is linked, so those links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from nightrate.llm import arrays, circles, frames
from nightrate.llm.components import union_find, with_representatives
from nightrate.llm.cross_polytope import CrossPolytopeLSH, padded_width, unit_rows
from nightrate.llm.superminhash import intersection_sizes
from nightrate.operators.joins import lookup_join, union_by_name
from nightrate.operators.lineage import store, store_and_count

TILE_VECTORS = 128
# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9
_VALUES_PER_BATCH = 1 << 16

Hashers = dict[int, CrossPolytopeLSH]


def group_similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, miss_rate: float = 1e-4, n_probes: int = 4
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` and ``component_id`` (smallest connected id).

    Two rows are linked if their ``embedding`` values have a double-precision cosine similarity of
    at least ``cosine``. There are no false positives. A pair exactly at the threshold is missed
    with a probability of about ``miss_rate``, and more similar pairs far less often. Links are
    counted per block; the full edge list is never materialised.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element.
    Vectors of different dimensions are never linked. Each row counts as a separate vector, so
    duplicate rows link to each other. Null ids sort last. Other columns are ignored. Empty input
    produces empty output.
    """
    if not (0 < cosine < 1 and 0 < miss_rate < 1 and 1 <= n_probes <= 64):
        raise ValueError(
            "cosine and miss_rate lie between 0 and 1, n_probes between 1 and 64"
        )
    hashed = _with_digest(vectors)
    nodes = store(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(struct(frames.id_sort_key("vec_id").alias("rank"), "vec_id")).alias(
                "first"
            ),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    hashers = {
        width: CrossPolytopeLSH.tuned(n_nodes, width, cosine, miss_rate, n_probes)
        for width, n_nodes in _max_nodes_by_width(nodes).items()
    }
    matches = store(_verify_candidates(nodes, hashers, cosine))

    link_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    linked, n_linked = store_and_count(
        with_representatives(nodes, matches.filter("node <> other"))
        .join(link_counts, "node", "left")
        .select(
            "digest", n_links.alias("n_links"), coalesce("head", "first").alias("head")
        )
        .filter("n_links > 0")
    )
    return lookup_join(
        hashed.drop("embedding"), linked, ["digest"], n_linked, "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("head.vec_id", "vec_id").alias("component_id"),
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add a ``digest`` content hash for deduplication, which is null for invalid vectors."""
    input_type = vectors.select("embedding").schema[0].dataType
    is_float32 = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    values = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    digest = struct(
        xxhash64(values).alias("high"), xxhash64(lit(1), values).alias("low")
    )
    is_valid = is_finite & exists(values, lambda x: x != 0)
    digest = when(is_valid, digest).alias("digest")
    return vectors.select(col("vec_id").cast("long"), values.alias("embedding"), digest)


def _max_nodes_by_width(nodes: DataFrame) -> dict[int, int]:
    """Map each padded width to the largest node count of any one dimension.

    Dimensions with a single node are skipped because they need no hashing.
    """
    by_length = (
        nodes.groupBy(size("embedding").alias("length")).count().filter("count > 1")
    )
    # Widths are powers of two, so at most 31 rows are collected.
    by_width = by_length.groupBy(F.length(F.bin(col("length") - 1))).max(
        "count", "length"
    )
    maxima = sorted(row[1:] for row in by_width.collect())
    return {padded_width(length): count for count, length in maxima}


def _verify_candidates(nodes: DataFrame, hashers: Hashers, cosine: float) -> DataFrame:
    entries = frames.map_batches(
        nodes.select("node", "embedding"),
        partial(_assign_buckets, hashers),
        "node long, bucket long, home boolean",
    )
    members = circles.build_candidate_groups(entries.withColumn("load", lit(1)))
    large_groups, n_large = circles.find_large_groups(members, TILE_VECTORS)
    # The list is bounded: a node belongs to at most one candidate group per bucket.
    leaders = members.groupBy("node").agg(collect_list("leader").alias("leaders"))
    candidates = nodes.select("node", "copies", "embedding").join(leaders, "node")

    def compare_members(group_members: DataFrame, node_attrs: DataFrame) -> DataFrame:
        blocks = circles.paired_tiles(group_members, TILE_VECTORS).join(
            node_attrs.hint("merge"), "node"
        )
        schema = "node long, partners long, other long"
        return frames.map_groups(
            blocks, circles.BLOCK_KEYS, partial(_compare_block, cosine), schema
        )

    members = members.withColumn("settled", lit(False))
    if not n_large:
        return compare_members(members, candidates.withColumn("core", col("node")))
    members = lookup_join(members, large_groups, ["leader"], n_large, "left")
    large_members = members.filter("n_tiles IS NOT NULL")
    cores = _find_cores(large_members, n_large, nodes, cosine)
    large_members = circles.mark_largest_subgroup(
        large_members.join(cores, "node", "left"), n_large, "core"
    )
    candidates = candidates.join(cores.drop("partners"), "node", "left")
    matches = compare_members(
        union_by_name([members.filter("n_tiles IS NULL"), large_members]),
        candidates.withColumn("core", coalesce("core", "node")),
    )
    return matches.union(cores.select("node", "partners", "core"))


def _find_cores(
    members: DataFrame, n_large: int, nodes: DataFrame, cosine: float
) -> DataFrame:
    """Return core nodes with their ``core`` (smallest node id) and ``partners`` count within it."""
    # Test each node against its largest group only. Ties go to the smallest leader, which has the
    # most buckets.
    largest_group = expr("min_by(leader, (-n_tiles, leader)) AS leader")
    assignments = members.groupBy("node").agg(largest_group)
    assignments = assignments.join(nodes.select("node", "copies", "embedding"), "node")
    schema = "node long, copies long, leader long, unit array<double>"
    normalised = store(frames.map_batches(assignments, _normalise_batches, schema))
    centroids = (
        normalised.select("leader", posexplode("unit").alias("axis", "value"))
        .groupBy("leader", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("leader")
        .agg(
            sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"),
            sqrt(F.sum(F.pow("value", 2))).alias("norm"),
        )
    )
    centroids = store(centroids)
    normalised = lookup_join(
        normalised,
        centroids,
        ["leader"],
        centroids.agg(F.sum(size("centre"))).first()[0],
    )
    dot = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    near_centroid = normalised.filter(
        dot > (math.sqrt((1 + cosine) / 2) + _MARGIN) * col("norm")
    )
    core_nodes = store(
        near_centroid.groupBy("node", "copies").agg(F.min("leader").alias("leader"))
    )
    totals = core_nodes.groupBy("leader").agg(
        F.min("node").alias("core"), F.sum("copies").alias("all")
    )
    joined = lookup_join(core_nodes, totals, ["leader"], n_large)
    return joined.select("node", "core", (col("all") - col("copies")).alias("partners"))


def _to_unit_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return unit_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small chunks whose vectors all have the same dimension."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            group, chunk_size = batch.filter(lengths == length), max(
                _VALUES_PER_BATCH // length, 1
            )
            yield from (
                group.slice(i, chunk_size) for i in range(0, len(group), chunk_size)
            )


def _normalise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in _split_by_dimension(batches):
        unit_vectors = arrays.matrix_to_list_array(_to_unit_matrix(chunk["embedding"]))
        yield {name: chunk[name] for name in ("node", "copies", "leader")} | {
            "unit": unit_vectors
        }


def _assign_buckets(
    hashers: Hashers, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in _split_by_dimension(batches):
        hasher = hashers.get(padded_width(len(chunk["embedding"][0])))
        if hasher is None:
            continue
        buckets = hasher.buckets(_to_unit_matrix(chunk["embedding"]))
        yield {
            "node": np.repeat(chunk["node"].to_numpy(), buckets.shape[1]),
            "bucket": buckets.ravel(),
            "home": np.arange(buckets.size) % hasher.n_probes == 0,
        }


def _compare_block(
    cosine: float, key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield each linked node's count of linked rows and its union-find root within the block."""
    (leader, low_tile, high_tile), block = key, pa.concat_batches(batches)
    unit_vectors = _to_unit_matrix(block["embedding"])
    cores = block["core"].to_numpy()
    linked = np.triu(unit_vectors @ unit_vectors.T >= cosine, 1) & (
        cores[:, None] != cores
    )
    if low_tile != high_tile:
        tiles = block["tile"].to_numpy()
        linked &= tiles[:, None] != tiles
    if not linked.any():
        return
    # Count a pair that shares several candidate groups only in the one with the smallest leader.
    leaders = block["leaders"].flatten().to_numpy()
    n_leaders = block["leaders"].value_lengths()
    is_earlier = leaders < leader
    n_earlier = arrays.sums(is_earlier, arrays.counts_to_offsets(n_leaders.to_numpy()))
    linked &= intersection_sizes(leaders[is_earlier], n_earlier) == 0

    nodes = block["node"].to_numpy()
    roots = union_find(len(block), *np.nonzero(linked))
    n_links = (linked | linked.T) @ block["copies"].to_numpy()
    has_links = n_links > 0
    yield {
        "node": nodes[has_links],
        "partners": n_links[has_links],
        "other": nodes[roots[has_links]],
    }
