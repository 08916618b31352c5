"""Distributed training of unpruned trees, bagging ensembles and random forests.

An unpruned tree is as large as its training set, so no single process holds it. It has two parts:

1. The *crown* (top levels). Each block builds per-node histograms, a shuffle merges them, and
   the best splits are applied; one job per level covers all trees. This repeats until each
   node is small enough for one task.
2. The *bundles* (size-bounded groups of crown leaves). Rows are shuffled to their leaf's bundle,
   where the subtrees are trained locally. Scoring-only rows share the shuffle and are streamed
   through the subtrees, and a ``ReportSpec`` converts the results to DataFrame rows.

The crown is broadcast and has a fixed node budget. Nodes that are still too large when it runs out
have their rows spilled to shared storage and are grown the same way, one batch at a time.

The shuffle holds every row once per tree, so an ensemble is trained in *waves*: batches of trees
sized to fit the cluster's disks. A wave's shuffle is released before the next wave begins. Growing
a crown shuffles no rows, so several waves share the same jobs for that phase.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from nightrate.domain import FEATURES
from nightrate.models import trees, walks
from nightrate.models.blocks import FIT, MAX_TASKS, Blocks
from nightrate.models.encoding import Encoding
from nightrate.operators.bootstrap import (
    bookmarks,
    count_blocks,
    draw_counts_from_state,
)
from nightrate.operators.joins import union_by_name
from nightrate.operators.lineage import settle, materialize_and_release_shuffles
from nightrate.operators.vectors import (
    add_in_order,
    concat_records,
    map_records,
    sum_vectors,
)
from nightrate.session import scratch_path

# Sample count of the largest subtree trained in one task, and of a typical bundle of smaller ones.
SUBTREE_DRAWS = 250_000
BUNDLE_DRAWS = 60_000
BUNDLES_PER_TASK = 16
# Each bundle has per-level overhead, so past this count prefer larger bundles to more of them.
BUNDLES_PER_CORE = 12
# Node limits: added per crown, split per pass, and evaluated per task.
CROWN_NODES = 32_768
OPEN_NODES = 4_096
NODES_PER_TASK = 512
# Histogram slots that a task holds in one pass; high cardinality means fewer nodes per pass.
OPEN_SLOTS = 8_000_000
CHUNK_ROWS = 50_000
# Rows times trees shuffled per core in a wave, about 30 bytes each. A wave has at least one tree.
WAVE_ROWS_PER_CORE = 5_000_000
# Waves share crown jobs as long as no level can exceed this many open nodes.
SHARED_NODES = 1_024

_SHUFFLE_SCHEMA = "cohort int, riding boolean, part int, rows binary"
# Bit width of the node number range reserved for each crown and bundle.
_NODE_BITS = 24
# A positional row ID is the block's part, then this many bits for the index among its scored rows.
SEAT_BITS = 32


class TreeSpec(NamedTuple):
    """Settings for one tree: its cohort, bootstrap sample and ``m`` columns sampled per split.

    None means every row once for ``sample``, all columns for ``m`` and no limit for ``max_depth``.
    A split must leave at least ``min_leaf`` samples on each side, counting repeated draws.
    """

    cohort: int = 0
    sample: int | None = None
    m: int | None = None
    max_depth: int | None = None
    min_leaf: int = 1


def build_bagging_specs(
    n_trees: int, cohort: int = 0, m: int | None = None, **size: int
) -> list[TreeSpec]:
    """Return specs for a cohort's first bootstrap samples; set ``m`` for a random forest."""
    return [TreeSpec(cohort, sample, m, **size) for sample in range(n_trees)]


def default_max_features(encoding: Encoding) -> int:
    return max(1, len(encoding.columns) // 3)


@dataclass(frozen=True)
class ReportSpec:
    """The output to produce from each trained bundle.

    ``describe(nodes, chunks)`` yields batches of ``schema`` from the trained nodes and the rows
    routed to them: the in-bag rows plus any rows with a role in ``scored_roles``.
    If ``seated``, scored rows carry a positional row ID instead of their ``listing_id``.
    If ``row_wise``, the output does not depend on which leaves share a bundle.
    """

    schema: str
    describe: Callable[[np.ndarray, Iterator[np.ndarray]], Iterator[dict]]
    scored_roles: tuple[int, ...]
    seated: bool = False
    row_wise: bool = False


def grow(
    blocks: Blocks,
    specs: Sequence[TreeSpec],
    seed: int,
    report: ReportSpec,
    predicate: str = "true",
) -> DataFrame:
    """Train the trees and return report rows matching ``predicate``; ``tree`` indexes ``specs``."""
    parts = (
        part.filter(predicate)
        for part in iter_report_parts(blocks, specs, seed, report)
    )
    first_df = next(parts)
    second_df = next(parts, None)
    if second_df is None:
        return first_df
    path = scratch_path(blocks.spark, "tree-reports")
    for part in chain([first_df, second_df], parts):
        materialize_and_release_shuffles(part).write.parquet(path, mode="append")
    return blocks.spark.read.schema(report.schema).parquet(path)


def train_and_aggregate(
    blocks: Blocks,
    specs: Sequence[TreeSpec],
    seed: int,
    report: ReportSpec,
    keys: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    """Train the trees and sum the report's ``measures`` per key, merging one wave at a time.

    Measures should be integers, so that the sums do not depend on how trees are split into waves.
    """
    # Map-side aggregation only helps when a task sees each listing in several trees.
    scattered = _rows_per_tree(blocks, specs) > BUNDLES_PER_TASK * SUBTREE_DRAWS // 3
    totals_df = None
    for part in iter_report_parts(blocks, specs, seed, report):
        totals_df = materialize_and_release_shuffles(
            _merge_into_totals(part, totals_df, keys, measures, scattered)
        )
    return totals_df


def _merge_into_totals(
    part: DataFrame, totals_df: DataFrame | None, keys, measures: dict, scattered: bool
):
    """Add a report part to the totals. If ``scattered``, shuffle before measures widen the rows."""
    key_names = part.select(*keys).columns
    df = part.select("*", *(key for key in keys if isinstance(key, Column)))
    if totals_df is not None:
        df = union_by_name(
            [df, totals_df.select(*key_names, struct(*measures).alias("so_far"))]
        )
        previous_totals = col("so_far")
        measures = {
            name: when(previous_totals.isNull(), value).otherwise(previous_totals[name])
            for name, value in measures.items()
        }
    grouped = (df.repartition(*key_names) if scattered else df).groupBy(*key_names)
    return grouped.agg(*(F.sum(value).alias(name) for name, value in measures.items()))


def get_root_split_features(
    blocks: Blocks, specs: Sequence[TreeSpec], seed: int
) -> list[str | None]:
    """Return each tree's root split feature without training the rest of the tree."""
    root_indices = np.arange(len(specs))
    source = _build_root_source(blocks, specs, seed)
    roots = _cut_level(source, _init_root_nodes(blocks, specs, seed), root_indices)[
        : len(specs)
    ]
    return [FEATURES[root["feature"]] if root["left"] >= 0 else None for root in roots]


def iter_report_parts(
    blocks: Blocks, specs: Sequence[TreeSpec], seed: int, report: ReportSpec
):
    """Yield the report as a series of DataFrames, each backed by a shuffle of bounded size."""
    roots = _init_root_nodes(blocks, specs, seed)
    builder = _ForestBuilder(report)
    row_budget = WAVE_ROWS_PER_CORE * blocks.spark.sparkContext.defaultParallelism
    n_waves = math.ceil(
        len(specs) / max(row_budget // _rows_per_tree(blocks, specs), 1)
    )
    waves = np.array_split(np.arange(len(specs)), n_waves)
    max_open_nodes = len(waves[0]) * (
        _draws_per_tree(blocks, specs) // SUBTREE_DRAWS + 1
    )
    source = _build_root_source(blocks, specs, seed, report.scored_roles, report.seated)
    step = max(SHARED_NODES // max_open_nodes, 1)
    for start in range(0, n_waves, step):
        yield from builder.grow(source, roots, waves[start : start + step])


def _draws_per_tree(blocks: Blocks, specs: Sequence[TreeSpec]) -> int:
    return max(blocks.encodings[spec.cohort].n_rows for spec in specs)


def _rows_per_tree(blocks: Blocks, specs: Sequence[TreeSpec]) -> int:
    return blocks.n_scored + _draws_per_tree(blocks, specs)


@dataclass(frozen=True)
class _RowSource:
    """Records that ``unpack`` deserializes into chunks of rows, each assigned to a crown node."""

    frame: DataFrame
    unpack: Callable[[dict, Sequence[int], bool], Iterable[np.ndarray]]
    n_tasks: int
    encodings: dict[int, Encoding]
    row_type: np.dtype


def _init_root_nodes(
    blocks: Blocks, specs: Sequence[TreeSpec], seed: int
) -> np.ndarray:
    roots = np.zeros(len(specs), trees.NODE_DTYPE)
    roots["node_no"] = roots["tree"] = np.arange(len(specs))
    roots["parent"] = roots["left"] = -1
    for root, (cohort, sample, m, max_depth, min_leaf) in zip(roots, specs):
        n_columns = len(blocks.encodings[cohort].columns)
        root["cohort"], root["m"] = cohort, min(m or n_columns, n_columns)
        root["levels"] = np.iinfo("i4").max if max_depth is None else max_depth
        root["min_leaf"] = max(min_leaf, 1)
        entropy = [seed % 2**64, cohort, sample or 0]
        root["key"] = np.random.SeedSequence(entropy).generate_state(1, np.uint64)[0]
    return roots


def _with_rng_states(blocks: Blocks, specs: Sequence[TreeSpec], seed: int) -> DataFrame:
    """Add RNG states (``bookmarks``) to each block, so a pass draws only the samples it needs."""
    n_samples = max(
        (spec.sample + 1 for spec in specs if spec.sample is not None), default=0
    )
    if not n_samples:
        return blocks.frame
    sizes = {
        cohort: (enc.n_rows, count_blocks(enc.n_rows))
        for cohort, enc in blocks.encodings.items()
    }

    def add_rng_states(records: Iterator[dict]) -> Iterator[dict]:
        for block in records:
            cohort = block["cohort"]
            rng_states = list(
                bookmarks(*sizes[cohort], block["part"], n_samples, seed, cohort)
            )
            yield {name: [value] for name, value in block.items()} | {
                "bookmarks": [rng_states]
            }

    schema = "cohort int, part int, rows binary, bookmarks array<string>"
    return settle(map_records(blocks.frame, add_rng_states, schema))


def _build_root_source(
    blocks: Blocks,
    specs: Sequence[TreeSpec],
    seed: int,
    scored_roles=(),
    use_positional_ids: bool = False,
) -> _RowSource:
    """Build a source that lazily replicates each block's rows for every requested tree."""
    encodings = blocks.encodings
    row_type = blocks.row_type

    def unpack(
        block: dict, tree_ids: Sequence[int], include_scoring: bool
    ) -> Iterator[np.ndarray]:
        rows = np.frombuffer(bytearray(block["rows"]), row_type)
        n_fit = np.count_nonzero(rows["role"] == FIT)
        is_scored = np.isin(rows["role"], scored_roles) & include_scoring
        if use_positional_ids:
            rows["listing_id"] = (block["part"] << SEAT_BITS) + is_scored.cumsum() - 1
        for root in (
            root for root in tree_ids if specs[root].cohort == block["cohort"]
        ):
            rows["node"], sample = root, specs[root].sample
            rows["draws"][:n_fit] = (
                1
                if sample is None
                else draw_counts_from_state(block["bookmarks"][sample])
            )
            if "walks" in row_type.names:
                out_of_bag = (rows["role"] == FIT) & (rows["draws"] == 0)
                rows["walks"] = np.where(out_of_bag, walks.EVERY_WALK, walks.PLAIN_WALK)
            yield rows.compress(is_scored | (rows["draws"] > 0))

    return _RowSource(
        _with_rng_states(blocks, specs, seed),
        unpack,
        blocks.n_tasks,
        encodings,
        row_type,
    )


class _ForestBuilder:
    """Grows crowns, assigns their leaves to bundles, and allocates unique node numbers."""

    def __init__(self, report: ReportSpec):
        self._report = report
        self._next_range = 1

    def _reserve(self, n_ranges: int) -> int:
        self._next_range += n_ranges
        return self._next_range - n_ranges

    def grow(
        self, source: _RowSource, crown: np.ndarray, waves: list
    ) -> Iterator[DataFrame]:
        """Train the subtrees under the ``crown`` leaves in ``waves`` and yield their reports."""
        roots = np.concatenate(waves)
        n_initial, large_nodes = len(crown), roots
        n_slots = max(encoding.first_slot[-1] for encoding in source.encodings.values())
        nodes_per_pass = min(OPEN_NODES, OPEN_SLOTS // n_slots)
        # Split the roots regardless of the node budget, so that every call makes progress.
        while len(large_nodes) and (
            large_nodes[0] < n_initial or len(crown) - n_initial < CROWN_NODES
        ):
            n_nodes = len(crown)
            crown = _cut_level(source, crown, large_nodes[:nodes_per_pass])
            children = n_nodes + np.flatnonzero(
                crown["weight"][n_nodes:] > SUBTREE_DRAWS
            )
            large_nodes = np.concatenate([large_nodes[nodes_per_pass:], children])
        _assign_node_numbers(crown[n_initial:], self._reserve(1))

        subtree_nodes = np.concatenate([roots, np.arange(n_initial, len(crown))])
        leaves = np.setdiff1d(
            subtree_nodes[crown["left"][subtree_nodes] < 0], large_nodes
        )
        for wave in waves:
            in_wave = np.isin(crown["tree"], crown["tree"][wave])
            yield self._finish(source, crown, leaves[in_wave[leaves]])
            if in_wave[large_nodes].any():
                for batch_source, batch in _spill_large_nodes(
                    source, crown, large_nodes[in_wave[large_nodes]]
                ):
                    yield from self.grow(batch_source, crown, [batch])

    def _finish(
        self, source: _RowSource, crown: np.ndarray, leaves: np.ndarray
    ) -> DataFrame:
        """Shuffle the rows of ``leaves`` to bundles, train the subtrees and return the report."""
        sc = source.frame.sparkSession.sparkContext
        bundle_size = BUNDLE_DRAWS
        if self._report.row_wise:
            target_size = crown["weight"][leaves].sum() / (
                BUNDLES_PER_CORE * sc.defaultParallelism
            )
            bundle_size = max(bundle_size, min(target_size, SUBTREE_DRAWS))
        bundles = _BundleAssignment.of(crown, leaves, bundle_size)
        first_range = self._reserve(bundles.count)
        describe = self._report.describe
        encodings = source.encodings
        row_type = source.row_type
        limit = SUBTREE_DRAWS
        routing_bc = sc.broadcast((crown, bundles))

        def train_bundles(records: Iterator[dict]) -> Iterator[dict]:
            for (bundle, cohort), group in groupby(
                records, itemgetter("bundle", "cohort")
            ):
                nodes = routing_bc.value[0]
                train_chunks = []
                scoring_chunks = []
                for scoring_only, subgroup in groupby(group, itemgetter("riding")):
                    chunks = _rechunk(
                        np.frombuffer(record["rows"], row_type) for record in subgroup
                    )
                    if scoring_only:
                        scoring_chunks = chunks
                        break
                    rows = concat_records(list(chunks))
                    n_crown = len(nodes)
                    # A leaf above the limit is terminal, or it would have been split in the crown.
                    subtree_rows = rows.compress(nodes["weight"][rows["node"]] <= limit)
                    nodes = trees.grow_subtrees(nodes, subtree_rows, encodings[cohort])
                    train_chunks = [rows]
                    _assign_node_numbers(nodes[n_crown:], first_range + bundle)
                yield from describe(nodes, chain(train_chunks, scoring_chunks))

        return map_records(
            _shuffle_to_bundles(source, routing_bc, bundles.count),
            train_bundles,
            self._report.schema,
        )


@dataclass(frozen=True)
class _BundleAssignment:
    """Maps each crown node's rows to one of ``ways`` consecutive bundles starting at ``first``."""

    first: np.ndarray
    ways: np.ndarray
    count: int

    @classmethod
    def of(
        cls, crown: np.ndarray, leaves: np.ndarray, size: float
    ) -> _BundleAssignment:
        """Bin-pack small leaves up to ``size`` samples, largest first, and salt oversized ones."""
        first_bundle = np.full(len(crown), -1)
        n_salts = np.ones(len(crown), int)
        n_bundles, capacity, last_cohort = 0, 0, None
        for leaf in leaves[
            np.lexsort((-crown["weight"][leaves], crown["cohort"][leaves]))
        ]:
            weight = crown["weight"][leaf]
            cohort = crown["cohort"][leaf]
            if weight > SUBTREE_DRAWS:
                n_salts[leaf] = math.ceil(weight / SUBTREE_DRAWS)
                n_bundles = n_bundles + n_salts[leaf]
                capacity = weight
            elif weight > capacity or cohort != last_cohort:
                n_bundles, capacity = n_bundles + 1, size
            first_bundle[leaf], capacity, last_cohort = (
                n_bundles - n_salts[leaf],
                capacity - weight,
                cohort,
            )
        return cls(first_bundle, n_salts, int(n_bundles))


def _cut_level(
    source: _RowSource, crown: np.ndarray, open_nodes: np.ndarray
) -> np.ndarray:
    """Split the open nodes using histograms of all their rows, and return the extended crown."""
    spark = source.frame.sparkSession
    unpack = source.unpack
    encodings = source.encodings
    routing_bc = spark.sparkContext.broadcast(
        (crown, np.isin(np.arange(len(crown)), open_nodes))
    )
    tree_ids = np.unique(crown["tree"][open_nodes]).tolist()

    def build_block_histograms(block: dict) -> Iterator[tuple]:
        nodes, is_open = routing_bc.value
        routing_table = trees.RoutingTable(nodes)
        for rows in _rechunk(unpack(block, tree_ids, False)):
            leaf_indices = routing_table.descend(rows["node"], rows["codes"])
            yield from zip(
                *trees.build_histograms(
                    rows, leaf_indices, is_open, encodings[block["cohort"]]
                )
            )

    def find_best_splits(partials: Iterator[dict]) -> Iterator[dict]:
        nodes = routing_bc.value[0]
        by_key = groupby(partials, itemgetter("key"))
        merged = {
            node: add_in_order(group, trees.add_tallies) for node, group in by_key
        }
        for cohort, encoding in encodings.items():
            if indices := [node for node in merged if nodes["cohort"][node] == cohort]:
                level = nodes.take(indices)
                histograms = np.array([merged[node] for node in indices])
                splits = trees.find_splits_from_histograms(level, histograms, encoding)
                yield {
                    "places": [indices],
                    "level": [level.tobytes()],
                    "cuts": [splits.tobytes()],
                }

    histograms_df = (
        sum_vectors(
            source.frame,
            source.n_tasks,
            build_block_histograms,
            "int",
            trees.add_tallies,
        )
        .repartitionById(_count_tasks(spark, len(open_nodes), NODES_PER_TASK), "key")
        .sortWithinPartitions("key")
    )
    splits_df = map_records(
        histograms_df, find_best_splits, "places array<int>, level binary, cuts binary"
    )
    crown, splits = crown.copy(), trees.empty_splits(len(crown))
    for row in splits_df.collect():
        crown[row.places] = np.frombuffer(row.level, trees.NODE_DTYPE)
        splits[row.places] = np.frombuffer(row.cuts, trees.SPLIT_DTYPE)
    level = crown.take(open_nodes)
    children = trees.split(level, open_nodes, splits.take(open_nodes), len(crown))
    crown[open_nodes] = level
    return concat_records([crown, children])


def _shuffle_to_bundles(
    source: _RowSource, routing_bc: Broadcast, n_bundles: int
) -> DataFrame:
    """Route rows to crown leaves and shuffle them to bundles in chunks, in-bag rows first."""
    unpack = source.unpack
    key_type = np.min_scalar_type(-2 * n_bundles - 2)

    def assign_bundles(blocks: Iterator[dict]) -> Iterator[dict]:
        crown, bundles = routing_bc.value
        routing_table = trees.RoutingTable(crown)
        tree_ids = np.unique(crown["tree"][bundles.first >= 0]).tolist()
        for block in blocks:
            destination = bundles.first + block["part"] % bundles.ways
            for rows in _rechunk(unpack(block, tree_ids, True)):
                rows = walks.route_to_leaves(routing_table, rows)
                sort_keys = (
                    2 * destination[rows["node"]] + (rows["draws"] == 0)
                ).astype(key_type)
                order = np.argsort(sort_keys, stable=True)[
                    np.count_nonzero(sort_keys < 0) :
                ]
                starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
                bundle_ids, scoring_only = np.divmod(sort_keys[order[starts]], 2)
                yield {
                    "bundle": bundle_ids,
                    "cohort": [block["cohort"]] * len(bundle_ids),
                    "riding": scoring_only == 1,
                    "part": [block["part"]] * len(bundle_ids),
                    "rows": [
                        chunk.tobytes()
                        for chunk in np.split(rows.take(order), starts)[1:]
                    ],
                }

    n_tasks = _count_tasks(source.frame.sparkSession, n_bundles, BUNDLES_PER_TASK)
    return (
        map_records(source.frame, assign_bundles, f"bundle int, {_SHUFFLE_SCHEMA}")
        .repartitionById(n_tasks, "bundle")
        .sortWithinPartitions("bundle", "riding", "part")
    )


def _spill_large_nodes(source: _RowSource, crown: np.ndarray, large_nodes: np.ndarray):
    """Spill the rows of oversized nodes to Parquet and yield the nodes as batches of new roots."""
    spark = source.frame.sparkSession
    row_type = source.row_type
    batch_size = OPEN_NODES
    bundles = _BundleAssignment.of(crown, large_nodes, BUNDLE_DRAWS)
    routing_bc = spark.sparkContext.broadcast((crown, bundles))

    def repack(records: Iterator[dict]) -> Iterator[dict]:
        for key, group in groupby(records, itemgetter("bundle", "cohort", "riding")):
            for rows in _rechunk(
                np.frombuffer(record["rows"], row_type) for record in group
            ):
                batch = np.searchsorted(large_nodes, rows["node"][0]) // batch_size
                fields = zip(("part", "cohort", "riding", "batch"), (*key, batch))
                yield {name: [value] for name, value in fields} | {
                    "rows": [rows.tobytes()]
                }

    def unpack(
        block: dict, _: Sequence[int], include_scoring: bool
    ) -> list[np.ndarray]:
        include_block = include_scoring or not block["riding"]
        return [np.frombuffer(block["rows"], row_type)] if include_block else []

    path = scratch_path(spark, "large-nodes")
    blocks_df = map_records(
        _shuffle_to_bundles(source, routing_bc, bundles.count),
        repack,
        f"batch int, {_SHUFFLE_SCHEMA}",
    )
    # Cap records per file: each is megabytes long, and the reader loads a file's records at once.
    blocks_df.write.option("maxRecordsPerFile", 32).parquet(path, partitionBy="batch")
    for batch, start in enumerate(range(0, len(large_nodes), batch_size)):
        batch_df = spark.read.schema(_SHUFFLE_SCHEMA).parquet(f"{path}/batch={batch}")
        batch_source = replace(
            source,
            frame=batch_df,
            unpack=unpack,
            n_tasks=batch_df.rdd.getNumPartitions(),
        )
        yield batch_source, large_nodes[start : start + batch_size]


def _count_tasks(spark: SparkSession, n_units: int, units_per_task: int) -> int:
    """Round the task count up to a multiple of the cores, capped at ``n_units`` and MAX_TASKS."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(n_units, cores * math.ceil(n_units / units_per_task / cores), MAX_TASKS)
    )


def _assign_node_numbers(nodes: np.ndarray, node_range: int) -> None:
    nodes["node_no"] = (node_range << _NODE_BITS) + np.arange(len(nodes))


def _rechunk(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup a stream of row arrays into non-empty chunks of about ``CHUNK_ROWS``."""
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += len(array)
        if n_rows >= CHUNK_ROWS:
            yield concat_records(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield concat_records(buffer)
