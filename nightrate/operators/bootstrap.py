"""Exact distributed bootstrap sampling, computed independently for each block of rows.

A seeded binomial recursively splits a tree's n draws between two halves of the blocks until one
block remains, which samples its allocation uniformly from its rows. Every block reproduces the
same binomial draws, so the allocations sum to exactly n without any communication.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightrate.session import ship_package

BLOCK_ROWS = 32_768
# Target number of draw counts per output batch.
BATCH_COUNTS = 250_000


def count_blocks(n_rows: int) -> int:
    """Return the number of blocks. It depends only on ``n_rows``, so results are reproducible."""
    return 4 if n_rows < BLOCK_ROWS // 2 else 8 * math.ceil(n_rows / (8 * BLOCK_ROWS))


def draw_counts(
    n_rows: int, n_blocks: int, block: int, n_trees: int, seed: int, cohort: int = 0
) -> Iterator[np.ndarray]:
    """Yield each tree's draw count per row of a block. Tree k is the same for any ``n_trees``.

    Rows are assigned round-robin: 1-based position p belongs to block ``(p - 1) % n_blocks``.
    """
    samples = draw_row_indices(n_rows, n_blocks, block, n_trees, seed, cohort)
    return (
        np.bincount(indices, minlength=len(range(block, n_rows, n_blocks)))
        for indices in samples
    )


def draw_row_indices(
    n_rows: int, n_blocks: int, block: int, n_trees: int, seed: int, cohort: int = 0
) -> Iterator[np.ndarray]:
    """Yield each tree's sampled row indices within a block, in draw order."""
    size, draws_per_tree, rng = _allocate_block_draws(
        n_rows, n_blocks, block, n_trees, seed, cohort
    )
    return (_sample_with_replacement(size, n_draws, rng) for n_draws in draws_per_tree)


def bookmarks(
    n_rows: int, n_blocks: int, block: int, n_trees: int, seed: int, cohort: int = 0
) -> Iterator[str]:
    """Yield each tree's initial sampler state for a block, for ``draw_counts_from_state``."""
    size, draws_per_tree, rng = _allocate_block_draws(
        n_rows, n_blocks, block, n_trees, seed, cohort
    )
    for n_draws in draws_per_tree.tolist():
        yield json.dumps([size, n_draws, rng.bit_generator.state])
        _sample_with_replacement(size, n_draws, rng)


def draw_counts_from_state(state_json: str) -> np.ndarray:
    """Reproduce one tree's ``draw_counts`` from its saved state, without sampling earlier trees."""
    rng = np.random.default_rng(0)
    size, n_draws, rng.bit_generator.state = json.loads(state_json)
    return np.bincount(_sample_with_replacement(size, n_draws, rng), minlength=size)


def _sample_with_replacement(
    size: int, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    return rng.integers(max(size, 1), size=n_draws)


def _allocate_block_draws(
    n_rows: int, n_blocks: int, block: int, n_trees: int, seed: int, cohort: int
):
    """Return a block's size, its number of draws per tree, and the RNG to sample with."""

    def count_rows(start: int, end: int) -> int:
        rows_per_block, remainder = divmod(n_rows, n_blocks)
        return (
            rows_per_block * (end - start) + min(end, remainder) - min(start, remainder)
        )

    def create_rng(*block_range: int) -> np.random.Generator:
        return np.random.default_rng([seed % 2**64, cohort, *block_range])

    draws_per_tree, start, end = np.full(n_trees, n_rows), 0, n_blocks
    while end - start > 1:
        middle = (start + end) // 2
        lower_fraction = count_rows(start, middle) / max(count_rows(start, end), 1)
        lower_draws = create_rng(start, end).binomial(draws_per_tree, lower_fraction)
        if block < middle:
            draws_per_tree, end = lower_draws, middle
        else:
            draws_per_tree, start = draws_per_tree - lower_draws, middle
    return count_rows(start, end), draws_per_tree, create_rng(start, end)


def to_draw_list_batches(
    listing_ids: pa.Array, counts: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Transpose per-tree counts into per-listing lists, upcasting one small batch at a time."""
    downcast_counts = [tree.astype(np.min_scalar_type(tree.max())) for tree in counts]
    batch_size = BATCH_COUNTS // max(len(downcast_counts), 1) + 1
    for start in range(0, len(listing_ids), batch_size):
        batch_ids = listing_ids[start : start + batch_size]
        flat_counts = np.array(
            [tree[start : start + batch_size] for tree in downcast_counts], np.int32
        ).T.ravel()
        draws = pa.ListArray.from_arrays(
            np.arange(len(batch_ids) + 1) * len(downcast_counts), flat_counts
        )
        yield pa.record_batch({"listing_id": batch_ids, "draws": draws})


def bootstrap(
    numbered_df: DataFrame, n_rows: int, n_trees: int, seed: int
) -> DataFrame:
    """Return each ``listing_id`` with ``draws``, an array of its draw count per tree.

    ``numbered_df`` must contain ``n_rows`` rows, numbered by a ``position`` column.
    """
    ship_package(numbered_df.sparkSession)
    n_blocks = count_blocks(n_rows)

    def sample_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("position")
        counts = draw_counts(n_rows, n_blocks, rows["block"][0].as_py(), n_trees, seed)
        yield from to_draw_list_batches(rows["listing_id"].combine_chunks(), counts)

    blocks = numbered_df.select("listing_id", "position").withColumn(
        "block", (col("position") - 1) % n_blocks
    )
    return blocks.groupBy("block").applyInArrow(
        sample_block, "listing_id bigint, draws array<int>"
    )
