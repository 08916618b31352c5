"""Partition each pool's positions into balanced Z-order ranges without a global sort.

Spark's range partitioner samples randomly, so its ranges differ between runs. Here the boundaries
come from a sample selected by hashing each position, which makes them deterministic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

MAX_SAMPLE_ROWS = 2_000_000
_SAMPLES_PER_RANGE = 256
_COARSENING_FACTOR = 4


def compute_z_order_ranges(
    df: DataFrame, positions_per_zone: int
) -> tuple[Column, int]:
    """Return a range assignment column and the number of zones per range.

    The column is a struct of the row's ``range`` within its pool and the pool's ``n_ranges``.
    ``df`` must have ``pool``, ``curve`` and coordinate columns. A range covers one zone of about
    ``positions_per_zone`` distinct positions, or several if the sample would be too large.
    """
    key_columns = (
        xxhash64("pool"),
        col("curve"),
        xxhash64("pool", "latitude", "longitude"),
    )
    keys, zones_per_range = df.select(*key_columns).toDF("pool", "curve", "spot"), 1
    samples_per_range = min(_SAMPLES_PER_RANGE, positions_per_zone)

    def sample_keys() -> DataFrame:
        return keys.filter(
            f"spot % {zones_per_range * (positions_per_zone // samples_per_range)} = 0"
        ).distinct()

    while (
        len(sample := sample_keys().limit(MAX_SAMPLE_ROWS + 1).toArrow())
        > MAX_SAMPLE_ROWS
    ):
        zones_per_range *= _COARSENING_FACTOR * (
            sample_keys().count() // MAX_SAMPLE_ROWS
        )
    sorted_keys = np.sort(_encode_sort_key(*sample.columns))
    pool_starts = np.unique(sorted_keys.astype("S8"), return_index=True)[1]
    boundaries = [sorted_keys[:0]]
    for pool_keys in np.split(sorted_keys, pool_starts)[1:]:
        n_ranges = -(-len(pool_keys) // samples_per_range)
        boundaries.append(
            pool_keys[np.arange(1, n_ranges) * len(pool_keys) // n_ranges]
        )
    boundaries_bc = df.sparkSession.sparkContext.broadcast(np.concatenate(boundaries))

    @arrow_udf("struct<range long, n_ranges long>")
    def assign_range(
        pool_hashes: pa.Array, z_values: pa.Array, position_hashes: pa.Array
    ) -> pa.Array:
        row_keys = _encode_sort_key(pool_hashes, z_values, position_hashes)
        boundary_pools = boundaries_bc.value.astype("S8")
        start, end = (
            boundary_pools.searchsorted(row_keys.astype("S8"), side)
            for side in ("left", "right")
        )
        fields = (
            boundaries_bc.value.searchsorted(row_keys, "right") - start,
            end - start + 1,
        )
        return pa.StructArray.from_arrays(fields, ["range", "n_ranges"])

    return assign_range(*key_columns), zones_per_range


def _encode_sort_key(*columns: pa.Array) -> np.ndarray:
    """Encode three 64-bit keys as one sortable big-endian byte string."""
    keys = np.column_stack([column.to_numpy() for column in columns])
    return keys.astype(">i8").view("S24")[:, 0]
