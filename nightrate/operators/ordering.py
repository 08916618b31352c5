"""Exact ranks and prefix sums without sorting a large group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lead,
    left,
    lit,
    md5,
    row_number,
    spark_partition_id,
    struct,
)

from nightrate.operators.bounded import broadcast_if_small
from nightrate.operators.lineage import settle, materialize_and_count

# Target maximum number of rows sorted in one window partition.
MAX_WINDOW_ROWS = 500_000
MAX_RANGES = 100_000
# Ranking sorts full rows rather than counts, so it switches to range partitioning much earlier.
RANKED_ROWS = 20_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    lead_col: str | None = None,
    group_bound: int | None = None,
) -> DataFrame:
    """Add ``<measure>_upto`` (inclusive running sum) and ``<measure>_total`` within each group.

    Plain windows are used if the caller's ``group_bound``, or else the total row count, shows
    that the groups are small. Otherwise the table is range-partitioned evenly, and each partition
    offsets its local running sums by the subtotals of the preceding partitions.

    ``order_by`` should be unique within a group. ``lead_col`` may name its first column, which must
    be ascending; the next row's value is then added as ``<lead_col>_next``.
    """
    n_rows = group_bound
    if n_rows is None or n_rows > MAX_WINDOW_ROWS:
        df, n_rows = materialize_and_count(df)
    if n_rows <= MAX_WINDOW_ROWS:
        return df.withColumns(_window_columns(keys, order_by, measures, lead_col))
    return _running_totals_by_range(df, n_rows, keys, order_by, measures, lead_col)


def _running_totals_by_range(
    df: DataFrame, n_rows: int, keys, order_by, measures, lead_col
) -> DataFrame:
    n_ranges = min(math.ceil(n_rows / MAX_WINDOW_ROWS), MAX_RANGES)
    n_ranges = max(n_ranges, df.sparkSession.sparkContext.defaultParallelism)
    partitioned = settle(
        df.repartitionByRange(n_ranges, *keys, *order_by).withColumn(
            "_stretch", struct(spark_partition_id().alias("_range"), *keys)
        )
    )
    subtotals = [F.sum(m).alias(m) for m in measures] + (
        [F.min(lead_col).alias(lead_col)] if lead_col else []
    )
    offset_cols = _window_columns(
        [f"_stretch.{key}" for key in keys], ["_stretch._range"], measures, lead_col
    )
    offset_cols |= {f"{m}_upto": offset_cols[f"{m}_upto"] - col(m) for m in measures}
    range_totals = (
        partitioned.groupBy("_stretch").agg(*subtotals).withColumns(offset_cols)
    )

    local_cols = _window_columns(["_stretch"], order_by, measures, lead_col)
    global_cols = {
        f"{m}_upto": col(f"{m}_upto") + local_cols[f"{m}_upto"] for m in measures
    }
    if lead_col:
        global_cols[f"{lead_col}_next"] = coalesce(
            local_cols[f"{lead_col}_next"], f"{lead_col}_next"
        )
    offsets = broadcast_if_small(
        range_totals.select("_stretch", *offset_cols), n_rows if keys else n_ranges
    )
    return (
        partitioned.join(offsets, "_stretch").withColumns(global_cols).drop("_stretch")
    )


def _window_columns(keys, order_by, measures, lead_col) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{m}_{name}": F.sum(m).over(frame)
        for name, frame in frames.items()
        for m in measures
    }
    return sums | (
        {f"{lead_col}_next": lead(lead_col).over(window)} if lead_col else {}
    )


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group size ``n_rows``."""
    df, n_rows = materialize_and_count(df.withColumn("one", lit(1)))
    if n_rows <= RANKED_ROWS:
        totals = df.withColumns(_window_columns(keys, order_by, ["one"], None))
    else:
        totals = _running_totals_by_range(df, n_rows, keys, order_by, ["one"], None)
    return totals.drop("one").withColumnsRenamed(
        {"one_upto": "position", "one_total": "n_rows"}
    )


def random_sort_key(*salts: Column | int | str) -> Column:
    """Return the MD5 hex digest of ``listing_id:salt:...`` as a stateless pseudorandom sort key."""
    return md5(concat_ws(":", col("listing_id"), *(lit(salt) for salt in salts)))


def with_random_position(
    df: DataFrame,
    sort_key: Column,
    n_rows: int,
    keys: Sequence[str] = (),
    n_groups: int = 1,
) -> DataFrame:
    """Add a 1-based ``position``, ordered by a random ``sort_key`` and then ``listing_id``.

    Sort keys are uniformly distributed, so their hex prefixes form balanced, ordered buckets without
    sampling. ``keys`` define ``n_groups`` groups of ``n_rows`` each, which are numbered separately.
    """
    prefix_len = max(2, math.ceil(math.log(max(n_rows, 1) / MAX_WINDOW_ROWS, 16)))
    bucket_keys = [*keys, "_bucket"]
    df = df.withColumns(
        {"_ticket": sort_key, "_bucket": left(sort_key, lit(prefix_len))}
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = (
        df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (F.sum("count").over(bucket_window) - col("count")).alias("position"),
        )
    )
    local_position = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_ticket", "listing_id")
    )
    return (
        df.join(broadcast_if_small(offsets, n_groups * 16**prefix_len), bucket_keys)
        .withColumn("position", col("position") + local_position)
        .drop("_ticket", "_bucket")
    )
