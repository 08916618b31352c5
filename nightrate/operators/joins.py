"""Joins that handle heavily skewed join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    monotonically_increasing_id,
)

from nightrate.operators import bounded
from nightrate.operators.lineage import materialize_and_count

ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000
STREAM_SALT_BUCKETS = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    lookup_size: int,
    how: str = "inner",
    items_per_row: int = 1,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    The lookup is broadcast if ``lookup_size`` (rows, or array elements for nested rows) is small.
    Otherwise hot keys are salted, and only their lookup rows are replicated. For rows holding up
    to ``items_per_row`` array elements, the hot-key threshold is lowered by that factor. A stream's
    hot keys are not known in advance, so every key is salted into ``STREAM_SALT_BUCKETS`` buckets.
    """
    if lookup_size <= bounded.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), keys, how)
    if df.isStreaming:
        salted = df.withColumn("_salt", expr(f"pmod(hash(*), {STREAM_SALT_BUCKETS})"))
        replicated = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1}))")
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    df, n_rows = materialize_and_count(
        df.withColumn("_ticket", monotonically_increasing_id())
    )
    # At most MAX_HOT_KEYS keys can exceed this threshold, which bounds the broadcast size.
    rows_per_salt = max(ROWS_PER_SALT // items_per_row, n_rows // MAX_HOT_KEYS, 1)
    hot_keys = broadcast(
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    # Null keys never match, so their rows can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = f"IF({has_null_key}, _ticket, pmod(xxhash64(_ticket), coalesce(_salts, 1)))"
    all_salts = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    salted, replicated = (
        side.join(hot_keys, keys, "left")
        .withColumn("_salt", expr(salt_expr))
        .drop("_salts", "_ticket")
        for side, salt_expr in ((df, salt), (lookup_df, all_salts))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
