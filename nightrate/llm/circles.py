"""Build bounded-size candidate blocks from hash buckets without enumerating pairs.

Similar items collide in many buckets. To avoid comparing them once per bucket, all buckets with
the same minimum node id, their *leader*, are merged into one *candidate group*. A group too large
for one task is split into *tiles*, and each task compares within one tile or across two tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import store, store_and_count

BLOCK_KEYS = ["leader", "low", "high"]


def build_candidate_groups(entries_df: DataFrame) -> DataFrame:
    """Return the members (``leader``, ``node``, ``load``) of all candidate groups.

    ``entries_df`` maps each ``node`` to a ``bucket``, either its ``home`` bucket or one it only
    probes. A bucket is kept if it has at least two nodes, including a ``home`` entry. ``load``
    is the amount of tile capacity the node uses.
    """
    leader = F.min(when(col("home"), col("node"))).alias("leader")
    buckets_df = entries_df.groupBy("bucket").agg(leader, count("*").alias("size"))
    shared_df, n_shared = store_and_count(
        buckets_df.filter("size > 1 AND leader IS NOT NULL").drop("size")
    )
    members = lookup_join(entries_df, shared_df, ["bucket"], n_shared)
    return store(members.select("leader", "node", "load").distinct())


def find_large_groups(members: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the groups that need multiple tiles, with ``n_tiles``, and the number of such groups."""
    tile_counts_df = members.groupBy("leader").agg(
        ceil(F.sum("load") / capacity).alias("n_tiles")
    )
    return store_and_count(tile_counts_df.filter("n_tiles > 1"))


def assign_single_blocks(
    members: DataFrame, large_groups_df: DataFrame, n_large: int
) -> DataFrame:
    """Assign each member to one block and replicate each leader to all blocks in its group."""
    n_tiles = coalesce("n_tiles", lit(1))
    is_leader = col("node") == col("leader")
    tile_ids = when(is_leader, sequence(lit(0), n_tiles - 1)).otherwise(
        array(_tile_id(n_tiles))
    )
    joined_df = lookup_join(members, large_groups_df, ["leader"], n_large, "left")
    assignments_df = joined_df.select("leader", "node", explode(tile_ids).alias("low"))
    return assignments_df.withColumn("high", col("low"))


def mark_largest_subgroup(
    large_members_df: DataFrame, n_large: int, group: str
) -> DataFrame:
    """Set ``settled`` for members with the most frequent non-null ``group`` per large group."""
    counts_df = large_members_df.dropna(subset=group).groupBy("leader", group).count()
    largest_df = counts_df.groupBy("leader").agg(
        F.max(struct("count", group))[group].alias("largest")
    )
    joined_df = lookup_join(
        large_members_df, store(largest_df), ["leader"], n_large, "left"
    )
    return joined_df.withColumn(
        "settled", coalesce(col(group) == col("largest"), lit(False))
    )


def paired_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign blocks so that every pair in a group shares one, unless both are ``settled``.

    A block contains the tiles ``low`` and ``high``; ``tile`` identifies the member's own tile.
    """
    load, is_settled = col("load"), col("settled")
    tile_counts_df = members.groupBy("leader").agg(
        ceil(F.sum(when(is_settled, 0).otherwise(load)) / capacity).alias("n_open"),
        ceil(F.sum(when(is_settled, load).otherwise(0)) / capacity).alias("n_settled"),
    )
    nondefault_df, n_nondefault = store_and_count(
        tile_counts_df.filter("n_open <> 1 OR n_settled <> 0")
    )
    joined_df = lookup_join(members, nondefault_df, ["leader"], n_nondefault, "left")
    joined_df = joined_df.fillna({"n_open": 1, "n_settled": 0}).filter("n_open > 0")
    n_open = col("n_open")
    n_settled = col("n_settled")
    tile = when(is_settled, n_open + _tile_id(n_settled)).otherwise(_tile_id(n_open))
    paired_tile_ids = sequence(
        lit(0), when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    assignments_df = joined_df.select(
        "leader", "node", tile.alias("tile"), explode(paired_tile_ids).alias("with")
    )
    block_columns = {"low": least("tile", "with"), "high": greatest("tile", "with")}
    return assignments_df.withColumns(block_columns).drop("with")


def _tile_id(n_tiles: Column) -> Column:
    return pmod(xxhash64("node", "leader"), n_tiles)
