"""Group near-duplicate documents by word shingles: SuperMinHash, LSH, verification, union-find.

Documents with identical shingle sets are collapsed into one node before any comparison. Nodes that
share an LSH band are compared on their full sets, first within tiles, which connects any large
cluster of near duplicates in linear time. Members that only share boilerplate are then pruned based
on their unique shingles. The remaining members are compared across tiles only if they fall outside
their candidate group's largest component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from nightrate.llm import arrays, circles, frames, superminhash
from nightrate.llm.components import (
    connected_components,
    union_find,
    with_representatives,
)
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import store, store_and_count

# Target number of shingles per tile, subject to the (min, max) number of documents per tile.
TILE_SHINGLES = 400_000
TILE_DOCUMENTS = (4, 128)

_MAX_BAND_SIZE = 8
_SET_HASH_COLUMNS = ["set_high", "set_low"]
_SKETCH_SCHEMA = (
    "struct<n_shingles long, set_high long, set_low long, bands array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two sets match if their Jaccard similarity is at least ``percent``.

    LSH misses a pair exactly at the threshold with probability at most ``miss_rate``, and more
    similar pairs far less often: with bands tuned for 85%, the miss rate at 90% is 1e-9.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.percent > 100 or min(vars(self).values()) <= 0:
            raise ValueError("all settings must be positive, and percent at most 100")
        if self._missed(1) > self.miss_rate:
            raise ValueError(
                f"{self.n_bands} bands are too few for {self.percent} percent"
            )

    def _missed(self, band_size: int) -> float:
        return (1 - (self.percent / 100) ** band_size) ** self.n_bands

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies ``miss_rate``, which minimizes false positives."""
        return max(
            n for n in range(1, _MAX_BAND_SIZE + 1) if self._missed(n) <= self.miss_rate
        )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Null or blank text has no shingles and matches nothing. Text shorter than a shingle counts as
    one shingle, and long texts are not truncated. Rows are matched on text only, so duplicate rows
    get the same result and a shared id does not imply a match. Null ids sort last, and identify a
    group only if it has no other id. Other columns are ignored. Empty input gives empty output.
    """
    groups = _assign_groups(docs, likeness)
    return groups.select(
        "doc_id", "n_shingles", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``.

    Ties are broken by the smallest text hash, then row hash, so exact duplicates are kept once.
    All input columns are preserved, regardless of their names.
    """
    key_columns = ["rank", "digest"]
    is_representative = (col("head.rank") == col("rank")) & (
        col("head.digest") == col("digest")
    )
    representatives = (
        _assign_groups(docs, likeness).filter(is_representative).select(*key_columns)
    )
    row_hash = xxhash64(to_json(col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy(*key_columns).orderBy(row_hash))
    deduped = (
        frames.nest_row(docs, **frames.document_key_columns())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return frames.unnest_row(
        deduped.join(representatives.distinct().hint("merge"), key_columns, "left_semi")
    )


def _assign_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key and shingle count, with its group representative's key as ``head``."""
    texts = docs.select(
        col("doc_id").cast("long"), frames.text_or_empty().alias("text")
    )
    texts = texts.withColumns(frames.document_key_columns())
    sketch = frames.make_text_udf(partial(_compute_sketches, likeness), _SKETCH_SCHEMA)(
        "text"
    )
    sketches = store(
        texts.select("doc_id", "rank", "digest", frames.expand_struct(sketch))
    )
    doc_key = struct("rank", "digest", "doc_id")
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy(*_SET_HASH_COLUMNS, "n_shingles")
        .agg(
            F.min(doc_key).alias("first"),
            count("*").alias("n"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    grouped = with_representatives(
        nodes, _find_similarity_edges(nodes, texts, likeness)
    ).filter("head IS NOT NULL OR n > 1")
    representatives, n_representatives = store_and_count(
        grouped.select(*_SET_HASH_COLUMNS, coalesce("head", "first").alias("head"))
    )
    rows = lookup_join(
        sketches.drop("bands"),
        representatives,
        _SET_HASH_COLUMNS,
        n_representatives,
        "left",
    )
    return rows.withColumn("head", coalesce("head", doc_key))


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingles, counts = superminhash.build_shingle_sets(texts, likeness.shingle_words)
    signatures = superminhash.compute_signatures(
        shingles, counts, likeness.n_bands * likeness.band_size
    )
    offsets = arrays.counts_to_offsets(counts)
    return arrays.records(
        n_shingles=counts,
        set_high=arrays.sums(shingles, offsets).view(np.int64),
        set_low=arrays.sums(arrays.mix64(shingles), offsets).view(np.int64),
        bands=arrays.matrix_to_list_array(
            superminhash.compute_band_keys(signatures, likeness.n_bands)
        ),
    )


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect every pair of similar nodes that share a band."""
    max_load, min_load = (lit(max(TILE_SHINGLES // n, 1)) for n in TILE_DOCUMENTS)
    load = least(greatest("n_shingles", min_load), max_load).alias("load")
    home = lit(True).alias("home")
    bucket = explode("bands").alias("bucket")
    members = circles.build_candidate_groups(nodes.select("node", load, home, bucket))

    candidate_keys = nodes.select("node", "first.rank", "first.digest").join(
        members, "node", "left_semi"
    )
    candidates = texts.join(candidate_keys.hint("merge"), ["rank", "digest"]).select(
        "node", "text"
    )
    candidates = store(candidates.dropDuplicates(["node"]))

    def verify_blocks(assignments: DataFrame) -> DataFrame:
        blocks = assignments.join(candidates.hint("merge"), "node")
        verify = partial(_verify_block, likeness)
        return frames.map_groups(
            blocks, circles.BLOCK_KEYS, verify, "node long, other long"
        )

    large_groups, n_large = circles.find_large_groups(members, TILE_SHINGLES)
    edges = verify_blocks(circles.assign_single_blocks(members, large_groups, n_large))
    if not n_large:
        return edges
    roots, _ = connected_components(edges)
    large_members = lookup_join(
        members, large_groups.select("leader"), ["leader"], n_large
    )
    large_members = _prune_candidates(
        large_members, n_large, candidates, likeness
    ).join(roots, "node", "left")
    large_members = store(large_members.withColumn("root", coalesce("root", "node")))
    assignments = circles.paired_tiles(
        circles.mark_largest_subgroup(large_members, n_large, "root"), TILE_SHINGLES
    )
    return roots.toDF("node", "other").union(verify_blocks(assignments))


def _prune_candidates(
    members: DataFrame, n_large: int, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members of large candidate groups that provably have no match in their group.

    A shingle unique to one member is in the union of every pair involving that member, but never
    in the intersection. This gives an upper bound on its Jaccard similarity to any other member.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        shingles, counts = superminhash.build_shingle_sets(
            chunk["text"], likeness.shingle_words
        )
        nodes, sizes = np.repeat([chunk["node"].to_numpy(), counts], counts, axis=1)
        return {"shingle": shingles.view(np.int64), "node": nodes, "size": sizes}

    member_texts = texts.join(members.select("node").distinct().hint("merge"), "node")
    unique_counts = (
        frames.map_chunks(
            member_texts, explode_shingles, "shingle long, node long, size long"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("node", "size")),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .agg(count("*").alias("private"))
    )
    members = store(
        members.join(unique_counts.hint("merge"), "node", "left").fillna({"private": 0})
    )
    min_unique_counts = members.groupBy("leader").agg(F.min("private").alias("fewest"))
    may_match = f"size IS NULL OR 100 * (size - private) >= {likeness.percent} * (size + fewest)"
    candidates = lookup_join(members, min_unique_counts, ["leader"], n_large).filter(
        may_match
    )
    return candidates.select("leader", "node", "load")


def _verify_block(
    likeness: SimilarityConfig, _: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield a spanning forest of the block's similarity graph, so at most one row per document."""
    block = pa.concat_batches(batches)
    shingles, counts = superminhash.build_shingle_sets(
        block["text"], likeness.shingle_words
    )
    intersections = superminhash.intersection_sizes(shingles, counts)
    is_similar = 100 * intersections >= likeness.percent * (
        counts[:, None] + counts - intersections
    )
    roots = union_find(len(block), *np.nonzero(is_similar))
    nodes = block["node"].to_numpy()
    non_roots = np.flatnonzero(roots != np.arange(len(block)))
    if len(non_roots):
        yield {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
