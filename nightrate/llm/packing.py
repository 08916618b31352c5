"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from nightrate.llm import arrays, frames
from nightrate.llm.tokenizing import Encoder, encoder
from nightrate.llm.words import copy_byte_ranges
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import store_and_count

# Target pieces per shard. Pieces are distributed evenly and each shard is packed independently.
SHARD_PIECES = 25_000
# Duplicate rows go to the same shard unless their count exceeds this threshold.
EQUAL_ROWS_PER_SHARD = 100
ENCODE_CHUNK_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_BATCH_SIZE = 512
_LAST_RESORT, _FORBIDDEN = 1 << 40, 1 << 50


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
):
    """Tokenize into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document's tokens are followed by ``end_id`` and stored in ``ids`` as little-endian
    uint32. Only documents longer than ``capacity`` tokens are split, with every piece but the
    first at full capacity. Null or empty text yields just the end token. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in frames.iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
            yield _tokenize_chunk(
                chunk, encoder(tokenizer_json.value), capacity, end_id
            )

    texts = docs.select(
        col("doc_id").cast("long"), frames.text_or_empty().alias("text")
    )
    return frames.map_batches(texts, tokenize_batches, _PIECES_SCHEMA)


def _tokenize_chunk(
    chunk: pa.RecordBatch, tokenizer: Encoder, capacity: int, end_id: int
) -> dict:
    ids, counts = tokenizer.encode(chunk["text"])
    ids = np.insert(ids, arrays.counts_to_offsets(counts)[1:], end_id)
    sizes = counts + 1
    n_pieces = -(-sizes // capacity)
    doc_index = arrays.segment_ids(n_pieces)
    piece_index = arrays.concat_ranges(0, n_pieces)
    ends = sizes[doc_index] - capacity * (n_pieces[doc_index] - 1 - piece_index)
    starts = np.maximum(ends - capacity, 0)
    doc_offsets = arrays.counts_to_offsets(sizes)[doc_index]
    piece_bytes = copy_byte_ranges(
        ids.view(np.uint8), 4 * (doc_offsets + starts), 4 * (doc_offsets + ends)
    )
    doc_ids = chunk["doc_id"].take(doc_index)
    return dict(
        doc_id=doc_ids,
        piece=piece_index,
        start=starts,
        length=ends - starts,
        ids=piece_bytes,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, leaving no gaps.

    Pieces are hash-partitioned by value into even shards, so results are deterministic, and packed
    longest first. The hash also breaks ties, and duplicate rows are each packed. A null ``length``
    counts as zero; a negative length or one above ``capacity`` raises an error. Empty input gives
    empty output. Other columns pass through unless an output column has the same name.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    length_error = raise_error(f"a piece must have between 0 and {capacity} tokens")
    length = when(length.between(0, capacity), length).otherwise(length_error)
    atomic_columns = [
        field.name for field in pieces.schema if isinstance(field.dataType, AtomicType)
    ]
    row_hash = xxhash64("length", *(col("row")[name] for name in atomic_columns))
    rows = frames.nest_row(pieces, length=length, number=monotonically_increasing_id())
    rows, n_pieces = store_and_count(rows.withColumn("ticket", row_hash))
    skewed_keys = (
        rows.groupBy("ticket").count().filter(col("count") > EQUAL_ROWS_PER_SHARD)
    )
    skewed_keys, n_skewed = store_and_count(skewed_keys)
    shard_key = when(col("count").isNull(), col("ticket")).otherwise(xxhash64("number"))
    n_shards = max(math.ceil(n_pieces / SHARD_PIECES), 1)
    shards = (
        lookup_join(rows, skewed_keys, ["ticket"], n_skewed, "left")
        .withColumn("shard", pmod(shard_key, lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(desc("length"), "ticket")
    )
    schema = f"{rows.select('row').schema.toDDL()}, sequence_id long, offset long"
    packed = frames.map_batches(shards, partial(_place_pieces, capacity), schema)
    return frames.unnest_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces from ``tokenize_into_pieces`` into one row per sequence.

    The output columns are ``sequence_id``, ``length``, ``ids`` and ``parts``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    length = F.sum("length").alias("length")
    sequences = packed.groupBy("sequence_id").agg(length, parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
    )


def _place_pieces(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    packer = SumOfSquaresPacker(capacity)
    for batch in batches:
        for start in range(0, len(batch), _PLACEMENT_BATCH_SIZE):
            chunk = batch.slice(start, _PLACEMENT_BATCH_SIZE)
            bins, offsets = np.array(
                list(map(packer.place, chunk["length"].to_pylist()))
            ).T
            shard = chunk["shard"].to_numpy().astype(np.int64)
            yield {
                "row": chunk["row"],
                "sequence_id": shard << 32 | bins,
                "offset": offsets,
            }


class SumOfSquaresPacker:
    """Bin packer that minimizes the sum of squared open-bin counts per gap (remaining capacity).

    Full bins are excluded, and ties are broken by best fit. The original algorithm assumes an
    unbounded stream, where a bin opened early always fills. A corpus is finite, so a new bin is
    opened only if the item fits in no existing one.
    """

    def __init__(self, capacity: int):
        self.capacity, self.n_bins = capacity, 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the objective when a bin enters or leaves each gap. A new bin is always allowed.
        self.coming = np.ones(capacity + 1, np.int64)
        self.leaving = np.full(capacity + 1, _FORBIDDEN)
        self.coming[0], self.leaving[capacity] = 0, _LAST_RESORT

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within the bin."""
        if size == 0:
            return 0, 0
        costs = self.leaving[size:] + self.coming[: self.capacity + 1 - size]
        gap = size + int(costs.argmin())
        if gap == self.capacity:
            bin_id, self.n_bins = self.n_bins, self.n_bins + 1
        else:
            bin_id = self.open[gap].pop()
            self._recount(gap)
        if gap > size:
            self.open[gap - size].append(bin_id)
            self._recount(gap - size)
        return bin_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self.open[gap])
        self.coming[gap] = 2 * count + 1
        self.leaving[gap] = 1 - 2 * count if count else _FORBIDDEN
