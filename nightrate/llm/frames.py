"""DataFrame helpers and memory-bounded Arrow batch processing for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from nightrate.llm.arrays import change_mask
from nightrate.session import ship_package

# Approximate text size per NumPy chunk, chosen to bound memory use and suit CPU caches.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_BATCH_BYTES = 1 << 20
_BATCH_PARTS = 1024
_SPLIT_BYTES = 2 << 20
_NULL_ID_RANK = 2**63 - 1


def to_valid_utf8(text: Column | str) -> Column:
    """Cast to a valid UTF-8 string, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(to_valid_utf8(col_name), lit(""))


def id_sort_key(col_name: str = "doc_id") -> Column:
    """Return a non-null sort key for the id column that orders null ids last."""
    return coalesce(col(col_name).cast("long"), lit(_NULL_ID_RANK))


def document_key_columns() -> dict[str, Column]:
    """Return ``rank`` and ``digest``, which key and sort documents despite duplicate or null ids."""
    return {"rank": id_sort_key(), "digest": xxhash64(text_or_empty())}


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for Spark's file splits to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(n_cores) if size_bytes < n_cores * _SPLIT_BYTES else df


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns``, nesting the input in a ``row`` struct to avoid name collisions."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns that downstream filters can read without recomputing it."""
    return inline(array(struct_col))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns."""
    expanded = rows.select(struct("*").alias("row"), expand_struct(struct_col))
    return unnest_row(expanded, *expanded.columns[1:])


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int | None = None
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``chunk_bytes`` each, never splitting a text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        change_mask((np.cumsum(sizes) - sizes) // (chunk_bytes or CHUNK_BYTES))
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, chunk_bytes: int | None = None
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` one chunk at a time."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type, chunk_bytes = to_arrow_type(spark_type), chunk_bytes or CHUNK_BYTES

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        parts = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0], chunk_bytes)
        )
        result = pa.chunked_array(
            [p.cast(arrow_type) for p in parts], arrow_type
        ).combine_chunks()
        _release_memory()
        return result

    return arrow_udf(apply_in_chunks, spark_type)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields dicts of columns of any length."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for columns in func(batch for batch in batches if len(batch)):
            buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
            buffer_bytes += buffer[-1].get_total_buffer_size()
            if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_PARTS:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        _release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Release unused pool memory so Spark's idle Python workers don't retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_chunks(batches: Iterable[pa.RecordBatch], chunk_bytes: int | None = None):
    """Split batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of documents, producing any number of output rows."""
    return map_batches(
        rows, lambda batches: map(func, iter_text_chunks(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Group by the integer columns ``keys`` and stream each group through ``func(key, batches)``.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(change_mask(*columns)).tolist(), len(batch)]
            ):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, parts in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), parts))

    partitioned = (
        rows.repartition(n_partitions, *keys)
        if n_partitions
        else rows.repartition(*keys)
    )
    return map_batches(partitioned.sortWithinPartitions(*keys), process_groups, schema)


def bounded_sample(rows: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` of ``n_rows`` training rows, chosen and sorted by content hash."""
    sample_key = pmod(xxhash64(*rows.columns), lit(2**53)) / 2**53
    # Pre-filter so the final top-k step processes only slightly more than ``limit`` rows.
    candidates = rows.where(sample_key <= (1.1 * limit + 100) / max(n_rows, 1))
    return candidates.orderBy(sample_key).limit(limit)
