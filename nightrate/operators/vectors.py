"""Operations on NumPy arrays stored in binary columns, the unit of work for model fitting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate.session import ship_package

FAN_IN = 32
_GATHERED_PARTS = 8
_CONVERTED_BYTES = 2**20

AddFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
RecordFn = Callable[[dict], Iterable[tuple]]

_parse_schema = cache(StructType.fromDDL)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts. Conversion copies the data, so large batches are converted in chunks."""
    for batch in batches:
        chunk_size = (
            len(batch) * _CONVERTED_BYTES // max(batch.nbytes, _CONVERTED_BYTES) + 1
        )
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def map_records(
    frame: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's records; it yields batches as dicts of columns."""
    ship_package(frame.sparkSession)
    spark_schema = _parse_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(records(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Spark keeps idle Python workers alive, and each would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(process_partition, spark_schema)


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than field by field."""
    return np.concatenate([array.view("u1") for array in arrays]).view(arrays[0].dtype)


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Run ``take`` without bounds checking (twice as fast). ``places`` must be valid indices."""
    return values.take(places, axis, mode="wrap")


def add_in_order(partials: Iterable[dict], add_fn: AddFn = np.add) -> np.ndarray:
    """Add serialized ``sums`` in ascending ``part`` order for a bitwise reproducible result."""
    return reduce(
        add_fn,
        (np.frombuffer(p["sums"]) for p in sorted(partials, key=lambda p: p["part"])),
    )


def sum_vectors(
    frame: DataFrame,
    n_tasks: int,
    record_fn: RecordFn,
    key_type: str,
    add_fn: AddFn = np.add,
    max_parts: int = FAN_IN,
) -> DataFrame:
    """Sum the (key, vector) pairs yielded by ``record_fn(record)`` by key.

    Each of the ``n_tasks`` input partitions is aggregated locally. A tree aggregation then merges
    the partial sums, one shuffle per level, until every ``key`` has at most ``max_parts`` rows of
    ``part`` and ``sums``.
    """
    schema = f"key {key_type}, part int, sums binary"

    def sum_partition(partition: Iterator[dict]) -> Iterator[dict]:
        totals = {}
        for record in partition:
            for key, vector in record_fn(record):
                vector = np.asarray(vector, float).ravel()
                totals[key] = add_fn(totals[key], vector) if key in totals else vector
        partition_ids = [TaskContext.get().partitionId()] * len(totals)
        yield {
            "key": list(totals),
            "part": partition_ids,
            "sums": [v.tobytes() for v in totals.values()],
        }

    def merge_partials(group: pa.Table) -> pa.Table:
        group_keys = (
            group.slice(0, 1).select(["key", "merged"]).rename_columns(["key", "part"])
        )
        total = add_in_order(group.to_pylist(), add_fn)
        return group_keys.append_column("sums", pa.array([total.tobytes()]))

    vectors = map_records(frame, sum_partition, schema)
    while n_tasks > min(max_parts, FAN_IN):
        bucketed = vectors.withColumn("merged", expr(f"int(part div {FAN_IN})"))
        vectors = bucketed.groupBy("key", "merged").applyInArrow(merge_partials, schema)
        n_tasks = math.ceil(n_tasks / FAN_IN)
    return vectors


def collect_vector_sums(
    frame: DataFrame, n_tasks: int, record_fn: RecordFn
) -> dict[tuple[int, ...], np.ndarray]:
    """Collect ``sum_vectors`` totals to the driver, for a small number of integer-tuple keys."""
    vectors = sum_vectors(
        frame, n_tasks, record_fn, "array<int>", max_parts=_GATHERED_PARTS
    )
    partials_by_key = defaultdict(list)
    for partial in vectors.toArrow().to_pylist():
        partials_by_key[tuple(partial["key"])].append(partial)
    return {key: add_in_order(partials_by_key[key]) for key in sorted(partials_by_key)}
