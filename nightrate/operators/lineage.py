"""Avoid recomputation by materializing tables to shared storage and evaluating expressions once."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from nightrate.session import scratch_path, shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately release its upstream shuffle files."""
    projected = rows.select("*")
    checkpointed = settle(projected)
    projected._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count a DataFrame, so the caller can choose a strategy based on its size."""
    checkpointed = settle(rows)
    return checkpointed, checkpointed.count()


def store(rows: DataFrame) -> DataFrame:
    """Like ``settle``, but write compressed Parquet so downstream steps read only what they need.

    Spark releases the upstream shuffle files as soon as the write completes, so a chain of stored
    steps only needs disk space for its largest shuffle rather than for all of them.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "table")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def store_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    stored = store(rows)
    return stored, stored.count()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup while any concurrent writer is active, unless already configured."""
    with _writers_lock:
        owns_setting = (
            _writers[spark] > 0 or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_setting:
            _writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _writers_lock:
            _writers[spark] -= owns_setting
            if not _writers[spark]:
                del _writers[spark]
                if owns_setting:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but prevent Catalyst from inlining the expressions in later filters."""
    passthrough_cols = [name for name in rows.columns if name not in columns]
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_cols, inline(array(record)))
