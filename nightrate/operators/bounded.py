"""Size-checked collect and broadcast helpers for tables whose size depends on the data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate.operators.lineage import materialize_and_count

MAX_BROADCAST_ROWS = 500_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if they exceed ``limit``."""
    collected = df.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return collected


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast if ``n_rows``, an upper bound on the row count, is small; else hint a merge join.

    Spark's own size estimate ignores rows added by generators and Python UDFs.
    """
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
):
    """Create a DataFrame from small, model-sized data that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(df: DataFrame, limit: int = 100_000) -> DataFrame:
    """Materialize a small result on the driver, preserving order, so reuse triggers no job."""
    collected = collect_bounded(df, limit, "a result table")
    return create_local_df(df.sparkSession, collected, df.schema)


def materialize_by_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize_and_count``, but skip the checkpoint if small enough to broadcast."""
    collected = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_ROWS:
        return materialize_and_count(df)
    return df.sparkSession.createDataFrame(collected, df.schema), len(collected)
