"""File stream reader and helpers shared by all streaming jobs.

Jobs return a configured writer so the caller can choose the trigger. No job sets a watermark:
late data is never dropped, at the cost of unbounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from nightrate.sources import versions


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the given schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def publish_aggregate(
    counts: DataFrame, table: str, checkpoint: str
) -> DataStreamWriter:
    """Publish a running aggregate in evenly sized files after each batch. Replays are idempotent."""
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch_df, _: versions.publish(batch_df.hint("rebalance"), table)
        )
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
