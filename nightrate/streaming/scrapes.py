"""Streaming jobs that maintain cleaning counts and a live snapshot from incoming scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from nightrate.functions.times import utc_date
from nightrate.plans.cleaning import screen, verdict_counts
from nightrate.plans.refresh import get_latest_scrapes, prepare_scrapes
from nightrate.sources import schemas, versions
from nightrate.sources.files import HadoopFiles
from nightrate.streaming.feeds import publish_aggregate

# Number of batches stored separately before they are compacted into one version.
BATCHES_PER_FOLD = 32

_COMPACTED_MARKER = "/_FOLDED"
_STORED_SCHEMA = (
    StructType([*schemas.SNAPSHOT])
    .add("last_scraped", "timestamp")
    .add("kept", "boolean")
)


def count_cleaning_outcomes(
    dump: DataFrame, table: str, checkpoint: str
) -> DataStreamWriter:
    """Publish running counts of rows dropped by each cleaning rule per scrape day to ``table``."""
    day = coalesce(utc_date(col("last_scraped")).cast("string"), lit("unknown"))
    counts = screen(dump).groupBy(day.alias("scrape_day")).agg(*verdict_counts())
    return publish_aggregate(counts, table, checkpoint)


def upsert_scrapes(dump: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Upsert scrapes into the snapshot in ``table``. Read the result with ``live_snapshot``.

    Between compactions, each batch writes only the listings it updates. Scrapes dropped by
    cleaning are stored as tombstones so an older scrape cannot restore the listing. The latest
    scrape is selected as a maximum, so late, duplicate and replayed rows are all safe.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        folders = _live_versions(spark, table)
        if len(folders) < BATCHES_PER_FOLD:
            versions.publish(get_latest_scrapes(batch_df), table)
        else:
            folder = versions.publish(
                get_latest_scrapes(
                    batch_df.unionByName(_read_versions(spark, folders))
                ),
                table,
            )
            HadoopFiles(spark).write_bytes(folder + _COMPACTED_MARKER, b"")

    return (
        prepare_scrapes(dump)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


def live_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Read the snapshot as of the last committed batch, merging only recently updated listings."""
    folders = _live_versions(spark, table)
    base = _read_versions(spark, folders[:1])
    changes = _read_versions(spark, folders[1:])
    updated = get_latest_scrapes(
        base.join(changes, "listing_id", "semi").unionByName(changes)
    )
    current = base.join(changes, "listing_id", "anti").unionByName(updated)
    return current.filter("kept").select(schemas.SNAPSHOT.names)


def _live_versions(spark: SparkSession, table: str) -> list[str]:
    """Return the latest compacted version, if any, and all later versions, oldest first."""
    live_folders, files = [], HadoopFiles(spark)
    for folder in versions.iter_committed_versions(spark, table):
        live_folders.insert(0, folder)
        if files.exists(folder + _COMPACTED_MARKER):
            break
    return live_folders


def _read_versions(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(*folders)
