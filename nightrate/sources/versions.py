"""Versioned output tables, where each write publishes a new numbered directory.

Readers use the latest committed version. A failed write therefore leaves the previous version
readable, and a job can safely read the table it is replacing. Cleanup of old versions is left
to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from nightrate.sources.files import HadoopFiles

_VERSION_PREFIX = "version-"
_SUCCESS_MARKER = "/_SUCCESS"


def iter_committed_versions(spark: SparkSession, table: str) -> Iterator[str]:
    """Iterate over committed version paths, newest first, checking success markers lazily."""
    files = HadoopFiles(spark)
    folders = files.last_to_first(f"{table}/{_VERSION_PREFIX}*")
    return (folder for folder in folders if files.exists(folder + _SUCCESS_MARKER))


def current_version(spark: SparkSession, table: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, table), None)


def next_version(spark: SparkSession, table: str) -> str:
    """Return the next version path, numbered after all existing versions, committed or not."""
    latest_folder = next(
        HadoopFiles(spark).last_to_first(f"{table}/{_VERSION_PREFIX}*"), None
    )
    latest_version = (
        int(latest_folder.rpartition(_VERSION_PREFIX)[2]) if latest_folder else 0
    )
    return f"{table}/{_VERSION_PREFIX}{latest_version + 1:09d}"


def commit(spark: SparkSession, folder: str) -> None:
    """Write a version's ``_SUCCESS`` marker, unless Spark's committer already has."""
    files = HadoopFiles(spark)
    if not files.exists(folder + _SUCCESS_MARKER):
        files.write_bytes(folder + _SUCCESS_MARKER, b"")


def publish(
    rows: DataFrame, table: str, file_format: str = "parquet", **options
) -> str:
    """Write ``rows`` as a new version of ``table`` and return its path."""
    folder = next_version(rows.sparkSession, table)
    rows.write.save(folder, format=file_format, **options)
    commit(rows.sparkSession, folder)
    return folder
