"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)
