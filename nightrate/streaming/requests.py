"""Streaming jobs that quote incoming requests and monitor their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, size
from pyspark.sql.streaming import DataStreamWriter

from nightrate.functions.times import utc_hour
from nightrate.models.price_model import PriceModel
from nightrate.plans.quotes import QUOTE, checked
from nightrate.plans.requests import Describer, validate, with_status
from nightrate.session import configure_state_store
from nightrate.streaming.feeds import publish_aggregate


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    configure_state_store(requests.sparkSession)
    return requests.dropDuplicates(["request_id"])


def quote_request_stream(
    raw_requests: DataFrame,
    places: DataFrame,
    listings: DataFrame,
    model: PriceModel,
    table: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Append exactly one response per request to the Parquet ``table``, even if it is redelivered.

    The state store tracks processed ids, and the file sink's metadata log makes replays idempotent.
    """
    validated = validate(_deduplicate_requests(raw_requests), places)
    # Use one branch so each batch is read once. Rejected requests have no features and get null quotes.
    quotes = checked(model.quote(Describer(places, listings).describe(validated)))
    price_exprs = (f"IF(status = 'accepted', {name}, NULL) AS {name}" for name in QUOTE)
    return (
        quotes.selectExpr(
            "request_id", "requested_at", "status", "place_id", *price_exprs
        )
        .writeStream.format("parquet")
        .options(path=table, checkpointLocation=checkpoint)
    )


def count_outcomes(
    raw_requests: DataFrame, places: DataFrame, table: str, checkpoint: str
) -> DataStreamWriter:
    """Publish running counts of distinct requests and places per hour and status to ``table``."""
    counts = (
        with_status(_deduplicate_requests(raw_requests), places)
        .withColumn("hour_start", utc_hour(col("requested_at")))
        .groupBy("hour_start", "status")
        # Streaming does not support distinct counts, so use collect_set; the places catalog bounds its size.
        .agg(
            count("*").alias("n_requests"),
            size(collect_set("place_id")).cast("bigint").alias("n_places"),
        )
    )
    return publish_aggregate(counts, table, checkpoint)
