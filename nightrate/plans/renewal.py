"""Rebuild the price service from a new dump and compare the old and new quotes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightrate.domain import N_COMPARABLES
from nightrate.models.price_model import PriceModel
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import settle, materialize_and_count
from nightrate.plans import comparables, quotes, requests
from nightrate.plans.cleaning import build_snapshot
from nightrate.plans.snapshot import read_snapshot
from nightrate.session import run_concurrently, scratch_path
from nightrate.sources import schemas
from nightrate.sources.tables import read_table


@dataclass(frozen=True)
class Service:
    """Storage paths for a snapshot and the price model served with it."""

    snapshot_path: str
    model_path: str


def refresh_service(
    spark: SparkSession,
    dump_path: str,
    requests_path: str,
    places_path: str,
    old: Service,
    new: Service,
    n_comparables: int = N_COMPARABLES,
) -> DataFrame:
    """Build a snapshot and model at ``new``, then quote each accepted request with both services.

    All rows that pass cleaning are used, including duplicates. Both models are loaded from storage.
    """
    places = read_table(spark, places_path, schemas.PLACES)
    spec_cols = list(requests.PARSED)

    def build_new_service() -> None:
        build_snapshot(spark, dump_path, new.snapshot_path)
        quotes.train_price_model(spark, new.snapshot_path, new.model_path)

    def quote_with_old_service() -> tuple[DataFrame, DataFrame, int]:
        unique_requests = requests.once_each(
            read_table(spark, requests_path, schemas.TYPED_REQUESTS)
        )
        accepted = settle(requests.accepted(requests.validate(unique_requests, places)))
        features = requests.Describer(places, old_listings).describe(
            accepted.select(spec_cols).distinct()
        )
        old_quotes = quotes.checked(old_model.quote(features))
        return accepted, *materialize_and_count(
            old_quotes.selectExpr(*spec_cols, "price_eur AS old_price_eur")
        )

    # Load the current service first so that ``new`` can point to the same paths.
    old_listings = read_snapshot(spark, old.snapshot_path)
    old_model = PriceModel.load(spark, old.model_path)
    _, (accepted, old_quotes, n_specs) = run_concurrently(
        spark, build_new_service, quote_with_old_service
    )

    listings = read_snapshot(spark, new.snapshot_path)
    model = PriceModel.load(spark, new.model_path)
    new_quotes = quotes.checked(
        model.quote(requests.Describer(places, listings).describe(old_quotes))
    )
    responses = comparables.for_requests(new_quotes, listings, n_comparables)
    return lookup_join(
        accepted, responses, spec_cols, n_specs * n_comparables
    ).selectExpr(
        "request_id",
        f"{model.n_train}L AS n_train",
        "place_id",
        "neighbourhood",
        *quotes.QUOTE,
        "neighbours.listing_id AS comparable_ids",
        "old_price_eur",
        "price_eur - old_price_eur AS change_eur",
    )


def price_service_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the new dump and return the old and new quotes for each accepted request."""
    folder = scratch_path(spark, "service")
    old = Service(f"{data_dir}/listings.parquet", f"{folder}/model-in-use")
    quotes.saved_price_model(spark, data_dir).save(spark, old.model_path)
    paths = (
        f"{data_dir}/{name}.parquet"
        for name in ("raw_listings", "price_requests", "places")
    )
    return refresh_service(
        spark, *paths, old, Service(f"{folder}/snapshot", f"{folder}/model")
    )
