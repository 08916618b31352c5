"""Snapshot reading, profiling and order-independent fingerprinting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
)

from nightrate.domain import CATEGORY_FEATURES, FEATURES, SEED, TEST_SIZE
from nightrate.operators.bounded import create_local_df
from nightrate.operators.lineage import settle
from nightrate.operators.ordering import with_running_totals
from nightrate.operators.quantiles import quantile
from nightrate.operators.sampling import unpivot_features, rows_for_share
from nightrate.sources import schemas
from nightrate.sources.tables import conform_to_schema, load, read_table

MAX_LISTED_CATEGORIES = 1_000_000
_LIMB_DIGITS = 13


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by listing id, keeping the row with the greatest values in column order."""
    max_values = F.max(struct(*listings.drop("listing_id").columns)).alias("values")
    return (
        listings.groupBy("listing_id").agg(max_values).select("listing_id", "values.*")
    )


def read_snapshot(
    spark: SparkSession, path: str, one_per_id: bool = False
) -> DataFrame:
    """Read a snapshot, applying ``deduplicate_listings`` only if ``one_per_id`` is set."""
    listings = read_table(spark, path, schemas.SNAPSHOT)
    return settle(deduplicate_listings(listings)) if one_per_id else listings


def profile(listings: DataFrame) -> DataFrame:
    """Profile each feature and the price: null and distinct counts, range, median and categories."""
    column_names = [*FEATURES, "price_eur"]
    listings = conform_to_schema(listings, schemas.SNAPSHOT[1:])
    value_counts = (
        unpivot_features(listings, column_names)
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy(
            col("feature").alias("column_name"), col("number").alias("value"), "text"
        )
        .agg(count("*").alias("n"), lit(1).alias("kinds"))
    )
    checked_category = expr(
        f"IF(text IS NULL OR kinds_total <= {MAX_LISTED_CATEGORIES}, text,"
        " raise_error(column_name || ' has too many categories to list'))"
    )
    stats = (
        with_running_totals(
            value_counts, ["column_name"], ["value", "text"], ["n", "kinds"]
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_known"),
            count("*").alias("n_distinct"),
            F.min("value").alias("min_value"),
            quantile(0.5).alias("median_value"),
            F.max("value").alias("max_value"),
            sort_array(collect_list(checked_category)).alias("categories"),
        )
    )
    n_rows = listings.count()
    column_metadata = create_local_df(
        listings.sparkSession,
        [
            (name, position, n_rows, name in CATEGORY_FEATURES)
            for position, name in enumerate(column_names, 1)
        ],
        "column_name string, position int, n_rows bigint, is_category boolean",
    )
    # Both sides have one row per column. Left join because all-null columns are missing from ``stats``.
    return column_metadata.join(broadcast(stats), "column_name", "left").selectExpr(
        "column_name",
        "position",
        "n_rows",
        "n_rows - coalesce(n_known, 0) AS n_missing",
        "coalesce(n_distinct, 0) AS n_distinct",
        "min_value",
        "median_value",
        "max_value",
        "IF(is_category, coalesce(categories, array()), NULL) AS categories",
    )


def fingerprint(listings: DataFrame) -> DataFrame:
    """Return one row with ``n_listings`` and a content ``digest`` independent of order and layout.

    Each row's SHA-256 hash is split into limbs that are summed separately to avoid overflow, and
    the sums are hashed again. Unlike XOR, summing does not cancel out duplicate rows.
    """
    row_hash = sha2(to_json(struct(*schemas.SNAPSHOT.names)), 256).alias("hash")
    limb_sums = [
        F.sum(
            conv(substring("hash", start, _LIMB_DIGITS), 16, 10).cast("decimal(28,0)")
        )
        for start in range(1, 65, _LIMB_DIGITS)
    ]
    digest = sha2(concat_ws(":", count("*"), *limb_sums), 256)
    hashes = conform_to_schema(listings, schemas.SNAPSHOT).select(row_hash)
    return hashes.agg(digest.alias("digest"), count("*").alias("n_listings"))


def provenance(
    listings: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE
) -> dict:
    """Return the header for exported documents: snapshot digest, split settings and row counts."""
    digest, n_listings = fingerprint(listings).first()
    n_test = rows_for_share(n_listings, test_size)
    return {
        "digest": digest,
        "short_digest": digest[:12],
        "seed": seed,
        "test_size": test_size,
        "n_listings": n_listings,
        "n_train": n_listings - n_test,
        "n_test": n_test,
    }


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every model column in the current snapshot."""
    return profile(load(spark, data_dir, "listings"))
