"""Merge a newer dump into a snapshot and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from nightrate.operators.lineage import settle
from nightrate.operators.quantiles import group_quantiles
from nightrate.plans.cleaning import screen, snapshot_columns
from nightrate.plans.snapshot import deduplicate_listings
from nightrate.sources import schemas, versions
from nightrate.sources.tables import load, read_table, ensure_parallelism

_VALUE_COLUMNS = schemas.SNAPSHOT.names[1:]


def prepare_scrapes(dump: DataFrame) -> DataFrame:
    """Convert dump rows to the snapshot schema plus ``last_scraped`` and a ``kept`` validity flag."""
    is_valid = (col("verdict") == "kept").alias("kept")
    return screen(dump).select("last_scraped", is_valid, *snapshot_columns())


def get_latest_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return each listing's latest scrape. Ties prefer valid rows, then the greatest values.

    The ``max`` is partially aggregated before the shuffle, however skewed the ids are, and can be
    reapplied to its own results in any order.
    """
    latest = F.max(struct("last_scraped", "kept", *_VALUE_COLUMNS)).alias("scrape")
    return scrapes.groupBy("listing_id").agg(latest).select("listing_id", "scrape.*")


def merge_snapshot(snapshot: DataFrame, dump: DataFrame) -> DataFrame:
    """Upsert the dump's listings into the snapshot, deleting those that now fail validation.

    A newly built snapshot may contain duplicate ids; the result is always deduplicated.
    """
    return (
        _join_old_and_new(
            deduplicate_listings(snapshot), get_latest_scrapes(prepare_scrapes(dump))
        )
        .filter("new IS NULL OR new.kept")
        .selectExpr(
            "listing_id",
            *(
                f"IF(new IS NULL, old.{name}, new.{name}) AS {name}"
                for name in _VALUE_COLUMNS
            ),
            "CASE WHEN new IS NULL THEN 'carried' WHEN old IS NULL THEN 'inserted'"
            " ELSE 'updated' END AS origin",
        )
    )


def merge_dump(spark: SparkSession, dump_path: str, snapshot_path: str) -> DataFrame:
    """Merge a dump into a published snapshot and return the new version's rows.

    The old version stays current until the new one is complete, so an interrupted merge is safe.
    """
    if versions.current_version(spark, snapshot_path) is None:
        raise FileNotFoundError(f"no snapshot has been published at {snapshot_path}")
    snapshot = read_table(spark, snapshot_path, schemas.SNAPSHOT)
    merged = merge_snapshot(
        snapshot, ensure_parallelism(read_table(spark, dump_path, schemas.DATED_DUMP))
    )
    version_path = versions.publish(
        merged.sortWithinPartitions("listing_id"), snapshot_path
    )
    return spark.read.schema(merged.schema).parquet(version_path)


def price_changes(snapshot: DataFrame, dump: DataFrame) -> DataFrame:
    """Return change counts and the median new-to-old price ratio per area.

    Counts cover listings added or removed and prices raised, lowered or unchanged.
    """
    columns = ["listing_id", "neighbourhood", "price_eur"]
    current = get_latest_scrapes(prepare_scrapes(dump)).filter("kept")
    changes = settle(
        _join_old_and_new(snapshot.select(columns), current.select(columns))
        .selectExpr(
            "IF(new IS NULL, old.neighbourhood, new.neighbourhood) AS neighbourhood",
            "rint(old.price_eur * 100) AS before",
            "rint(new.price_eur * 100) AS after",
            "try_divide(new.price_eur, old.price_eur) AS ratio",
        )
        .filter("neighbourhood IS NOT NULL")
    )
    conditions = {
        "n_added": "before IS NULL",
        "n_removed": "after IS NULL",
        "n_raised": "after > before",
        "n_lowered": "after < before",
        "n_same": "after = before",
    }
    counts = changes.groupBy("neighbourhood").agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )
    medians = group_quantiles(changes, ["neighbourhood"], "ratio", median_ratio=0.5)
    return counts.join(medians.drop("n_values"), "neighbourhood", "left")


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    def nest_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "listing_id", struct(*df.drop("listing_id").columns).alias(name)
        )

    return nest_values(old, "old").join(nest_values(new, "new"), "listing_id", "full")


def snapshot_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supply and price changes per area between the current snapshot and the new dump."""
    dump = ensure_parallelism(load(spark, data_dir, "raw_listings"))
    return price_changes(load(spark, data_dir, "listings"), dump)
