"""Reproducible splits, samples and permutations shared by the model jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    nullif,
    posexplode,
    rint,
    row_number,
)

from nightrate.domain import BAGGED_TREES, CV_FOLDS, FEATURES, ROOM_TYPES, SEED
from nightrate.functions.numbers import round_nearest
from nightrate.models.price_model import STOPPING_SHARE
from nightrate.operators import sampling
from nightrate.operators.bootstrap import bootstrap
from nightrate.operators.sampling import Holdout
from nightrate.sources.tables import load

TUNING_SHARE = 0.25
MAP_DOTS = 2000


def standard_split(spark: SparkSession, data_dir: str) -> Holdout:
    return sampling.train_test_split(load(spark, data_dir, "listings"))


def assign_fold(split: Holdout) -> Column:
    """Return a training row's 1-based cross-validation fold, derived from its ``position``."""
    return sampling.part_of(col("position"), split.n_train, CV_FOLDS)["number"]


def is_in_first_share(split: Holdout, share: float) -> Column:
    return col("position") <= sampling.rows_for_share(split.n_train, share)


def get_bootstrap_counts(split: Holdout, n_trees: int) -> DataFrame:
    """Count how often each training listing is drawn in each of the first ``n_trees`` bootstrap samples."""
    return bootstrap(
        split.numbered().filter("NOT is_test"), split.n_train, n_trees, split.seed
    )


def permute_features(split: Holdout, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Return the original and permuted value of each feature for every training row."""
    train_df = split.numbered().filter("NOT is_test")
    original = sampling.unpivot_features(
        train_df, features, "listing_id", "position"
    ).alias("own")
    permuted = (
        sampling.build_feature_permutations(split, features)
        .alias("donated")
        .hint("merge")
    )
    return original.join(permuted, ["feature", "position"]).selectExpr(
        "feature",
        "listing_id",
        "donor_id",
        "own.number AS before_number",
        "donated.number AS after_number",
        "own.text AS before_text",
        "donated.text AS after_text",
    )


def sample_map_points(listings: DataFrame, seed: int = SEED) -> DataFrame:
    """Return a fixed-size sample of listings in a compact format for plotting on a map."""
    room_type_index = array_position(lit(list(ROOM_TYPES)), col("room_type")) - 1
    # The unpartitioned window is safe because it only sorts the sample.
    return sampling.sample(listings, MAP_DOTS, "map", seed).select(
        "listing_id",
        row_number().over(Window.orderBy("listing_id")).alias("dot_no"),
        *(
            round_nearest(col(name), 5).alias(name)
            for name in ("latitude", "longitude")
        ),
        rint("price_eur").cast("int").alias("price"),
        nullif(room_type_index, lit(-1)).cast("int").alias("type_no"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard 80/20 train/test split."""
    return standard_split(spark, data_dir).rows.select(
        "listing_id", "is_test", "price_eur"
    )


def training_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five folds and flag the tuning (25%) and early-stopping (10%) sets."""
    split = standard_split(spark, data_dir)
    return (
        split.numbered()
        .filter("NOT is_test")
        .select(
            "listing_id",
            "position",
            assign_fold(split).alias("fold"),
            is_in_first_share(split, TUNING_SHARE).alias("is_tuning"),
            is_in_first_share(split, STOPPING_SHARE).alias("is_stopping"),
        )
    )


def disjoint_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows into five disjoint slices, four times, to approximate independent samples."""
    slices = sampling.assign_disjoint_slices(standard_split(spark, data_dir))
    return slices.select("slicing", "listing_id", "slice_no", "slice_rows")


def bootstrap_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training listing's bootstrap draw counts for the 200 bagged trees."""
    return get_bootstrap_counts(
        standard_split(spark, data_dir), BAGGED_TREES
    ).selectExpr(
        "listing_id",
        "size(draws) AS n_trees",
        "draws",
        "size(draws) - size(array_remove(draws, 0)) AS n_out",
    )


def bootstrap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of distinct listings sampled and the cumulative out-of-bag coverage per tree."""
    return (
        get_bootstrap_counts(standard_split(spark, data_dir), BAGGED_TREES)
        .withColumn("first_out", array_position("draws", 0))
        .select("first_out", posexplode("draws").alias("index", "n"))
        .withColumn("tree_no", col("index") + 1)
        .groupBy("tree_no")
        .agg(
            expr("sum(n) AS n_draws"),
            expr("count_if(n > 0) AS n_distinct"),
            expr("count_if(n > 0) / count(*) AS distinct_share"),
            expr("count_if(first_out BETWEEN 1 AND tree_no) AS n_gradable"),
        )
    )


def listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 2,000 listings without replacement and return them as map points."""
    return sample_map_points(load(spark, data_dir, "listings"))


def column_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute each feature across the training listings to break its association with the price."""
    return permute_features(standard_split(spark, data_dir))
