"""Build the design matrix for model training and find the best split for each of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, row_number

from nightrate.domain import FEATURES, NUMERIC_FEATURES
from nightrate.models import exact_tree
from nightrate.models.binned_cuts import find_approx_best_splits
from nightrate.models.encoding import Encoding, fit_encoding
from nightrate.operators.bounded import create_local_df
from nightrate.operators.lineage import settle
from nightrate.operators.sampling import Holdout
from nightrate.plans.splits import standard_split


def _split_and_encoding(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = FEATURES
) -> tuple[Holdout, Encoding]:
    split = standard_split(spark, data_dir)
    return split, fit_encoding(split.train, split.n_train, features)


def find_column_splits(train: DataFrame, encoding: Encoding) -> DataFrame:
    """Find the exact best split for each design matrix column and flag the best overall."""
    imputed = train.fillna(encoding.medians).withColumn("node", lit(0))
    candidates = exact_tree.candidate_cuts(imputed, encoding.n_rows)
    best_splits = settle(
        exact_tree.best_cuts(candidates, concat_ws("=", "feature", "text"))
    )
    # Unpartitioned windows are safe here: there is only one row per design matrix column.
    is_near_max = col("gain") >= F.max("gain").over(Window.partitionBy()) * (
        1 - exact_tree.TIE
    )
    is_best = (
        row_number().over(Window.orderBy(desc("near_top"), "feature_no", "text")) == 1
    )
    return best_splits.withColumn("near_top", is_near_max).select(
        col("group").alias("label"),
        *["threshold", "n_left", "n_right", "mean_left", "mean_right", "gain"],
        is_best.alias("is_best"),
    )


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's numeric features, imputing nulls with the training medians."""
    split, encoding = _split_and_encoding(spark, data_dir, NUMERIC_FEATURES)
    n_imputed = " + ".join(f"int({name} IS NULL)" for name in NUMERIC_FEATURES)
    df = split.rows.select("listing_id", "is_test", *NUMERIC_FEATURES)
    with_null_counts = df.withColumn("n_imputed", expr(n_imputed))
    return with_null_counts.fillna(encoding.medians)


def design_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the design matrix columns and the source feature of each."""
    _, encoding = _split_and_encoding(spark, data_dir)
    return create_local_df(
        spark,
        [
            (position, column.label, *column)
            for position, column in enumerate(encoding.columns)
        ],
        "position int, label string, feature string, category string, fill_value double,"
        " n_train bigint",
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing as 32-bit floats: imputed features followed by one-hot categories."""
    split, encoding = _split_and_encoding(spark, data_dir)
    feature_vector = encoding.design().alias("design")
    return split.rows.select("listing_id", "is_test", feature_vector, "price_eur")


def best_cut_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each design matrix column's best split of the training prices and the best overall."""
    split, encoding = _split_and_encoding(spark, data_dir)
    return find_column_splits(split.train, encoding)


def best_cut_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's best split without evaluating every distinct value."""
    split, encoding = _split_and_encoding(spark, data_dir, NUMERIC_FEATURES)
    return find_approx_best_splits(split.train, encoding)
