"""Approximate best split per numeric feature, using quantile bins with a guaranteed error bound."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from nightrate.domain import NUMERIC_FEATURES
from nightrate.models.encoding import Encoding
from nightrate.models.exact_tree import describe_cut, micro_euros
from nightrate.operators.ordering import with_running_totals

# Maximum gain lost relative to the best split, as a fraction of the prices' total sum of squares.
TOLERANCE = 0.005


def find_approx_best_splits(train_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Find a near-optimal split for each numeric feature.

    Evaluates every bin boundary, and individual values only in bins that could contain a better
    split. The statistics of the returned split are exact.
    """
    binned_df = _binned_values(train_df.fillna(encoding.medians), encoding)
    candidates_df = (
        binned_df.join(
            broadcast(_compute_bin_stats(binned_df, encoding)), ["feature", "bin"]
        )
        .groupBy("feature", expr("IF(in_doubt, number, highest)").alias("threshold"))
        .agg(count("*").alias("n"), F.sum(micro_euros()).alias("sum"))
    )
    totals_df = with_running_totals(
        candidates_df, ["feature"], ["threshold"], ["n", "sum"], None, encoding.n_rows
    )
    split_stats = describe_cut(
        *map(col, ["n_upto", "sum_upto", "n_total", "sum_total"])
    )
    split_struct = (
        "struct(n_total AS n_train, threshold, n_left, mean_left, mean_right, gain)"
    )
    return (
        totals_df.withColumns(split_stats)
        .filter("gain IS NOT NULL")
        .groupBy("feature")
        .agg(expr(f"min_by({split_struct}, (-gain, threshold)) AS cut"))
        .select("feature", "cut.*")
    )


def _binned_values(df: DataFrame, encoding: Encoding) -> DataFrame:
    names = list(NUMERIC_FEATURES)
    # Bucketizer requires at least two bins, which the extra edge at 0 guarantees.
    bin_edges = [
        np.unique([-np.inf, 0, *edges, np.inf]).tolist() for edges in encoding.edges
    ]
    bucketizer = Bucketizer(
        splitsArray=bin_edges, inputCols=names, outputCols=[f"_{n}" for n in names]
    )
    stack_args = ", ".join(f"'{name}', {name}, _{name}" for name in names)
    unpivot_expr = f"stack({len(names)}, {stack_args}) AS (feature, number, bin)"
    return bucketizer.transform(df).selectExpr("price_eur", unpivot_expr)


def _compute_bin_stats(binned_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each bin's ``highest`` value and whether it needs an exact search (``in_doubt``).

    The result has a few hundred rows per feature. With centred prices, a split with k of n rows
    and sum s on its left has gain s^2 * n / (k * (n - k)). By Cauchy-Schwarz, s deviates from the
    linear interpolation between a bin's endpoints by at most sqrt(size * squares) / 2, which
    bounds the gain of every split inside the bin.
    """
    centred = col("price_eur") - encoding.mean_price
    n = f"{encoding.n_rows}D"
    running_window = Window.partitionBy("feature").orderBy("bin")
    min_k, max_k = "(k - size + 1)", "(k - 1)"
    sum_bound = "greatest(abs(s), abs(s - sum)) + sqrt(size * squares) / 2"
    gain_bound = f"pow({sum_bound}, 2) * {n} / least({min_k} * ({n} - {min_k}), {max_k} * ({n} - {max_k}))"
    boundary_gain = f"coalesce(try_divide(s * s * {n}, k * ({n} - k)), 0)"
    best_boundary_gain = f"max({boundary_gain}) OVER (PARTITION BY feature)"
    gain_tolerance = f"{TOLERANCE} * sum(squares) OVER (PARTITION BY feature)"
    return (
        binned_df.groupBy("feature", "bin")
        .agg(
            count("*").alias("size"),
            F.sum(centred).alias("sum"),
            F.sum(centred * centred).alias("squares"),
            F.max("number").alias("highest"),
        )
        .withColumns(
            {
                "k": F.sum("size").over(running_window),
                "s": F.sum("sum").over(running_window),
            }
        )
        .withColumn("good_enough", expr(f"{best_boundary_gain} + {gain_tolerance}"))
        .selectExpr(
            "feature",
            "bin",
            "highest",
            f"size > 1 AND {gain_bound} > good_enough AS in_doubt",
        )
    )
