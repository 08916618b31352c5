"""Deterministic sums, means and error metrics that are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when


def to_fixed_point(value: Column) -> Column:
    return value.cast("decimal(28,12)")


def exact_sum(value: Column) -> Column:
    """Sum in fixed point so that results are bit-identical regardless of partitioning."""
    return F.sum(to_fixed_point(value)).cast("double")


def exact_mean(value: Column) -> Column:
    return try_divide(exact_sum(value), count(value))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return exact_mean(F.abs(actual - predicted))


def total_sum_of_squares(value: Column) -> Column:
    """Return the sum of squared deviations from the mean, or null if all values are equal."""
    total = exact_sum(value)
    sum_of_squares = exact_sum(value * value) - total * total / count(value)
    return when(F.min(value) < F.max(value), sum_of_squares)


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination (R-squared), or null if ``actual`` is constant."""
    return 1 - try_divide(
        exact_sum(F.pow(actual - predicted, 2)), total_sum_of_squares(actual)
    )


def train_test_errors(predicted: Column) -> list[Column]:
    """Return train and test MAE and R-squared. Requires ``price_eur`` and ``is_test`` columns."""
    train_price = when(~col("is_test"), col("price_eur"))
    test_price = when(col("is_test"), col("price_eur"))
    return [
        mae(train_price, predicted).alias("mae_train"),
        mae(test_price, predicted).alias("mae_test"),
        r2(train_price, predicted).alias("r2_train"),
        r2(test_price, predicted).alias("r2_test"),
    ]
