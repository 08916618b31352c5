"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. This module instead
counts equal values before the shuffle and ranks them with distributed prefix sums, so that a
quantile becomes a plain aggregate over the ranked values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from nightrate.operators.ordering import with_running_totals


def value_ranks(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Rank each group's distinct non-null values as ``value``, ``n``, ``n_upto``, ``n_total``."""
    value = col(value) if isinstance(value, str) else value
    counts = df.groupBy(*keys, value.alias("value")).agg(count(value).alias("n"))
    return with_running_totals(counts.filter("n > 0"), keys, ["value"], ["n"])


def quantile(level: float) -> Column:
    """Aggregate ranked values to the interpolated quantile at position ``level * (n - 1)``."""
    position = f"{level}D * (n_total - 1)"
    lower = f"min(IF(n_upto > floor({position}), value, NULL))"
    upper = f"min(IF(n_upto > ceil({position}), value, NULL))"
    if level == 0.5:
        return expr(f"({lower} + {upper}) / 2")
    return expr(f"{lower} + ({upper} - {lower}) * (max({position}) % 1)")


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column | str, **levels: float
) -> DataFrame:
    """Return each group's non-null count ``n_values`` and the named quantiles.

    Groups with only null values are omitted.
    """
    return (
        value_ranks(df, keys, value)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            *(quantile(level).alias(name) for name, level in levels.items()),
        )
    )
