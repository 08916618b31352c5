"""Feature encoding: medians, categories and bins, fitted only on a model's own training rows.

A *cohort* is one set of training rows. Cross-validation folds and disjoint slices are cohorts of
one DataFrame, so that they are all encoded, and later fitted, by the same Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    least,
    lit,
    zeroifnull,
)

from nightrate.domain import (
    CATEGORY_FEATURES,
    FEATURES,
    HIGH_QUANTILE,
    LOW_QUANTILE,
    NUMERIC_FEATURES,
)
from nightrate.functions.aggregates import exact_sum
from nightrate.operators.ordering import with_running_totals
from nightrate.operators.quantiles import quantile
from nightrate.operators.sampling import unpivot_features

MAX_BINS = 256
MAX_CATEGORIES = 10_000
N_NUMERIC = len(NUMERIC_FEATURES)
_QUANTILE_LEVELS = (LOW_QUANTILE, 0.5, HIGH_QUANTILE)


class DesignColumn(NamedTuple):
    """A column that trees can split on: a numeric feature or a one-hot category indicator."""

    feature: str
    category: str | None
    fill_value: float | None
    n_train: int

    @property
    def label(self) -> str:
        return design_label(self.feature, self.category)

    def value(self) -> Column:
        if self.category is None:
            return coalesce(self.feature, lit(self.fill_value))
        return col(self.feature).eqNullSafe(self.category).cast("double")


def design_label(feature: str, category: str | None) -> str:
    return feature if category is None else f"{feature}={category}"


@dataclass(frozen=True, eq=False)
class Encoding:
    """One cohort's design columns, numeric bin edges and price statistics."""

    columns: tuple[DesignColumn, ...]
    edges: tuple[np.ndarray, ...]
    n_rows: int
    mean_price: float
    price_quantiles: dict[float, float]

    @property
    def medians(self) -> dict[str, float]:
        return {
            column.feature: column.fill_value for column in self.columns[:N_NUMERIC]
        }

    def categories(self, feature: str) -> list[str]:
        return [column.category for column in self.columns if column.feature == feature]

    def design(self) -> Column:
        """Return the feature vector as a float32 array with one value per design column."""
        parts = [array(*(column.value() for column in self.columns[:N_NUMERIC]))]
        for name in CATEGORY_FEATURES:
            if vocab := self.categories(name):
                pos = zeroifnull(array_position(lit(vocab), col(name))).cast("int")
                runs = (
                    (0.0, pos - 1),
                    (1.0, least(pos, lit(1))),
                    (0.0, len(vocab) - pos),
                )
                parts += [array_repeat(lit(value), length) for value, length in runs]
        return concat(*parts).cast("array<float>")

    @cached_property
    def widths(self) -> np.ndarray:
        """Code count per feature. Categorical features use the last code for null and unseen."""
        feature_values = [*self.edges, *map(self.categories, CATEGORY_FEATURES)]
        return np.array([len(values) + 1 for values in feature_values])

    @cached_property
    def first_slot(self) -> np.ndarray:
        """Each feature's start offset in the flattened histogram, followed by the total length."""
        return np.concatenate([[0], np.cumsum(self.widths)])

    @cached_property
    def slot_feature(self) -> np.ndarray:
        return np.repeat(np.arange(len(FEATURES)), self.widths)

    @cached_property
    def category_columns(self) -> list[slice]:
        """The slice of design columns for each categorical feature."""
        offsets = accumulate(self.widths[N_NUMERIC:] - 1, initial=N_NUMERIC)
        return [slice(start, end) for start, end in pairwise(offsets)]

    @cached_property
    def slot_column(self) -> np.ndarray:
        """Each slot's design column index; ``len(columns)`` for unknown-category slots."""
        categories = [
            np.r_[columns, len(self.columns)] for columns in self.category_columns
        ]
        return np.concatenate(
            [self.slot_feature[: self.first_slot[N_NUMERIC]], *categories]
        )

    @cached_property
    def column_slot(self) -> np.ndarray:
        """Each design column's first histogram slot."""
        return np.unique(self.slot_column, return_index=True)[1][:-1]

    def codes(self, table: pa.Table, prefix: str = "") -> np.ndarray:
        """Encode rows as bin and category indices, with one column per feature."""
        bin_codes = [
            np.searchsorted(edges, table[prefix + name].fill_null(median).to_numpy())
            for edges, (name, median) in zip(self.edges, self.medians.items())
        ]
        vocabs = {
            name: pa.array(self.categories(name), pa.string())
            for name in CATEGORY_FEATURES
        }
        category_codes = [
            pc.index_in(table[prefix + name], values).fill_null(len(values)).to_numpy()
            for name, values in vocabs.items()
        ]
        return np.column_stack(bin_codes + category_codes)


def fit_encoding(
    train_df: DataFrame,
    max_rows: int | None = None,
    features: tuple[str, ...] = FEATURES,
) -> Encoding:
    encodings = fit_encodings(train_df.withColumn("cohort", lit(0)), max_rows, features)
    return encodings.get(0, _build_encoding({}))


def fit_encodings(
    train_df: DataFrame,
    max_rows: int | None = None,
    features: tuple[str, ...] = FEATURES,
) -> dict[int, Encoding]:
    """Fit an encoding for each ``cohort`` from a single ranking of its distinct values.

    Pass ``max_rows``, an upper bound on cohort size, to avoid a count. Only ``features`` are
    read; all other features are treated as entirely null.
    """
    value_counts_df = (
        unpivot_features(train_df, (*features, "price_eur"), "cohort")
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("cohort", "feature", col("number").alias("value"), "text")
        .agg(count("*").alias("n"), lit(1).alias("kinds"))
    )
    is_bin_end = (
        f"n_upto * {MAX_BINS} div n_total > (n_upto - n) * {MAX_BINS} div n_total"
        f" OR kinds_total <= IF(text IS NULL, {MAX_BINS}, {MAX_CATEGORIES})"
    )
    # Collect one row per cohort and feature, with a bounded list of bin boundaries or categories.
    summaries = (
        with_running_totals(
            value_counts_df,
            ["cohort", "feature"],
            ["value", "text"],
            ["n", "kinds"],
            group_bound=max_rows,
        )
        .groupBy("cohort", "feature")
        .agg(
            F.sum("n").alias("n_known"),
            count("text").alias("n_categories"),
            exact_sum(expr("IF(feature = 'price_eur', value * n, NULL)")).alias(
                "total"
            ),
            array(*map(quantile, _QUANTILE_LEVELS)).alias("quantiles"),
            expr(
                f"sort_array(collect_list(IF({is_bin_end}, (value, text, n), NULL))) AS marks"
            ),
        )
        .collect()
    )
    cohorts = groupby(
        sorted(summaries, key=lambda row: row.cohort), lambda row: row.cohort
    )
    return {
        cohort: _build_encoding({row.feature: row for row in rows})
        for cohort, rows in cohorts
    }


def require_training_rows(encodings: dict[int, Encoding]) -> None:
    if not any(encoding.n_rows for encoding in encodings.values()):
        raise ValueError("there are no training rows to learn from")


def _build_encoding(summaries: dict[str, Row]) -> Encoding:
    empty_stats = Row(
        n_known=0,
        n_categories=0,
        quantiles=[0.0] * len(_QUANTILE_LEVELS),
        marks=[],
        total=0,
    )
    columns, edges = [], []
    for name in NUMERIC_FEATURES:
        stats = summaries.get(name, empty_stats)
        columns.append(
            DesignColumn(
                name, None, stats.quantiles[_QUANTILE_LEVELS.index(0.5)], stats.n_known
            )
        )
        edges.append(_bin_edges([entry.value for entry in stats.marks[:-1]]))
    for name in CATEGORY_FEATURES:
        stats = summaries.get(name, empty_stats)
        if stats.n_categories > MAX_CATEGORIES:
            raise ValueError(
                f"{name} has {stats.n_categories:,} values, too many for a column each"
            )
        columns += [
            DesignColumn(name, entry.text, None, entry.n) for entry in stats.marks
        ]
    price_stats = summaries.get("price_eur", empty_stats)
    mean = price_stats.total / max(price_stats.n_known, 1)
    quantiles = dict(zip(_QUANTILE_LEVELS, price_stats.quantiles))
    return Encoding(tuple(columns), tuple(edges), price_stats.n_known, mean, quantiles)


def _bin_edges(bin_maxima: list[float]) -> np.ndarray:
    """Return edges just above each bin's maximum, so values equal as float32 share a bin."""
    with np.errstate(over="ignore"):
        maxima_f32 = np.unique(np.array(bin_maxima, dtype=np.float32))
    return (maxima_f32.astype(float) + np.nextafter(maxima_f32, np.float32(np.inf))) / 2
