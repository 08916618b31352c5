"""Exact-size splits, folds, samples and permutations.

All randomness comes from a hash of the listing id and a seed, so results do not depend on row
order, file layout or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from nightrate.domain import SEED, SLICES, SLICINGS, TEST_SIZE
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import settle, materialize_and_count
from nightrate.operators.ordering import random_sort_key, with_random_position

_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3
MAX_BOUNDARY_ROWS = 50_000
DUPLICATES_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Holdout:
    """Listings with an ``is_test`` column, plus the train and test row counts."""

    rows: DataFrame
    n_train: int
    n_test: int
    seed: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")

    def numbered(self) -> DataFrame:
        """Return all rows with their ``position`` in random training order (null for test rows)."""
        df = with_random_position(
            self.rows, random_sort_key(self.seed), self.n_train + self.n_test
        )
        position = when(~col("is_test"), col("position") - self.n_test)
        return df.withColumn("position", position)


def with_unique_ids(listings: DataFrame) -> DataFrame:
    """Assign each row a unique ``listing_id``, keeping the original as ``stated_id``.

    Ids that are already unique are unchanged. Duplicate ids are replaced by a hash of the row's
    values and its index among identical rows. This avoids task skew even when a single id
    accounts for a third of the table.
    """
    df = listings.withColumn("stated_id", col("listing_id"))
    duplicate_ids = listings.groupBy("listing_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids, n_duplicate_ids = materialize_and_count(duplicate_ids)
    joined = lookup_join(df, duplicate_ids, ["listing_id"], n_duplicate_ids, "left")
    bucket_start = explode(
        sequence(lit(0), col("count") - 1, lit(DUPLICATES_PER_BUCKET))
    )
    copy_indices = sequence(
        "first", least("count", col("first") + DUPLICATES_PER_BUCKET) - 1
    )
    rekeyed = (
        joined.filter("count IS NOT NULL")
        .groupBy(df.columns)
        .count()
        .withColumn("first", bucket_start)
        .repartition(*df.columns, "first")
        .withColumn("copy", explode(copy_indices))
        .withColumn("listing_id", xxhash64(to_json(struct(*df.columns, "copy"))))
    )
    unique = joined.filter("count IS NULL")
    return settle(unique.select(df.columns).union(rekeyed.select(df.columns)))


def rows_for_share(n_rows: int, fraction: float) -> int:
    """Return ``ceil(n_rows * fraction)``, computed exactly to avoid floating-point error."""
    return math.ceil(n_rows * Fraction(str(fraction)))


def train_test_split(
    listings: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> Holdout:
    """Mark exactly the first ``test_size`` fraction of listings, in random order, as test rows."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"the held-out share must lie between 0 and 1, got {test_size}"
        )
    is_test, n_rows = _first_n_predicate(
        listings, random_sort_key(seed), lambda n: rows_for_share(n, test_size)
    )
    n_test = rows_for_share(n_rows, test_size)
    return Holdout(
        listings.withColumn("is_test", is_test), n_rows - n_test, n_test, seed
    )


def sample(listings: DataFrame, size: int, *salts: int | str) -> DataFrame:
    """Sample ``size`` listings without replacement, or return all if there are fewer."""
    is_sampled, _ = _first_n_predicate(
        listings, random_sort_key(*salts), lambda n: min(n, size)
    )
    return listings.filter(is_sampled)


def _first_n_predicate(
    listings: DataFrame, sort_key: Column, limit_fn: Callable[[int], int]
):
    """Return a predicate for the first ``limit_fn(n)`` listings by sort key, and the row count n.

    Avoids sorting or shuffling the table. Histograms of increasingly long key prefixes locate the
    last selected row, and the predicate compares against that row's key.
    """
    keys = listings.select(sort_key.alias("ticket"), "listing_id")

    def compute_histogram(known_prefix: str) -> list[Row]:
        prefix = expr(f"left(ticket, {len(known_prefix) + _DIGITS_PER_PASS})")
        return sorted(
            keys.filter(f"ticket LIKE '{known_prefix}%'")
            .groupBy(prefix)
            .count()
            .collect()
        )

    buckets = compute_histogram("")
    n_rows = sum(size for _, size in buckets)
    if (n_remaining := limit_fn(n_rows)) in (0, n_rows):
        return lit(n_remaining > 0), n_rows
    while True:
        for prefix, size in buckets:
            if n_remaining <= size:
                break
            n_remaining -= size
        if size <= MAX_BOUNDARY_ROWS:
            break
        if len(prefix) == _HASH_DIGITS:
            raise ValueError(
                f"one listing_id occurs {size:,} times; ids must be unique"
            )
        buckets = compute_histogram(prefix)
    last_row = sorted(keys.filter(f"ticket LIKE '{prefix}%'").collect())[
        n_remaining - 1
    ]
    boundary = expr(
        f"struct('{last_row.ticket}' AS ticket, {last_row.listing_id}L AS listing_id)"
    )
    return struct(sort_key.alias("ticket"), "listing_id") <= boundary, n_rows


def part_sizes(n_rows: int, n_parts: int) -> list[int]:
    """Split ``n_rows`` into near-equal sizes, spreading the remainder over the first parts."""
    return [n_rows // n_parts + (part < n_rows % n_parts) for part in range(n_parts)]


def part_of(position: Column, n_rows: int, n_parts: int) -> Column:
    """Map a position to its contiguous part: a struct of ``number``, ``offset`` and ``size``."""
    case_expr, offset = F, 0
    for number, size in enumerate(part_sizes(n_rows, n_parts), start=1):
        part = expr(f"struct({number} AS number, {offset}L AS offset, {size}L AS size)")
        offset += size
        case_expr = case_expr.when(position <= offset, part)
    return case_expr


def assign_disjoint_slices(split: Holdout, n_slicings: int = SLICINGS) -> DataFrame:
    """Replicate the training rows per ``slicing``, each independently split into disjoint slices.

    Adds ``slice_no``, ``slice_rows`` and the ``position`` within the slice.
    """
    replicated = split.train.withColumn(
        "slicing", explode(sequence(lit(1), lit(n_slicings)))
    )
    sort_key = random_sort_key(col("slicing").cast("bigint") + (split.seed - 1))
    part = part_of(col("position"), split.n_train, SLICES)
    return with_random_position(
        replicated, sort_key, split.n_train, ["slicing"], n_slicings
    ).withColumns(
        {
            "slice_no": part["number"],
            "slice_rows": part["size"],
            "position": col("position") - part["offset"],
        }
    )


def build_feature_permutations(split: Holdout, features: Sequence[str]) -> DataFrame:
    """Build an independent permutation of the training rows for each feature.

    The training row at ``position`` takes its ``feature`` value from row ``donor_id``. The value
    is in ``number`` for numeric features and in ``text`` for categorical ones.
    """
    unpivoted = unpivot_features(split.train, features, "listing_id")
    sort_key = random_sort_key(col("feature"), split.seed)
    permuted = with_random_position(
        unpivoted, sort_key, split.n_train, ["feature"], len(features)
    )
    return permuted.withColumnRenamed("listing_id", "donor_id")


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with the value in ``number`` or ``text``."""
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"'{name}', double(NULL), {name}"
            if dtypes[name] == "string"
            else f"'{name}', {name}, string(NULL)"
        )
        for name in features
    )
    return df.selectExpr(
        *id_columns, f"stack({len(features)}, {stack_args}) AS (feature, number, text)"
    )
