import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from nightrate.domain import CATEGORY_FEATURES, FEATURES, NUMERIC_FEATURES
from nightrate.operators.sampling import train_test_split
from nightrate.plans import design, splits
from nightrate.plans.sql import statement
from nightrate.sources.tables import load
from tests import brute_force, factories
from tests.helpers import (
    assert_rows_equal,
    index_by,
    duckdb_rows,
    records,
    split_listings,
)


@pytest.fixture(scope="module")
def train(data_dir):
    return split_listings(data_dir)[0]


def test_bootstrap_draws_and_coverage(spark, data_dir, train):
    rows = index_by("listing_id", splits.bootstrap_draws(spark, data_dir))
    draws = np.array([row["draws"] for row in rows.values()]).T
    tol = 3 / math.sqrt(len(train))
    assert rows.keys() == index_by("listing_id", train).keys()
    assert draws.shape == (200, len(train)) and (draws.sum(axis=1) == len(train)).all()
    assert [row["n_out"] for row in rows.values()] == list((draws == 0).sum(axis=0))
    for count in (0, 1):
        assert np.abs((draws == count).mean(axis=1) - 1 / math.e).max() < tol
    assert max((a == b).mean() for a, b in combinations(draws, 2)) < 0.31 + tol

    repartitioned_df = load(spark, data_dir, "listings").repartition(3, "price_eur")
    first_three = [
        {"listing_id": i, "draws": row["draws"][:3]} for i, row in rows.items()
    ]
    assert_rows_equal(
        splits.get_bootstrap_counts(train_test_split(repartitioned_df), 3), first_three
    )

    expected = [
        {
            "tree_no": tree_no,
            "n_draws": len(train),
            "n_distinct": (tree_draws > 0).sum(),
            "distinct_share": (tree_draws > 0).mean(),
            "n_gradable": (draws[:tree_no] == 0).any(axis=0).sum(),
        }
        for tree_no, tree_draws in enumerate(draws, start=1)
    ]
    assert_rows_equal(splits.bootstrap_coverage(spark, data_dir), expected)


def test_features_are_permuted_independently(spark, data_dir, train):
    listings = index_by("listing_id", train)
    donors = defaultdict(dict)
    for row in records(splits.column_shuffle(spark, data_dir)):
        feature = row["feature"]
        used, unused = (
            ("text", "number") if feature in CATEGORY_FEATURES else ("number", "text")
        )
        assert row[f"before_{used}"] == listings[row["listing_id"]][feature]
        assert row[f"after_{used}"] == listings[row["donor_id"]][feature]
        assert row[f"before_{unused}"] is row[f"after_{unused}"] is None
        donors[feature][row["listing_id"]] = row["donor_id"]
    ids = sorted(listings)
    permutations = [
        np.searchsorted(ids, [donors[feature][i] for i in ids]) for feature in FEATURES
    ]
    unshuffled = np.arange(len(ids))
    assert all(
        (np.sort(permutation) == unshuffled).all() for permutation in permutations
    )
    for a, b in combinations([unshuffled, *permutations], 2):
        assert (a == b).sum() <= 12 and abs(np.corrcoef(a, b)[0, 1]) < 6 / math.sqrt(
            len(ids)
        )


def test_design_matrix(spark, data_dir, train):
    columns, medians = brute_force.design(train)
    expected = [
        {name: row[name] for name in ("listing_id", "is_test", "price_eur")}
        | {
            "design": np.float32(
                [brute_force.design_value(row, c, medians) for c in columns]
            ).tolist()
        }
        for split_rows in split_listings(data_dir)
        for row in split_rows
    ]
    assert_rows_equal(design.design_matrix(spark, data_dir), expected)


def assert_splits_near_optimal(spark, input_dir: str) -> None:
    train = split_listings(input_dir)[0]
    exact = index_by("label", duckdb_rows(input_dir, statement("best_cut_per_column")))
    approximate = index_by("feature", design.best_cut_approx(spark, input_dir))
    prices = np.array([row["price_eur"] for row in train])
    medians = brute_force.design(train)[1]
    assert approximate.keys() == exact.keys() & set(NUMERIC_FEATURES)
    for feature, split in approximate.items():
        left_mask = (
            np.array([brute_force.design_value(row, feature, medians) for row in train])
            <= split["threshold"]
        )
        assert (split["n_train"], split["n_left"]) == (len(train), left_mask.sum())
        assert [split["mean_left"], split["mean_right"]] == pytest.approx(
            [prices[left_mask].mean(), prices[~left_mask].mean()]
        )
        assert (
            -1e-9
            <= (exact[feature]["gain"] - split["gain"]) / (prices.var() * len(prices))
            <= 0.005
        )


def test_approximate_splits_are_near_optimal(spark, data_dir):
    assert_splits_near_optimal(spark, data_dir)


def test_approximate_splits_detect_price_step_within_bin(spark, tmp_path):
    rows = sorted(factories.listings(6000), key=lambda row: row["latitude"])
    rows = [
        row | {"price_eur": 1000.0 if i < 9 else 50.0 + i % 3}
        for i, row in enumerate(rows)
    ]
    assert_splits_near_optimal(spark, factories.write_tables(tmp_path, listings=rows))


def test_numeric_reports_are_unaffected_by_category_cardinality(spark, tmp_path):
    rows = factories.listings(15_000)
    rows = [row | {"neighbourhood": f"area {n}"} for n, row in enumerate(rows)]
    input_dir = factories.write_tables(tmp_path, listings=rows)
    expected = duckdb_rows(input_dir, statement("imputed_features"))
    assert_rows_equal(design.imputed_features(spark, input_dir), expected)
    best_splits = records(design.best_cut_approx(spark, input_dir))
    assert (
        max(best_splits, key=lambda split: split["gain"])["feature"] == "accommodates"
    )
