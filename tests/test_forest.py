import numpy as np
import pytest
from nightrate.models import forest, forest_reports
from nightrate.models.blocks import FIT, TEST, pack_blocks
from nightrate.models.boosting import Booster, boost
from nightrate.models.encoding import fit_encoding
from nightrate.models.losses import Loss
from nightrate.operators.joins import union_by_name
from nightrate.plans.study.data import Settings, StudyData
from tests import brute_force, factories
from tests.helpers import index_by, records


def make_study_data(spark, rows: list[dict], **settings) -> StudyData:
    return StudyData(factories.frame(spark, "listings", rows), Settings(**settings))


@pytest.fixture(scope="module")
def data(spark):
    return make_study_data(
        spark, factories.listings(300), bagged_trees=12, forest_trees=30
    )


def verdicts(data: StudyData, specs) -> list[dict]:
    return records(
        forest.grow(
            data.blocks, specs, data.settings.seed, forest_reports.verdicts(FIT, TEST)
        )
    )


def as_matrices(rows: list[dict], *columns: str) -> list[np.ndarray]:
    """Return one matrix of shape (n_trees, n_listings) per column."""
    rows = sorted(rows, key=lambda row: (row["tree"], row["listing_id"]))
    return [
        np.reshape([row[col] for row in rows], (rows[-1]["tree"] + 1, -1))
        for col in columns
    ]


def make_blocks(spark, train_rows: list[dict], test_rows: list[dict], cohort: int = 0):
    """Pack training and test rows into blocks, preserving the training row order."""
    train = factories.arrow_table("listings", train_rows)
    train = spark.createDataFrame(
        train.append_column("position", [range(1, len(train_rows) + 1)])
    )
    role_dfs = {FIT: train, TEST: factories.frame(spark, "listings", test_rows)}
    all_df = union_by_name(
        [df.selectExpr("*", f"{role} AS role") for role, df in role_dfs.items()]
    )
    all_df = all_df.selectExpr("*", f"{cohort} AS cohort")
    return pack_blocks(all_df, {cohort: fit_encoding(train)}, len(test_rows))


@pytest.mark.parametrize("tasks", ["large", "small"])
def test_zero_gain_node_is_split_at_any_task_size(spark, request, tasks):
    if tasks == "small":
        request.getfixturevalue("small_tasks")
    base = factories.make_listing(0)
    rows = [
        base
        | dict(
            listing_id=i,
            beds=1.0 + a,
            bathrooms=1.0 + b,
            price_eur=50.0 + 100 * (a ^ b),
        )
        for i, (a, b) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)] * 100)
    ]
    report = forest_reports.verdicts(FIT)
    actual = records(
        forest.grow(make_blocks(spark, rows, []), [forest.TreeSpec()], 1, report)
    )
    assert len({row["leaf_id"] for row in actual}) == 4
    assert all(row["verdict"] == row["price_eur"] for row in actual)


@pytest.mark.parametrize("tasks", ["large", "small"])
def test_tree_with_max_depth_and_min_leaf_matches_brute_force(data, request, tasks):
    if tasks == "small":
        request.getfixturevalue("small_tasks")
    actual = index_by(
        "listing_id", verdicts(data, [forest.TreeSpec(max_depth=4, min_leaf=12)])
    )
    train = records(data.split.train)
    exact_tree = brute_force.ExactTree(train, 4, 12)
    expected = [exact_tree.path(row)[-1]["mean_price"] for row in train]
    assert [actual[row["listing_id"]]["verdict"] for row in train] == pytest.approx(
        expected
    )


def test_supports_more_than_256_categories(spark):
    base = factories.make_listing(0)
    areas = [f"area {i % 300:03d}" for i in range(1800)]
    rows = [
        base
        | dict(
            listing_id=i, neighbourhood=area, price_eur=50.0 + 9 * (area > "area 296")
        )
        for i, area in enumerate(areas)
    ]
    data = make_study_data(spark, rows)
    y_pred, y_true = as_matrices(
        verdicts(data, [forest.TreeSpec(m=100)]), "verdict", "price_eur"
    )
    assert np.array_equal(y_pred, y_true)

    booster = Booster(
        "quick", Loss.named("squared"), 10, learning_rate=0.9, max_leaves=3
    )
    boost(data.blocks, [booster])
    assert max(map(len, booster.ensemble(data.encoding, 0).trees)) == 5
    assert booster.curves[TEST][-1] < 0.1 * data.baseline_mae


def test_trees_are_independent_of_row_order_and_test_prices(spark, data):
    rows = records(data.split.rows)[::-1]
    altered = [row | {"price_eur": 999.0} if row["is_test"] else row for row in rows]
    specs = forest.build_bagging_specs(3, m=4)
    before, after = (
        as_matrices(verdicts(d, specs), "verdict")
        for d in (data, make_study_data(spark, altered))
    )
    assert np.array_equal(before, after)
