import logging

import numpy as np
import pytest

from nightrate.models import boosting
from nightrate.models.blocks import TEST
from nightrate.models.boosting import Booster, boost
from nightrate.models.losses import Loss, find_best_round
from nightrate.models.shapes import assign_leaves
from nightrate.operators import bootstrap
from nightrate.operators.sampling import train_test_split
from nightrate.plans.study.data import Settings, StudyData
from tests import factories, plain_models
from tests.factories import frame
from tests.helpers import records

QUANTILE_LEVELS = (None, 0.5, 0.9)


def test_rejects_unknown_loss():
    with pytest.raises(ValueError, match="unknown loss 'cubic'"):
        Loss.named("cubic")


def test_early_stopping_after_twenty_rounds_without_improvement():
    assert find_best_round([5, 4] + [4] * 19 + [3]) == 22
    assert find_best_round([5, 4] + [4] * 20 + [3]) == 2
    assert find_best_round([5, 5 * (1 - 1e-10)]) == 1


def test_leaf_values_and_loss_curves_use_all_rows(spark, small_blocks):
    """Applying the stored trees to raw rows must reproduce the results aggregated from blocks."""
    data = StudyData(frame(spark, "listings", factories.listings(900)))
    boosters = [
        Booster("squared", Loss.named("squared"), 130),
        Booster("high", Loss(0.9), 25),
    ]
    boost(data.blocks, boosters)
    train, test = (
        split_df.toArrow().combine_chunks().to_batches()[0]
        for split_df in (data.split.train, data.split.test)
    )
    model, quantile_model = (
        booster.ensemble(data.encoding, len(train)) for booster in boosters
    )
    assert data.blocks.frame.count() > 8
    assert (len(model.trees), len(quantile_model.trees)) == (130, 25)
    assert max(map(len, model.trees)) == 2 * boosting.MAX_LEAVES - 1
    assert model.base_price == pytest.approx(np.mean(train["price_eur"]))
    assert quantile_model.base_price == pytest.approx(
        np.quantile(train["price_eur"], 0.9)
    )

    for prev_predictions, tree_outputs in zip(
        model.staged(train), model.verdicts(train)
    ):
        for leaf_value in np.unique(tree_outputs):
            residuals = (train["price_eur"].to_numpy() - prev_predictions)[
                tree_outputs == leaf_value
            ]
            assert leaf_value == pytest.approx(
                0.1 * residuals.sum() / (len(residuals) + 1), abs=1e-9
            )

    errors, quantile_errors = (
        test["price_eur"].to_numpy() - list(m.staged(test))[1:]
        for m in (model, quantile_model)
    )
    assert boosters[0].curves[TEST] == pytest.approx(np.abs(errors).mean(axis=1))
    pinball_loss = np.maximum(0.9 * quantile_errors, -0.1 * quantile_errors).mean(
        axis=1
    )
    assert boosters[1].curves[TEST] == pytest.approx(2 * pinball_loss)
    assert boosters[0].curves[TEST][-1] < 0.3 * data.baseline_mae


@pytest.fixture(scope="module")
def data(spark):
    return StudyData(frame(spark, "listings", factories.listings(1500)))


def as_arrays(data: StudyData):
    """Return the record batch, feature codes and prices of all listings, training rows first."""
    table = data.split.rows.toArrow().sort_by("is_test").combine_chunks()
    return (
        table.to_batches()[0],
        data.encoding.codes(table),
        table["price_eur"].to_numpy(),
    )


def test_model_is_independent_of_block_size(data, monkeypatch):
    def fit_models(study_data: StudyData):
        boosters = [Booster("any", Loss(level), 70) for level in QUANTILE_LEVELS]
        boost(study_data.blocks, boosters)
        return [booster.ensemble(study_data.encoding, 0) for booster in boosters]

    large_block_models = fit_models(data)
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", 32)
    monkeypatch.setattr(boosting, "BATCHES_PER_CHECKPOINT", 2)
    assert fit_models(StudyData(data.listings)) == large_block_models


@pytest.mark.parametrize("depth", [3, 7])
def test_first_tree_matches_reference_best_first_tree(data, depth):
    boosters = [
        Booster("any", Loss(level), 10, max_depth=depth) for level in QUANTILE_LEVELS
    ]
    boost(data.blocks, boosters)
    batch, codes, prices = as_arrays(data)
    for level, booster in zip(QUANTILE_LEVELS, boosters):
        model = booster.ensemble(data.encoding, 0)
        residual = prices[: data.split.n_train] - model.base_price
        gradient = (
            residual if level is None else (level - (residual < 0)) * (residual != 0)
        )
        expected = plain_models.assign_leaves_best_first(
            codes, gradient, data.encoding.widths, 8, depth
        )
        actual = assign_leaves(
            booster.batches[0].shapes[booster.batches[0].chosen[:1]], codes.T
        )[0]
        assert (
            len(set(zip(actual, expected)))
            == len(set(actual))
            == len(set(expected))
            > 3
        )


def test_quantile_leaf_values_match_residual_quantiles(data):
    boosters = [Booster("any", Loss(level), 1) for level in (0.1, 0.5, 0.9)]
    boost(data.blocks, boosters)
    _, codes, prices = (array[: data.split.n_train] for array in as_arrays(data))
    for booster in boosters:
        ((shapes, _, (leaf_values,)),), level = booster.batches, booster.loss.level
        residual, (leaves,) = prices - np.quantile(prices, level), assign_leaves(
            shapes, codes.T
        )
        for leaf in np.flatnonzero(np.bincount(leaves) >= 50):
            expected = np.quantile(residual[leaves == leaf], level)
            assert leaf_values[leaf] / 0.1 == pytest.approx(expected, rel=0.05, abs=0.5)


def test_losses_are_close_to_reference_boosting(spark):
    data = StudyData(
        frame(spark, "listings", factories.listings(10_000)), Settings(test_size=0.5)
    )
    boosters = [Booster("any", Loss(level), 150) for level in QUANTILE_LEVELS]
    boost(data.blocks, boosters)
    (batch, codes, prices), n_train = as_arrays(data), data.split.n_train
    for level, booster in zip(QUANTILE_LEVELS, boosters):
        reference_curve = plain_models.compute_boosting_loss_curve(
            codes, prices, n_train, data.encoding.widths, level, 150
        )
        assert min(booster.curves[TEST]) < 1.05 * min(reference_curve)
        below_prediction = prices < booster.ensemble(data.encoding, 0).predict(batch)
        assert level is None or below_prediction[:n_train].mean() == pytest.approx(
            level, abs=0.02
        )


def test_residuals_are_checkpointed_earlier_when_recomputation_is_expensive(
    spark, monkeypatch
):
    blocks = StudyData(frame(spark, "listings", factories.listings(200))).blocks
    checkpoint_calls = []
    original_settle = boosting.settle
    monkeypatch.setattr(
        boosting, "settle", lambda df: checkpoint_calls.append(1) or original_settle(df)
    )

    def compute_loss_curve() -> list[float]:
        booster = Booster("middle", Loss(0.5), 8)
        boost(blocks, [booster])
        return booster.curves[TEST]

    monkeypatch.setattr(boosting, "REPLAYED_SHAPES", 0)
    uncheckpointed_curve = compute_loss_curve()
    assert not checkpoint_calls
    monkeypatch.setattr(boosting, "REPLAYED_CELLS", 100)
    assert compute_loss_curve() == uncheckpointed_curve and len(checkpoint_calls) == 2
