import numpy as np

from nightrate.models import forest, forest_reports
from nightrate.models.blocks import TEST
from nightrate.operators import bootstrap
from nightrate.plans.study.data import StudyData
from tests import factories


def test_saved_rng_state_reproduces_sample_without_replaying_earlier_draws():
    args = 1001, 4, 2, 9, 7, 3
    states = list(bootstrap.bookmarks(*args))
    counts = list(bootstrap.draw_counts(*args))
    assert np.array_equal(
        [bootstrap.draw_counts_from_state(state) for state in states[::-1]],
        counts[::-1],
    )


def test_extra_waves_do_not_add_passes_for_top_tree_levels(spark, monkeypatch):
    blocks = StudyData(
        factories.frame(spark, "listings", factories.listings(100))
    ).blocks
    passes, original = [], forest._cut_level
    monkeypatch.setattr(
        forest, "_cut_level", lambda *args: passes.append(1) or original(*args)
    )

    def fit_and_predict() -> list:
        predictions_df = forest.grow(
            blocks, forest.build_bagging_specs(3, m=4), 1, forest_reports.verdicts(TEST)
        )
        return sorted(predictions_df.drop("leaf_id").collect())

    single_wave_predictions = fit_and_predict()
    monkeypatch.setattr(forest, "WAVE_ROWS_PER_CORE", 1)
    assert fit_and_predict() == single_wave_predictions and len(passes) == 2
    monkeypatch.setattr(forest, "SHARED_NODES", 2)
    assert fit_and_predict() == single_wave_predictions and len(passes) == 4
