import numpy as np
import pytest

from nightrate.models.losses import Loss
from nightrate.models.shapes import assign_leaves
from nightrate.models.tallies import compute_block_stats
from tests.helpers import measure_peak_memory


@pytest.mark.parametrize("level", [None, 0.9])
def test_block_stats_do_not_materialize_per_leaf_masks(level):
    rng, loss = np.random.default_rng(0), Loss(level)
    codes = rng.integers(9, size=(16, 20_000), dtype="u1")
    residual = rng.normal(size=20_000)
    splits = [
        (split_idx // 2, rng.integers(16), 0, rng.integers(8))
        for split_idx in [*range(7)] * 32
    ]
    shapes = np.reshape(splits, (32, 7, 4))
    stats, peak_bytes = measure_peak_memory(
        lambda: compute_block_stats(loss, shapes, codes, residual, 1.0)
    )

    masks = (assign_leaves(shapes, codes)[:, None] == np.arange(8)[:, None]).reshape(
        256, -1
    ) * 1.0
    assert peak_bytes < masks.nbytes / 4
    assert np.array_equal(stats[0], masks @ loss.gradient(residual))
    if level is not None:
        assert np.array_equal(stats[257:].sum(axis=0), masks.sum(axis=1))
        weights = np.abs(level - (residual < 0)) / np.maximum(np.abs(residual), 0.5)
        masks *= np.rint(np.sqrt(weights) * 1024) / 1024
    assert np.array_equal(stats[1:257], masks @ masks.T)
