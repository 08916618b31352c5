import numpy as np
import pytest

from nightrate.models import shapes
from nightrate.models.losses import Loss


@pytest.mark.parametrize("level", [None, 0.1, 0.5])
def test_pinball_gradients_are_counted_by_sign_instead_of_summed(monkeypatch, level):
    rng = np.random.default_rng(0)
    bin_offsets = np.arange(17) * 9
    codes = rng.integers(9, size=(16, 9_000), dtype="u1")
    gradient = Loss(level).gradient(rng.integers(-5, 6, 9_000) * 1.0)
    paths = [shapes.ROOT, (((2, 0, 3), True), ((15, 4, 4), False))]
    calls, original = [], shapes._counts_by_sign
    monkeypatch.setattr(
        shapes, "_counts_by_sign", lambda *args: calls.append(1) or original(*args)
    )

    histograms = shapes.build_histograms(paths, codes, gradient, bin_offsets)
    assert bool(calls) == (level is not None)
    in_bin = (codes[:, None] == np.arange(9)[:, None]).reshape(-1, 9_000) * 1.0
    for hist, in_node in zip(
        histograms, [np.ones(9_000), (codes[2] <= 3) & (codes[15] != 4)]
    ):
        assert np.array_equal(hist, [in_bin @ in_node, in_bin @ (in_node * gradient)])
