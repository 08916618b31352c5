import numpy as np
import pytest

from nightrate.domain import FEATURES
from nightrate.models import trees
from tests import factories


@pytest.fixture(scope="module")
def listings(spark):
    return factories.frame(spark, "listings", factories.listings(100))


@pytest.mark.parametrize("low, high", [(0, 0), (0, 200), (5, 5), (9_000, 9_000)])
def test_only_codes_within_split_range_go_left(low, high):
    nodes = np.zeros(3, trees.NODE_DTYPE)
    codes = np.zeros((10_001, len(FEATURES)), "u2")
    nodes["left"], nodes["feature"] = (1, -1, -1), len(FEATURES) - 1
    nodes["low"], nodes["high"], codes[:, -1] = low, high, np.arange(len(codes))
    leaves = trees.descend(nodes, np.zeros(len(codes), int), codes)
    assert leaves.tolist() == [
        1 if low <= code <= high else 2 for code in range(len(codes))
    ]
