import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.operators import sampling
from nightrate.operators.bootstrap import draw_counts
from nightrate.operators.bounded import collect_bounded


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "the range")


def test_train_test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.train_test_split(spark.range(5).toDF("listing_id"), 1.0)


@settings(deadline=None, max_examples=50)
@given(st.integers(0, 300), st.integers(1, 20), st.integers(-(2**63), 2**63))
def test_draw_counts_sum_to_row_count_across_blocks(n_rows, n_blocks, seed):
    blocks = [
        list(draw_counts(n_rows, n_blocks, block, 5, seed)) for block in range(n_blocks)
    ]
    draws = np.hstack(blocks)
    assert draws.shape == (5, n_rows) and (draws.sum(axis=1) == n_rows).all()
    assert np.array_equal(
        list(draw_counts(n_rows, n_blocks, 0, 2, seed)), blocks[0][:2]
    )
