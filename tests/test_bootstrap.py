import numpy as np
import pyarrow as pa

from nightrate.operators.bootstrap import draw_counts, to_draw_list_batches
from tests.helpers import measure_peak_memory


def test_draw_list_batches_keep_peak_memory_below_output_size():
    ids = pa.array(range(30_000))
    draw_args = (30_000, 1, 0, 200, 7)
    _, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, to_draw_list_batches(ids, draw_counts(*draw_args))))
    )
    assert peak_bytes < 30_000 * 200 * 2

    actual = pa.concat_batches(list(to_draw_list_batches(ids, draw_counts(*draw_args))))
    expected = np.array(list(draw_counts(*draw_args))).T
    assert actual["listing_id"].equals(ids)
    assert np.array_equal(
        np.stack(actual["draws"].to_numpy(zero_copy_only=False)), expected
    )
