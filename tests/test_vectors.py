import pyarrow as pa

from nightrate.operators.vectors import records
from tests.helpers import measure_peak_memory


def test_records_does_not_copy_entire_batch_at_once():
    batch = pa.record_batch({"part": range(40), "rows": [bytes(500_000)] * 40})
    parts, peak_bytes = measure_peak_memory(
        lambda: [record["part"] for record in records([batch, batch[:0]])]
    )
    assert parts == list(range(40)) and peak_bytes < batch.nbytes / 4
