from pyspark.sql.types import StructType

from nightrate.sources.tables import read_csv
from tests.helpers import assert_rows_equal


def test_csv_with_single_line_records_is_read_into_multiple_partitions(spark, tmp_path):
    rows = [{"id": n, "note": f"{n}, " + "x" * 10_000} for n in range(1000)]
    path = tmp_path / "notes.csv"
    path.write_text(
        "unused,note,id\n" + "".join('0,"{note}",{id}\n'.format(**r) for r in rows)
    )
    schema = StructType.fromDDL("id long, note string")
    df = read_csv(spark, str(path), schema, multi_line=False)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_rows_equal(df, rows)
