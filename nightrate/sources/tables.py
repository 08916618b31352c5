"""Parquet and CSV readers that enforce a schema and resolve columns by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from nightrate.sources import schemas, versions
from nightrate.sources.files import HadoopFiles
from nightrate.sources.schemas import DOUBLE, INT, TEXT

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_SUFFIXES = (".csv", ".csv.gz")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` and conform it to its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    return conform_to_schema(spark.read.parquet(path), schemas.BY_TABLE[name], path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet or CSV file or directory, or the current version of a published table."""
    path = versions.current_version(spark, path) or path
    if path.endswith(_CSV_SUFFIXES) or HadoopFiles(spark).any_match(
        path + "/*.{csv,csv.gz}"
    ):
        return read_csv(spark, path, schema)
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read plain or gzipped CSV files whose quoted fields may span lines.

    Only the columns in ``schema`` are converted. A mismatched header, or a value that does not
    fit its declared type, fails the job instead of producing misaligned columns or nulls.

    Multiline CSV is not splittable, so each file is read by one task. If no field contains a
    newline, pass ``multi_line=False`` to let Spark split uncompressed files across tasks.
    """
    options = CSV_DIALECT | {
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = spark.read.csv(path, **options).columns
    _require_columns(schema.names, header, path)
    # Exports often write nullable integers as '4.0', so read integer columns as doubles first.
    read_types = {f.name: DOUBLE if f.dataType == INT else f.dataType for f in schema}
    read_schema = StructType(
        [StructField(name, read_types.get(name, TEXT)) for name in header]
    )
    return spark.read.csv(path, read_schema, **options).selectExpr(
        *map(_parse_csv_field_sql, schema)
    )


def _parse_csv_field_sql(field: StructField) -> str:
    double_sql = f"nanvl({field.name}, NULL)"
    int_sql = f"IF({double_sql} % 1 <> 0, raise_error('{field.name} is not whole'), int({double_sql}))"
    value_sql = {DOUBLE: double_sql, INT: int_sql}.get(field.dataType, field.name)
    return f"{value_sql} AS {field.name}"


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the table"
) -> DataFrame:
    """Select, order and cast columns to match ``schema``; raise an error listing any missing ones."""
    actual_schema = df.schema
    _require_columns(schema.names, actual_schema.names, source)
    return df.selectExpr(
        *(
            (
                field.name
                if isinstance(field.dataType, StructType)
                or actual_schema[field.name].dataType == field.dataType
                else f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in schema
        )
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to use all cores if a scan has too few splits (e.g. a gzip file or one row group)."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def _require_columns(
    required: Iterable[str], available: list[str], source: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")
