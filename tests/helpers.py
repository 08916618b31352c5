"""Helpers for comparing results and reading the sample tables without Spark."""

import math
import tracemalloc
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from nightrate.plans.sql import statement


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by(key: str, rows) -> dict:
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def duckdb_rows(data_dir: str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


@cache
def split_listings(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Split the listings into training rows (with fold assignments) and test rows."""
    slices = index_by("listing_id", duckdb_rows(data_dir, statement("training_slices")))
    rows = [
        row
        | slices.get(row["listing_id"], {})
        | {"is_test": row["listing_id"] not in slices}
        for row in table(data_dir, "listings")
    ]
    return [row for row in rows if not row["is_test"]], [
        row for row in rows if row["is_test"]
    ]


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        records(r) if isinstance(r, DataFrame) else list(r) for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"\n     got {got}\nexpected {wanted}"


def _sort_key(value):
    if isinstance(value, dict):
        return [_sort_key(value[key]) for key in sorted(value)]
    if isinstance(value, list):
        return str([_sort_key(item) for item in value])
    return (
        f"{value + 0.0:.7g}"
        if isinstance(value, float) and value % 1 == 0
        else _format_value(value)
    )


def _format_value(value) -> str:
    # The offset moves round values off rounding boundaries, where float error flips the last digit.
    return f"{value + 0.000123456:.2f}" if isinstance(value, float) else str(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[k], wanted[k]) for k in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def shuffle_row_types(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle in the plan (for ObjectHashAggregate, its input schema)."""
    schemas = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        if node.nodeName() == "Exchange":
            child = node.child()
            child = (
                child.child() if child.nodeName() == "ObjectHashAggregate" else child
            )
            schemas.append(child.schema().catalogString())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return schemas


def measure_peak_memory(func) -> tuple:
    """Return the result of ``func()`` and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
