import pytest

from nightrate.llm import reports, statements
from tests.helpers import assert_rows_equal, duckdb_rows

SQL_BY_REPORT = {
    reports.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    reports.near_duplicate_documents: statements.NEAR_DUPLICATE_DOCUMENTS_SQL,
    reports.near_duplicate_embeddings: statements.NEAR_DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, data_dir, report):
    assert_rows_equal(
        report(spark, data_dir), duckdb_rows(data_dir, SQL_BY_REPORT[report])
    )
