"""Edge-case inputs for which every report must return one result per input row."""

import pytest

from nightrate.llm import reports
from nightrate.llm.fingerprints import with_fingerprints

# The first text is synthetic and contains invalid UTF-8 bytes.
TEXTS = (
    "string(X'6f6b20ff20e220c3')",
    "repeat('word ', 300000)",
    "repeat('f', 1000000)",
    "NULL",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    docs_df = spark.range(2 * len(TEXTS)).selectExpr(
        "IF(id < 3, NULL, id % 2) AS doc_id",
        f"array({', '.join(TEXTS)})[id % {len(TEXTS)}] AS text",
        "string(NULL) AS source",
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(doc_id) AS toxic").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    "report",
    [
        reports.repeated_passages,
        reports.secret_findings,
        reports.license_findings,
        reports.toxicity_scores,
        reports.source_mix,
        reports.near_duplicate_documents,
        reports.document_token_counts,
        lambda spark, folder: reports.packed_pieces(spark, folder).filter("piece = 0"),
        lambda spark, folder: with_fingerprints(reports.read_texts(spark, folder)).drop(
            "text"
        ),
    ],
)
def test_handles_invalid_utf8_large_texts_and_null_ids(spark, folder, report):
    assert len(report(spark, folder).collect()) == 2 * len(TEXTS)
