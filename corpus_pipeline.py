"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output. Handling of nulls, ties and duplicate rows is
documented on each stage and its operator in ``nightrate.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, struct, when

from nightrate.llm import packing, reports
from nightrate.llm.frames import repartition_small_input
from nightrate.llm.mixing import mix_sources
from nightrate.llm.near_duplicates import drop_near_duplicates
from nightrate.llm.secret_examples import build_training_findings
from nightrate.llm.secret_scan import SecretModel, redact_secrets
from nightrate.llm.tokenizing import get_tokenizer_path
from nightrate.llm.toxicity import ToxicityModel, drop_toxic
from nightrate.operators.lineage import store
from nightrate.session import build_session
from nightrate.sources import versions


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels`` in ``sf_dir``. Keep null texts."""
    docs = repartition_small_input(docs)
    return drop_toxic(
        docs, ToxicityModel.fit(docs, reports.read_training_labels(spark, sf_dir))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% text similarity, keeping a single row with the lowest id per cluster."""
    return drop_near_duplicates(repartition_small_input(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for modified texts. No rows are dropped."""
    docs = repartition_small_input(docs)
    model = SecretModel.fit(build_training_findings(docs))
    redacted_df = redact_secrets(docs.select(struct("*").alias("row"), "text"), model)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted_df.select(inline(array(row)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights and drop blank texts. Upsampled rows keep their id."""
    return mix_sources(repartition_small_input(docs), reports.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences."""
    chunks_df = packing.tokenize_into_pieces(
        repartition_small_input(docs), get_tokenizer_path(reports.PACKING_TOKENIZER)
    )
    packed_df = packing.pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_copy),
    ("secret_scan", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the table that the sequences are published to")
    args = parser.parse_args()
    print(
        versions.publish(
            packing.assemble_sequences(run_pipeline(build_session(), args.tables)),
            args.output,
        )
    )


if __name__ == "__main__":
    main()
