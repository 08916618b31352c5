"""Compact reports that run each corpus operator on a full table with production settings.

The reports are functions of ``(spark, data_dir)`` over ``documents.parquet``, ``labels.parquet``
and ``embeddings.parquet``. They output hashes instead of full text so runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from nightrate.llm import packing, toxicity
from nightrate.llm.embeddings import group_similar_vectors
from nightrate.llm.frames import repartition_small_input, text_or_empty
from nightrate.llm.licenses import scan_licenses
from nightrate.llm.mixing import plan_mix
from nightrate.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from nightrate.llm.secret_examples import build_training_findings
from nightrate.llm.secret_rules import RULES
from nightrate.llm.secret_scan import SecretModel, find_secrets
from nightrate.llm.substrings import remove_repeated_passages
from nightrate.llm.token_counts import UnigramModel, count_tokens
from nightrate.llm.tokenizing import get_tokenizer_path

NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return repartition_small_input(
        spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)
    )


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")


def is_held_out() -> Column:
    """Flag the holdout set: the third of documents whose labels must not be used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed per document by passage deduplication, and the remaining text's hash."""
    normalized_text = regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(read_texts(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's high-confidence match counts and hash, and all match/value spans."""
    docs = read_texts(spark, data_dir)
    scanned = find_secrets(docs, SecretModel.fit(build_training_findings(docs)))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span[start_field], span.end)
        )
        return array_join(labels, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    return scanned.select(
        "doc_id",
        *(
            count_matches(rule.kind).alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.certain
        ),
        sha2(format_spans(F.filter("secrets", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        format_spans(col("secrets"), "value_start").alias("value_spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license phrase matches and labels, including template labels."""
    scanned = scan_licenses(read_texts(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("findings", lambda finding: finding.exact)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    model = toxicity.ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    offsets = transform(
        "toxic_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(offsets, ",").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the size of the corpus."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "source")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    groups = near_duplicate_groups(read_texts(spark, data_dir), NEAR_DUPLICATE_CONFIG)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches and group at cosine similarity 0.95, and whether it is kept."""
    groups = group_similar_vectors(
        read(spark, data_dir, "embeddings", "vec_id", "embedding"), 0.95
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token sequences and its checksum."""
    pieces = packing.tokenize_into_pieces(
        read_texts(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pre-token count, unigram token count and log likelihood."""
    model = UnigramModel.read(get_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(read_texts(spark, data_dir), model).drop("text")
