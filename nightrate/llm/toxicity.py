"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from nightrate.llm import arrays, crf, frames
from nightrate.llm.fitting import Calibration
from nightrate.llm.model_files import load_arrays, save_arrays
from nightrate.llm.toxic_tokens import Tokens, label_tokens
from nightrate.operators.bounded import broadcast_if_small
from nightrate.operators.lineage import store, store_and_count

THRESHOLD = 0.7
_WEIGHT_PENALTY = 0.1
# Regularise text length more strongly, so it can adjust a score but not dominate it.
_SLOPE_PENALTIES = np.array([0.05, 2.0])
_RESULT_SCHEMA = "struct<score double, toxic_spans array<struct<start long, end long>>>"


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF with a weight per feature hash in ``features``, a bias and transitions."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(cls, tagged_df: DataFrame, max_sequences: int = 20_000) -> SpanTagger:
        """Fit on at most ``max_sequences`` short sequences of ``tokens`` and boolean ``tags``."""
        valid_df = tagged_df.select("tokens", "tags").where(
            size("tokens") == size("tags")
        )
        sample = frames.bounded_sample(
            *store_and_count(valid_df), max_sequences
        ).toArrow()
        token_lists, tags = (column.combine_chunks() for column in sample.columns)
        tokens = Tokens(token_lists.flatten())
        tags = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
        tags = np.repeat(tags, tokens.counts)
        if not tags.any():
            return cls(np.zeros(0, np.uint64), np.zeros(0), -math.inf, np.zeros(3))

        seq_starts = tokens.bounds[
            arrays.counts_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        features, codes = np.unique(tokens.features, return_inverse=True)
        training_data = (
            codes[:, tokens.types],
            tags,
            seq_starts[seq_starts < len(tokens)],
        )
        return cls(features, *crf.train(*training_data, _WEIGHT_PENALTY))

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is toxic, given its whole text."""
        feature_idx = pd.Index(self.features).get_indexer(tokens.features.ravel())
        scores = (
            np.append(self.weights, 0)[feature_idx]
            .reshape(tokens.features.shape)
            .sum(axis=0)
        )
        seq_starts = tokens.bounds[:-1][tokens.counts > 0]
        return crf.Lattice(
            scores[tokens.types] + self.bias, seq_starts, self.transitions
        ).marginals()

    def evidence(self, texts: pa.Array) -> pa.ListArray:
        tokens = Tokens(texts)
        return arrays.matrix_to_list_array(
            _calibration_features(tokens, self.marginals(tokens))
        )


def _calibration_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return ``log1p`` of each text's expected toxic token count and total token count."""
    return np.log1p(
        np.column_stack([arrays.sums(marginals, tokens.bounds), tokens.counts])
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and a calibration from its marginals to a document's toxicity probability."""

    tagger: SpanTagger
    calibration: Calibration

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Fit on at most ``max_examples`` documents labelled 0 or 1 in ``labels_df.toxic``.

        Labels with a null id or value are ignored, and conflicting labels resolve to toxic.
        Documents are deduplicated to one text per id. Without toxic examples, all scores are low.
        """
        deduped_labels_df = (
            labels_df.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels_df = frames.bounded_sample(
            *store_and_count(deduped_labels_df), max_examples
        )
        examples_df = store(
            docs_df.select("doc_id", frames.text_or_empty().alias("text"))
            .join(broadcast_if_small(sampled_labels_df, max_examples), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
        )
        tagger = SpanTagger.fit(
            label_tokens(examples_df, n_plain=max(max_examples // 2, 1))
        )

        features_col = frames.make_text_udf(tagger.evidence, "array<double>")("text")
        feature_table = examples_df.select(
            features_col.alias("evidence"), "toxic"
        ).toArrow()
        features = (
            feature_table["evidence"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 2)
            .round(9)
        )
        is_toxic = feature_table["toxic"].to_numpy()
        order = np.lexsort([is_toxic, *features.T])
        return cls(
            tagger, Calibration.fit(features[order], is_toxic[order], _SLOPE_PENALTIES)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that later crawls can be scored consistently without labels."""
        save_arrays(
            spark, path, tagger=vars(self.tagger), calibration=vars(self.calibration)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        tagger, calibration = load_arrays(spark, path, "tagger", "calibration")
        return cls(SpanTagger(**tagger), Calibration(**calibration))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(tokens)
        is_scorable = (tokens.counts > 0) & (len(self.tagger.features) > 0)
        starts, ends, doc_idx = arrays.segmented_runs(marginals >= 0.5, tokens.bounds)
        spans = arrays.records(
            start=tokens.code_points(tokens.starts[starts], doc_idx),
            end=tokens.code_points(tokens.ends[ends - 1], doc_idx),
        )
        return arrays.records(
            score=np.where(
                is_scorable,
                self.calibration(_calibration_features(tokens, marginals)).round(9),
                0,
            ),
            toxic_spans=arrays.to_list_array(
                np.bincount(doc_idx, minlength=len(texts)), spans
            ),
        )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``toxic_spans``, as code point offsets, for each full text.

    Results depend only on the text, so duplicate texts get the same score. A null text or one
    without tokens scores 0, and empty input gives empty output. Other columns are preserved
    unless an output column has the same name. No shuffle is required.
    """
    return frames.with_struct_fields(
        docs_df,
        frames.make_text_udf(model.judge, _RESULT_SCHEMA)(frames.text_or_empty()),
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that ``score_toxicity`` scores below ``threshold``, with their original columns."""
    nested_df = frames.nest_row(docs_df, text=frames.text_or_empty())
    return frames.unnest_row(
        score_toxicity(nested_df, model).where(col("score") < threshold)
    )
