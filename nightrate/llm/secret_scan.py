"""Detect and redact credentials using rule-based candidates and a character-level classifier."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from nightrate.llm import arrays, frames
from nightrate.llm.char_network import CharNetwork, encode
from nightrate.llm.fitting import Calibration
from nightrate.llm.model_files import load_arrays, save_arrays
from nightrate.llm.secret_rules import RULES, Candidate, candidates
from nightrate.operators.lineage import settle, store
from nightrate.operators.vectors import collect_vector_sums
from nightrate.session import ship_package

# Target number of training findings per task. Weights are averaged across tasks after every epoch.
SHARD_FINDINGS = 12_000
_EPOCHS = 3

_SECRETS_SCHEMA = """struct<secrets array<struct<
    kind string, start long, end long, value_start long, certain boolean, probability double>>>"""
_HELD_OUT_EVERY = 4
_THRESHOLD_STEPS, _LOGIT_STEPS = 2**14, 2**10
_INPUT_COLUMNS = ("before", "value", "after")


@dataclass(frozen=True)
class SecretModel:
    """A classifier network, its logit calibration and a probability threshold per secret kind."""

    network: CharNetwork
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, findings: DataFrame, recall: float = 0.98):
        """Fit the model on labeled rows in the schema of ``build_training_findings``.

        A quarter of the rows is held out for calibration, and the network trains on the rest. Each
        kind's threshold is 0.5, lowered as needed to reach the target ``recall`` on its held-out
        secrets. Rows containing a null are ignored. If either split is missing a class, the model
        accepts only matches of rules marked ``certain``.
        """
        valid_df = store(
            findings.select("kind", *_INPUT_COLUMNS, "is_secret").dropna().distinct()
        )
        is_held_out = pmod(xxhash64(lit(1), "value"), lit(_HELD_OUT_EVERY)) == 0
        class_counts = valid_df.groupBy(is_held_out, "is_secret").count().collect()
        network = CharNetwork.initial(np.random.default_rng(0))
        if len(class_counts) < 4:
            return cls(
                network, Calibration(np.zeros(1), 0.0), {r.kind: 1.0 for r in RULES}
            )

        n_train = sum(count for held_out, _, count in class_counts if not held_out)
        network = _train(network, valid_df.filter(~is_held_out), n_train)
        holdout_df = valid_df.filter(is_held_out)
        model = cls(network, _calibrate(network, holdout_df), {})
        return replace(
            model, thresholds=model._thresholds(holdout_df.filter("is_secret"), recall)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights, calibration and thresholds. No training findings are stored."""
        parts = {
            "network": self.network.parameters,
            "calibration": vars(self.calibration),
        }
        save_arrays(spark, path, **parts, thresholds=self.thresholds)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretModel:
        parts = load_arrays(spark, path, "network", "calibration", "thresholds")
        network, calibration, thresholds = parts
        return cls(CharNetwork(network), Calibration(**calibration), thresholds)

    def chances(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        return self.calibration(self.network.logits(findings)[:, None])

    def _thresholds(self, secrets: DataFrame, recall: float) -> dict[str, float]:
        def bin_probabilities(
            values: pa.Array, prefixes: pa.Array, suffixes: pa.Array
        ) -> pa.Array:
            inputs = zip(
                prefixes.to_pylist(),
                values.to_pylist(),
                suffixes.to_pylist(),
                strict=True,
            )
            return pa.array(np.floor(self.chances(list(inputs)) * _THRESHOLD_STEPS))

        bin_col = frames.make_text_udf(bin_probabilities, "double")(
            "value", "before", "after"
        ).alias("step")
        histogram = secrets.select("kind", bin_col).groupBy("kind", "step").count()
        kind_window = Window.partitionBy("kind")
        recall_col = F.sum("count").over(kind_window.orderBy(desc("step"))) / F.sum(
            "count"
        ).over(kind_window)
        eligible_bins = histogram.withColumn("found", recall_col).filter(
            col("found") >= recall
        )
        max_thresholds = dict(
            eligible_bins.groupBy("kind")
            .agg(F.max("step") / _THRESHOLD_STEPS)
            .collect()
        )
        return {rule.kind: min(max_thresholds.get(rule.kind, 1), 0.5) for rule in RULES}

    def accepted(self, texts: pa.Array) -> list[tuple[Candidate, float]]:
        """Return (candidate, probability) for matches that are ``certain`` or meet the threshold."""
        matches = candidates(texts)
        probabilities = self.chances([candidate.finding for candidate in matches])
        return [
            (candidate, probability)
            for candidate, probability in zip(
                matches, probabilities.tolist(), strict=True
            )
            if (rule := RULES[candidate.rule]).certain
            or probability >= self.thresholds[rule.kind]
        ]


def _train(network: CharNetwork, findings: DataFrame, n_findings: int) -> CharNetwork:
    """Hash-partition the findings into shards of bounded size and train by parameter averaging."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in (*_INPUT_COLUMNS, "is_secret")]
        )
        rows, counts = encode(
            list(zip(*shard.select(_INPUT_COLUMNS).to_pydict().values(), strict=True))
        )
        labels = shard["is_secret"].to_numpy().repeat(counts)
        return pa.table({"rows": [rows.tobytes()], "labels": [labels.tobytes()]})

    ship_package(findings.sparkSession)
    n_shards = math.ceil(n_findings / SHARD_FINDINGS)
    shards = settle(
        findings.withColumn(
            "shard", pmod(xxhash64(*_INPUT_COLUMNS), lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, "rows binary, labels binary")
    )
    for epoch in range(_EPOCHS):
        sums = collect_vector_sums(
            shards, n_shards, partial(_train_on_shard, network, epoch)
        )
        (n_rows,), *weighted_sums = sums.values()
        mean_params = {
            name: (total / n_rows).astype(param.dtype).reshape(param.shape)
            for (name, param), total in zip(
                network.parameters.items(), weighted_sums, strict=True
            )
        }
        network = CharNetwork(mean_params)
    return network


def _train_on_shard(network: CharNetwork, epoch: int, shard: dict) -> list[tuple]:
    """Train for one epoch and return the shard's row count, then the parameters weighted by it."""
    labels = np.frombuffer(shard["labels"], bool)
    rows = np.frombuffer(shard["rows"], np.uint8).reshape(len(labels), -1)
    trained_params = network.trained(rows, labels, epoch, _EPOCHS).parameters.values()
    return [
        ((i,), np.float64(len(rows)) * value)
        for i, value in enumerate([1, *trained_params])
    ]


def _calibrate(network: CharNetwork, findings: DataFrame) -> Calibration:
    """Fit the calibration on a fine-grained histogram of the logits of all findings."""

    def quantize_logits(
        values: pa.Array, prefixes: pa.Array, suffixes: pa.Array
    ) -> pa.Array:
        inputs = zip(
            prefixes.to_pylist(), values.to_pylist(), suffixes.to_pylist(), strict=True
        )
        bins = np.rint(np.arcsinh(network.logits(list(inputs))) * _LOGIT_STEPS)
        return pa.array(np.sinh(bins / _LOGIT_STEPS))

    logit_col = frames.make_text_udf(quantize_logits, "double")(
        "value", "before", "after"
    ).alias("logit")
    histogram = (
        findings.select(logit_col, "is_secret").groupBy("logit", "is_secret").count()
    )
    logits, labels, counts = map(
        np.array, zip(*sorted(histogram.collect()), strict=True)
    )
    return Calibration.fit(logits[:, None], labels, counts=counts)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each text in full and add a ``secrets`` column listing the detected spans.

    Each span has kind, start, end, value_start, certain and probability fields. It covers the full
    match, including the name that a value is assigned to; the value itself begins at
    ``value_start``. Offsets are in code points and end-exclusive. Spans may overlap and are sorted
    by start, with ties broken by rule order.

    A null or empty text yields an empty array. Results depend only on the text, so duplicate texts
    get identical results. Empty input yields an empty DataFrame. Other columns are preserved, but
    an existing ``secrets`` column is overwritten. No shuffle is required.
    """
    scan_udf = frames.make_text_udf(partial(_scan, model), _SECRETS_SCHEMA)
    return frames.with_struct_fields(docs, scan_udf(frames.text_or_empty()))


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace the values that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping values share one mask. All rows and columns are preserved, and null text stays null.
    """
    redact_udf = frames.make_text_udf(partial(_redact, model, mask), "string")
    return docs.withColumn("text", redact_udf(frames.to_valid_utf8("text")))


def _scan(model: SecretModel, texts: pa.Array) -> pa.StructArray:
    accepted = model.accepted(texts)
    int_fields = np.array([candidate[:-1] for candidate, _ in accepted], np.int64)
    rows, starts, rule_ids, ends, value_starts = int_fields.reshape(-1, 5).T
    spans = arrays.records(
        kind=pa.array([rule.kind for rule in RULES]).take(rule_ids),
        start=starts,
        end=ends,
        value_start=value_starts,
        certain=pa.array([rule.certain for rule in RULES]).take(rule_ids),
        probability=np.array([probability for _, probability in accepted]),
    )
    return arrays.records(
        secrets=arrays.to_list_array(np.bincount(rows, minlength=len(texts)), spans)
    )


def _redact(model: SecretModel, mask: str, texts: pa.Array) -> pa.Array:
    bounds_by_row: dict[int, list[int]] = {}
    for row, start, end in sorted(
        (c.row, c.value_start, c.end) for c, _ in model.accepted(texts)
    ):
        bounds = bounds_by_row.setdefault(row, [])
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    redacted = texts.to_pylist()
    for row, bounds in bounds_by_row.items():
        unmasked_spans = zip([0, *bounds[1::2]], [*bounds[::2], None], strict=True)
        redacted[row] = mask.join(
            redacted[row][start:end] for start, end in unmasked_spans
        )
    return pa.array(redacted, texts.type)
