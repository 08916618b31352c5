import base64
import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nightrate.llm import reports, secret_scan
from nightrate.llm.char_network import CharNetwork, encode
from nightrate.llm.secret_examples import FINDINGS_SCHEMA, build_training_findings
from nightrate.llm.secret_rules import RULES, candidates
from nightrate.llm.secret_scan import SecretModel, find_secrets, redact_secrets
from nightrate.operators.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_clashing_columns,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = (
    base64.b64encode(hashlib.sha256(b"made up").digest()).decode().rstrip("=")
)
FRAGMENTS = [
    HEX,
    HEX[:23],
    ACCESS,
    ACCESS[:19],
    "ToKeN",
    "api_key",
    "apikey",
    "paſſwd",
    "é😀",
]
FRAGMENTS += ["secret", "abcde", "=", " : ", '"', "'", " ", "\n", "a"]


def make_prose_corpus(spark, seed):
    rng = Random(seed)
    return make_documents(
        spark, [prose(rng, 80) for _ in range(60)], range(seed, seed + 60)
    )


@pytest.fixture(scope="module")
def model(spark):
    return SecretModel.fit(build_training_findings(make_prose_corpus(spark, 0)))


def test_high_confidence_rules_match_brute_force():
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(3000)]
    actual = [[] for _ in texts]
    for row, start, rule, end, *_ in candidates(pa.array(texts)):
        if RULES[rule].certain:
            actual[row].append((RULES[rule].kind, start, end))
    assert actual == list(map(brute_force.certain_secrets, texts))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = CharNetwork.initial(rng).parameters
    initial_params = {
        name: value + rng.normal(0, 0.01, value.shape)
        for name, value in initial_params.items()
    }
    inputs, _ = encode(
        [("key = ", HIGH_ENTROPY_TOKEN[:30], "\n"), ("the ", "plainword", " and")]
    )
    targets = np.array([1.0, 0.0])

    def loss(params):
        logits = CharNetwork(params).forward(inputs)[-1].ravel()
        return (np.logaddexp(0, logits) - targets * logits).mean()

    for name, gradient in (
        CharNetwork(initial_params).gradients(inputs, targets).items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = loss(initial_params | {name: initial_params[name] + step}) - loss(
            initial_params
        )
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_model_meets_recall_target_and_is_calibrated_on_holdout(spark, model):
    holdout = build_training_findings(make_prose_corpus(spark, 1000), 2000).toPandas()
    logits = model.network.logits(holdout[["before", "value", "after"]].to_numpy())
    probabilities = model.calibration(logits[:, None])
    predicted = probabilities >= holdout.kind.map(model.thresholds)
    assert (
        predicted[holdout.is_secret].mean() >= 0.97
        and predicted[~holdout.is_secret].mean() <= 0.02
    )
    assert probabilities.mean() == pytest.approx(holdout.is_secret.mean(), abs=0.02)


def test_training_findings_cover_every_document(spark):
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(3500)]
    findings = build_training_findings(
        make_documents(spark, keys), n_planted=8
    ).toPandas()
    assert set(keys) <= set(findings.value[findings.kind == "hex"])
    assert (findings.kind != "hex").sum() > len(keys) / 2


def test_sharded_training_is_accurate_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SHARD_FINDINGS", 1500)
    findings_df = build_training_findings(make_prose_corpus(spark, 0))
    holdout = build_training_findings(make_prose_corpus(spark, 1000), 2000).toPandas()
    inputs = holdout[["before", "value", "after"]].to_numpy()
    probabilities = SecretModel.fit(findings_df).chances(inputs)
    assert ((probabilities >= 0.5) == holdout.is_secret).mean() >= 0.98
    assert np.array_equal(
        probabilities, SecretModel.fit(findings_df.repartition(3)).chances(inputs)
    )


def test_noisy_labels_lower_threshold_to_meet_recall_target(spark):
    rng = Random(2)
    rows = [("opaque", "", prose(rng, 5), "", rng.random() < 0.3) for _ in range(400)]
    findings_df = create_local_df(spark, [*rows, (None,) * 5], FINDINGS_SCHEMA)
    assert SecretModel.fit(findings_df, recall=0.95).thresholds["opaque"] < 0.4


def test_find_secrets_combines_model_and_high_confidence_spans(spark, model):
    padding = "lo " * 100_000
    texts = [
        f"é😀 token='{HEX}' ka {HIGH_ENTROPY_TOKEN} mi_lo_ne_ru_ta_vo_si_pe",
        padding + ACCESS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, texts * 2, [None] * 2 * len(texts))
    )
    rows = find_secrets(docs_df.withColumn("secrets", docs_df.text), model).collect()
    spans = [[span[:4] for span in row.secrets] for row in rows]
    first_doc_spans = [
        ("assign", 3, 42, 10),
        ("hex", 10, 42, 10),
        ("opaque", 47, 47 + len(HIGH_ENTROPY_TOKEN), 47),
    ]
    second_doc_spans = [("access", len(padding), len(padding) + 20, len(padding))]
    assert (
        spans == [first_doc_spans, second_doc_spans, *[[]] * len(EDGE_CASE_TEXTS)] * 2
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    docs_df = make_documents(spark, [f"é token={HEX} and {ACCESS}.", *EDGE_CASE_TEXTS])
    actual = [row.text for row in redact_secrets(docs_df, model, "#").collect()]
    assert actual == ["é token=# and #.", *EDGE_CASE_TEXTS]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = SecretModel.load(spark, str(tmp_path))
    docs_df = make_documents(spark, [f"{HEX} {HIGH_ENTROPY_TOKEN}"])
    assert loaded.thresholds == model.thresholds
    assert (
        find_secrets(docs_df, loaded).collect()
        == find_secrets(docs_df, model).collect()
    )


def test_model_fit_on_empty_table_returns_only_high_confidence_matches(spark):
    empty_df = make_documents(spark, [])
    model = SecretModel.fit(build_training_findings(empty_df))
    assert find_secrets(empty_df, model).collect() == []
    (row,) = find_secrets(
        make_documents(spark, [f"{HEX} {HIGH_ENTROPY_TOKEN}"]), model
    ).collect()
    assert [span.kind for span in row.secrets] == ["hex"]


def test_report_counts_and_hashes_high_confidence_matches(spark, data_dir):
    docs = sorted(reports.read_texts(spark, data_dir).collect())
    rows = sorted(reports.secret_findings(spark, data_dir).collect())
    for doc, row in zip(docs, rows, strict=True):
        spans = brute_force.certain_secrets(doc.text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        assert row[:5] == (doc.doc_id, *counts, digest) and set(span_strings) <= set(
            row.spans.split(",")
        )
