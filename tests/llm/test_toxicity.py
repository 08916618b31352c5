import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from nightrate.llm import crf, reports
from nightrate.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from nightrate.operators.bounded import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(random, n_words):
    """Generate text with synthetic insults: one fixed word and one stem with random suffixes."""
    words = prose(random, n_words).split()
    for _ in range(random.randint(2, 5)):
        insult = random.choice(
            ["grobz", "zwarg" + "".join(random.choices(SYLLABLES, k=2))]
        )
        words.insert(random.randrange(len(words)), insult)
    return " ".join(words)


def make_toxicity_corpus(seed, n_docs):
    rng = Random(seed)
    return [
        (prose if n % 6 else insulting)(rng, rng.randint(20, 200))
        for n in range(n_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = make_toxicity_corpus(0, 400)
    duplicate_doc_ids = range(400, 440)
    labels = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (n, 1) for n in duplicate_doc_ids
    ]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (9999, 1), (440, 1), (441, 0)]
    docs_df = with_clashing_columns(
        make_documents(spark, texts + texts[:1] * 40 + EDGE_CASE_TEXTS)
    )
    return ToxicityModel.fit(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("size", [1, 2, 7, 8])
def test_forward_backward_matches_enumeration(size):
    rng = np.random.default_rng(size)
    emissions = rng.normal(0, 2, size)
    transitions = rng.normal(0, 1, 3)
    sequence_starts = np.array([0, 3])[: 1 + (size > 3)]
    tag_paths = np.array(list(product([0, 1], repeat=size)))
    prev_tags = np.roll(tag_paths, 1, axis=1)
    prev_tags[:, sequence_starts] = 0
    transition_scores = np.append(0, transitions)[2 * prev_tags + tag_paths].sum(axis=1)
    weights = np.exp(tag_paths @ emissions + transition_scores)
    lattice = crf.Lattice(emissions, sequence_starts, transitions)
    assert lattice.log_partition() == pytest.approx(np.log(weights.sum()))
    assert lattice.marginals() == pytest.approx(weights @ tag_paths / weights.sum())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(6, size=(2, 30))
    tags = rng.random(30) < 0.4
    objective = crf.likelihood_objective(features, tags, np.array([0, 11, 12]), 0.3)
    params = rng.normal(size=10)
    value, gradient = objective(params)
    numerical_gradient = [
        (objective(params + step)[0] - value) / 1e-6 for step in 1e-6 * np.eye(10)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_unseen_documents_accurately(spark, model):
    rows = score_toxicity(
        make_documents(spark, make_toxicity_corpus(1, 600)), model
    ).collect()
    assert (
        np.mean([(row.score >= THRESHOLD) == (row.doc_id % 6 == 0) for row in rows])
        >= 0.99
    )


def test_spans_locate_insults_at_end_of_long_text(spark, model):
    text = "İ😀 " + "kalo mi " * 100_000 + "«GROBZ», ne ru zwargmilo! ta"
    (row,) = score_toxicity(make_documents(spark, [text]), model).collect()
    assert [text[start:end] for start, end in row.toxic_spans] == ["GROBZ", "zwargmilo"]


def test_filtering_preserves_edge_case_rows_and_clashing_columns(spark, model):
    clean_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    toxic_df = with_clashing_columns(
        make_documents(spark, [insulting(Random(2), 30)] * 2)
    )
    assert drop_toxic(clean_df.union(toxic_df), model).collect() == clean_df.collect()
    assert [row.score for row in score_toxicity(clean_df, model).collect()[:3]] == [
        0,
        0,
        0,
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    docs_df = make_documents(spark, make_toxicity_corpus(4, 30))
    assert (
        score_toxicity(docs_df, loaded).collect()
        == score_toxicity(docs_df, model).collect()
    )


def test_model_fit_on_empty_table_scores_zero(spark):
    empty_df = make_documents(spark, [])
    model = ToxicityModel.fit(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    assert score_toxicity(make_documents(spark, ["grobz"]), model).first()[2:] == (
        0,
        [],
    )


def test_report_does_not_train_on_held_out_labels(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(300)]
    corrupted_labels = [(n, int((n % 6 == 0) != held_out[n])) for n in range(300)]
    make_documents(spark, make_toxicity_corpus(3, 300)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, corrupted_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = sorted(reports.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.held_out for row in rows] == held_out
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.predicted == (row.doc_id % 6 == 0) for row in rows]) >= 0.98
