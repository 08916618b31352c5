from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nightrate.llm import arrays, fingerprints
from nightrate.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    compute_signatures,
    with_fingerprints,
)
from nightrate.operators.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [4]),
        ([1, 1, 1], [1, 2, 30]),
        ([0.2, 5, 0.7], [0.5, 4, 0.1]),
        ([1] * 900, [2] * 900),
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(left, right):
    terms = np.tile(arrays.generate_salts(len(left), seed=3), 2)
    left_sig, right_sig = compute_signatures(
        terms, np.array(left + right), np.array([len(left)] * 2), 4000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_sig == right_sig).mean() == pytest.approx(expected, abs=0.025)


def test_signatures_are_independent_of_batch_size(monkeypatch):
    bags = arrays.generate_salts(50), np.arange(1, 51), np.array([20, 0, 30])
    expected = compute_signatures(*bags, 18)
    monkeypatch.setattr(fingerprints, "_TABLE_CELLS", 1)
    assert np.array_equal(compute_signatures(*bags, 18), expected)


def test_similarity_approximates_generalised_jaccard_for_edited_texts(spark):
    rng = Random(1)
    text = prose(rng, 400)
    pairs = [(text, apply_random_edits(rng, text, n)) for n in range(0, 401, 50)]
    fingerprints_df = create_local_df(spark, pairs, "a string, b string").select(
        *(fingerprint(col(name), 512).alias(name) for name in "ab")
    )
    actual = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("a"), col("b"), 512)
        ).collect()
    ]
    expected = [brute_force.generalised_jaccard(*pair) for pair in pairs]
    assert actual == pytest.approx(expected, abs=0.07) and (actual[0], actual[-1]) == (
        1,
        0,
    )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = prose(Random(2), 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " tail" * 100_000]
    docs_df = make_documents(
        spark, texts + texts[::-1], [None, 1] * len(texts)
    ).repartition(3)
    result_df = with_fingerprints(
        with_clashing_columns(docs_df).withColumn("fingerprint", lit(1))
    )
    text_fingerprints = {(row.text, row.fingerprint) for row in result_df.collect()}
    blank_fingerprints = {
        fp for text, fp in text_fingerprints if not brute_force.words(text)
    }
    assert len(text_fingerprints) == len(texts) and len(blank_fingerprints) == 1
    assert len({fp for _, fp in text_fingerprints}) == len(texts) - 2


def test_empty_table(spark):
    assert with_fingerprints(make_documents(spark, [])).collect() == []
