import math
from collections import Counter

import numpy as np
import pytest

from nightrate.llm import circles, embeddings, reports
from nightrate.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform, unit_rows
from nightrate.llm.embeddings import group_similar_vectors
from nightrate.operators.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import record_results, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def expected_rows(vectors):
    edges = brute_force.cosine_similar_pairs(vectors, 0.95)
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = brute_force.least_reachable(len(vectors), edges)
    return [(i, degrees[i], component_ids[i]) for i in range(len(vectors))]


def test_transform_of_identity_is_hadamard_matrix():
    matrix = hadamard_transform(np.eye(16))
    assert set(matrix.ravel()) == {-1, 1} and np.array_equal(
        matrix @ matrix.T, 16 * np.eye(16)
    )


@pytest.mark.parametrize("n_vectors", [1_000, 10**9])
def test_tuned_lsh_finds_pairs_at_threshold(n_vectors):
    base, noise = map(unit_rows, np.random.default_rng(1).normal(size=(2, 1500, 48)))
    orthogonal = unit_rows(noise - base * (base * noise).sum(axis=1, keepdims=True))
    hasher = CrossPolytopeLSH.tuned(n_vectors, 48, 0.95, 1e-4, 4)
    left, right = map(
        hasher.buckets, (base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal)
    )
    collisions = [
        set(a[::4]) & set(b) or set(a) & set(b[::4])
        for a, b in zip(left, right, strict=True)
    ]
    assert sum(map(bool, collisions)) >= 1498


@pytest.mark.parametrize("tile_vectors", [embeddings.TILE_VECTORS, 12])
def test_edges_are_counted_once_regardless_of_tile_size(
    spark, monkeypatch, tile_vectors
):
    monkeypatch.setattr(embeddings, "TILE_VECTORS", tile_vectors)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(104, 40))[
        [0] * 80 + [1] * 30 + [2, 2, 3, 3, *range(4, 104)]
    ]
    vectors = rng.normal(centres, rng.uniform(0.1, 0.3, (len(centres), 1)))
    vectors = rng.permutation(
        np.vstack([vectors, vectors[:10], [vectors[0]] * 30])
    ).tolist()
    df = create_local_df(spark, list(enumerate(vectors)), SCHEMA)
    assert sorted(group_similar_vectors(df, miss_rate=1e-6).collect()) == expected_rows(
        vectors
    )


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    tile_dfs, rng = [], np.random.default_rng(3)
    monkeypatch.setattr(embeddings, "TILE_VECTORS", 20)
    monkeypatch.setattr(
        circles, "paired_tiles", record_results(circles.paired_tiles, tile_dfs)
    )
    vectors = rng.normal(rng.normal(size=40), 0.02, (1000, 40)).tolist()
    actual = group_similar_vectors(
        create_local_df(spark, list(enumerate(vectors)), SCHEMA)
    ).collect()
    assert sorted(actual) == [(i, 999, 0) for i in range(1000)]
    assert tile_dfs[0].count() < 1000


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (5, [1e-310, 2e-310]),
    ]
    rows += [(1, [1.0, 2.0, 0.0]), (2, [-1.0, -2.0]), (None, [5.0, -1.0])]
    actual = group_similar_vectors(
        with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    ).collect()
    singletons = [(vec_id, 0, vec_id) for vec_id in (1, 2, None, *range(100, 112))]
    assert Counter(map(tuple, actual)) == Counter(
        singletons + [(i, 3, 3) for i in (3, 3, None, 5)]
    )


def test_lsh_is_tuned_separately_for_each_vector_length(spark, monkeypatch):
    hashers, rng = [], np.random.default_rng(4)
    monkeypatch.setattr(
        CrossPolytopeLSH, "tuned", record_results(CrossPolytopeLSH.tuned, hashers)
    )
    short, long = (
        rng.normal(rng.normal(size=n), 0.1, (3, n)).tolist() for n in (40, 1500)
    )
    vectors = [*short, *long, [1.0] * 1_000_000, *rng.normal(size=(600, 40)).tolist()]
    actual = group_similar_vectors(
        create_local_df(spark, list(enumerate(vectors)), SCHEMA)
    ).collect()
    clustered = [(i, 2, i - i % 3) for i in range(6)]
    assert sorted(actual) == clustered + [(i, 0, i) for i in range(6, len(vectors))]
    assert [hasher.n_hashes for hasher in hashers] == [1, 3]


def test_empty_table(spark):
    assert group_similar_vectors(create_local_df(spark, [], SCHEMA)).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    rows = sorted(spark.read.parquet(f"{data_dir}/embeddings.parquet").collect())
    valid_rows = [row for row in rows if row.embedding]
    expected = [(row.vec_id, 0, row.vec_id, True) for row in rows if not row.embedding]
    for i, degree, root in expected_rows([row.embedding for row in valid_rows]):
        expected.append(
            (valid_rows[i].vec_id, degree, valid_rows[root].vec_id, i == root)
        )
    assert sorted(
        reports.near_duplicate_embeddings(spark, data_dir).collect()
    ) == sorted(expected)
