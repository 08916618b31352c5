from collections import Counter
from random import Random

import numpy as np
import pytest

from nightrate.llm import (
    arrays,
    circles,
    components,
    near_duplicates,
    reports,
    superminhash,
)
from nightrate.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from nightrate.operators.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    record_results,
    with_clashing_columns,
)


def signature_without_early_stopping(elements, size):
    signature = [2**64 - 1] * size
    for element in elements:
        perm = list(range(size))
        for step, bits in enumerate(
            arrays.mix64(element + arrays.generate_salts(size)).tolist()
        ):
            swap_idx = step + ((bits >> 32) * (size - step) >> 32)
            perm[step], perm[swap_idx] = perm[swap_idx], perm[step]
            signature[perm[step]] = min(
                signature[perm[step]], step << 32 | bits % 2**32
            )
    return signature


def test_early_stopping_preserves_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 100)
    counts = np.array([1, 0, 7, 400, 2])
    elements = arrays.generate_salts(counts.sum(), seed=5)
    expected = [
        signature_without_early_stopping(s, 32)
        for s in np.split(elements, counts.cumsum()[:-1])
    ]
    assert superminhash.compute_signatures(elements, counts, 32).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = arrays.generate_salts(600 * 60, seed=9).reshape(600, 60)
    left, right = (
        superminhash.compute_signatures(subset.ravel(), np.full(600, 45), 64)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 64


def make_near_duplicate_texts():
    """Build texts with a near-threshold cluster, an edit chain, duplicates and a shared passage."""
    rng = Random(4)
    base = prose(rng, 150)
    passage = prose(rng, 100)
    chain = [prose(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(70)
    ] + chain
    texts += [f"{passage} {prose(rng, rng.randint(2, 30))}" for _ in range(40)]
    texts += [chain[0]] * 20 + [
        "Two Words",
        "two\twORDS",
        "ÄB",
        "äb",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [near_duplicates.TILE_SHINGLES, 900])
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, tile_shingles
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile_shingles)
    texts = make_near_duplicate_texts()
    actual = sorted(
        near_duplicate_groups(
            make_documents(spark, texts), SimilarityConfig(85)
        ).collect()
    )
    assert [
        row.component_id for row in actual
    ] == brute_force.near_duplicate_representatives(texts, 85)
    assert [row.n_shingles for row in actual] == [
        len(brute_force.shingles(t)) for t in texts
    ]


def test_near_duplicate_and_boilerplate_clusters_skip_cross_tile_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", (4, 20))
    rng, tile_dfs = Random(7), []
    monkeypatch.setattr(
        circles, "paired_tiles", record_results(circles.paired_tiles, tile_dfs)
    )
    base = prose(rng, 300)
    boilerplate = prose(rng, 100)
    texts = [apply_random_edits(rng, base, 1) for _ in range(150)]
    texts += [f"{boilerplate} own{n} {prose(rng, 12)}" for n in range(150)]
    actual = sorted(
        near_duplicate_groups(
            make_documents(spark, texts), SimilarityConfig(85)
        ).collect()
    )
    assert [row.component_id for row in actual] == [0] * 150 + list(range(150, 300))
    assert [df.count() for df in tile_dfs] == [0]


def test_similarity_threshold_is_inclusive_for_long_texts(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [make_text("a", 20_000), make_text("a", 17_000), make_text("b", 20_000)]
    docs_df = make_documents(spark, [*texts, make_text("b", 16_999)])
    actual = sorted(near_duplicate_groups(docs_df, SimilarityConfig(85)).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


def test_keeps_one_row_per_group_with_duplicates_null_ids_and_column_collisions(spark):
    rng = Random(5)
    first, second, third = (prose(rng, 200) for _ in range(3))
    texts = [
        first,
        first,
        apply_random_edits(rng, first, 1),
        second,
        third,
        apply_random_edits(rng, first, 1),
    ]
    docs_df = make_documents(
        spark, [*texts, None, "", ""], [4, 4, None, 4, None, 8, 1, 2, 2]
    )
    docs_df = with_clashing_columns(docs_df)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        [(4, first), (4, second), (None, third), (1, None), (2, "")]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_are_correct_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    rng = Random(6)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 300)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots, n_nodes = components.connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    roots, expected = dict(roots.collect()), brute_force.least_reachable(400, edges)
    assert set(roots) == {node for edge in edges for node in edge} and n_nodes == len(
        roots
    )
    root_pairs = {(root, expected[node]) for node, root in roots.items()}
    assert (
        len(root_pairs)
        == len(set(roots.values()))
        == len({expected[node] for node in roots})
    )


def test_report_keeps_lowest_id_per_group(spark, data_dir):
    docs = sorted(reports.read_texts(spark, data_dir).collect())
    roots = brute_force.near_duplicate_representatives([doc.text for doc in docs], 85)
    assert sorted(reports.near_duplicate_documents(spark, data_dir).collect()) == [
        (
            doc.doc_id,
            len(brute_force.shingles(doc.text)),
            docs[root].doc_id,
            docs[root] is doc,
        )
        for doc, root in zip(docs, roots, strict=True)
    ]
