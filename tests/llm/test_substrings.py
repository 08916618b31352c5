import hashlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nightrate.llm import reports, substrings
from nightrate.llm.substrings import PrefixPartitioner, remove_repeated_passages
from nightrate.llm.suffix_tree import SuffixTree, Windows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)


def make_repetitive_texts():
    rng = Random(1)
    passage, line = prose(rng, 60), prose(rng, 12)
    texts = [f"{prose(rng, 25)} {line}\n{prose(rng, 25)}" for _ in range(60)]
    texts += [f"{prose(rng, n)}\t{passage} {prose(rng, 9)}" for n in range(20)]
    texts += [apply_random_edits(rng, passage, 1) for _ in range(10)] + [
        passage.upper(),
        f"{line} " * 5,
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(5)] + [
        "a " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts + texts[:5]


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (20, {}),
        (20, {"GROUP_SUFFIXES": 16, "PARCEL_BYTES": 1}),
        (9, {"GROUP_SUFFIXES": 64, "MAX_CROWDED_PREFIXES": 3}),
        (2, {}),
    ],
)
def test_deduplication_matches_brute_force_for_any_partitioning(
    spark, monkeypatch, window, limits
):
    for name, value in (limits | {"MAX_TASKS": 4}).items():
        monkeypatch.setattr(substrings, name, value)
    texts = make_repetitive_texts()
    rows = sorted(
        remove_repeated_passages(make_documents(spark, texts), window).collect()
    )
    for row, text, expected_words in zip(
        rows, texts, brute_force.kept_words(texts, window), strict=True
    ):
        assert brute_force.words(row.text) == expected_words
        assert (
            row.n_words
            == len(brute_force.words(text))
            == len(expected_words) + row.n_removed
        )
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.text == text


def test_partitioner_extends_hot_prefixes_to_limit_skew(spark, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP_SUFFIXES", 48)
    rng = Random(2)
    line = prose(rng, 18)
    texts = [f"first{n} {line} last{n}" for n in range(600)]
    partitioner = PrefixPartitioner.of(make_documents(spark, texts), 20)
    group_sizes = Counter(partitioner.groups(Windows(pa.array(texts), 20)).tolist())
    assert len(partitioner.crowded) >= 4 and max(group_sizes.values()) <= 2 * 48


def test_internal_nodes_group_suffixes_by_common_prefix():
    tree = SuffixTree(
        np.array([[1, 2, 3], [4, 0, 0], [1, 2, 5], [1, 0, 0], [4, 0, 0]], np.int32)
    )
    assert tree.parent_depths().tolist() == [2, 1, 2, 1, 1]
    assert [len(set(tree.nodes(depth))) for depth in range(4)] == [1, 2, 4, 5]


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    text = prose(Random(3), 30)
    docs_df = make_documents(
        spark, [text, text, text, f"new {text}", None], [None, 5, 5, 9, 9]
    )
    rows = remove_repeated_passages(
        with_clashing_columns(docs_df).withColumn("n_words", docs_df.text)
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in rows
    ) == Counter(
        [(5, 30, 0, text)] * 2
        + [(None, 30, 30, ""), (9, 31, 30, "new "), (9, 0, 0, None)]
    )
    assert {(row["rank"], row["row"], row["a.b"]) for row in rows} == {
        ("mine", "mine", 7)
    }


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_report_hashes_retained_words(spark, data_dir):
    docs = sorted(reports.read_texts(spark, data_dir).collect())
    expected = []
    for doc, retained_words in zip(
        docs, brute_force.kept_words([d.text for d in docs], 20), strict=True
    ):
        n_words = len(brute_force.words(doc.text))
        digest = hashlib.sha256(" ".join(retained_words).encode())
        expected.append(
            (doc.doc_id, n_words, n_words - len(retained_words), digest.hexdigest())
        )
    assert sorted(reports.repeated_passages(spark, data_dir).collect()) == expected
