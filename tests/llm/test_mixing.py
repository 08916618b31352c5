from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from nightrate.llm import mixing, reports
from nightrate.llm.mixing import mix_sources, plan_mix
from nightrate.operators.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"


def corpus(spark):
    rng = Random(1)
    sources = ["hot"] * 300 + ["Zed", "é", None, "b"] * 25 + ["a", "", "😀", "￿"] * 2
    rows = [
        (n, prose(rng, rng.randint(1, 60)), source) for n, source in enumerate(sources)
    ]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + [
        (1, None, "blank"),
        (2, "a " * 9000, "é"),
    ]
    return create_local_df(spark, rows, SCHEMA)


def make_source_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source or ""))
    return dict(zip(sorted_sources, cycle((5, 2, 1))))


def assert_plan_is_the_sorted_prefix(docs_df):
    keys = {
        row.row[:2]: row.key
        for row in mixing._with_sampling_keys(docs_df, None, 0).collect()
    }
    by_source = defaultdict(list)
    for row in sorted(
        plan_mix(docs_df, (5, 2, 1)).collect(), key=lambda row: keys[row[:2]]
    ):
        by_source[row.source].append(row)
    sizes = {
        s: sum(len(brute_force.words(r.text)) for r in rows)
        for s, rows in by_source.items()
    }
    targets = brute_force.mix_targets(sizes, make_source_weights(sizes))
    assert sum(targets[s] == 3 * sizes[s] > 0 for s in sizes) >= 2
    for source, rows in by_source.items():
        epochs, remaining = divmod(targets[source], sizes[source] or 1)
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies == (
                epochs + (row.size / 2 <= remaining) if row.size else 0
            )
            remaining -= row.size


def test_plan_samples_full_epochs_then_prefix_in_key_order(spark):
    assert_plan_is_the_sorted_prefix(corpus(spark))


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = create_local_df(
        spark, [(n, "two words", "only") for n in range(6000)], SCHEMA
    )
    quality = array(lit(4.0), lit(1.0), lit(None))[col("doc_id") % 3]
    sampled_rows = mix_sources(docs_df, {"only": 1}, quality, share=0.05).collect()
    counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert counts.total() == 300 and counts[2] == 0 and 3 < counts[0] / counts[1] < 5


def test_preserves_rows_and_samples_duplicates_together(spark):
    rows = [(1, "a b", "kept")] * 2 + [(2, "c d e f", "unnamed"), (None, "g", None)]
    docs_df = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs_df, {"kept": 8, None: 1})
    first, _, _, last = docs_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes and Counter(mixed_df.collect()) == {
        first: 4,
        last: 1,
    }


def test_empty_table(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA), (1,)).collect() == []


def test_report_meets_targets_within_half_a_document(spark, data_dir):
    docs = {
        d.doc_id: d
        for d in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    longest = Counter()
    targets = {}
    for row in reports.source_mix(spark, data_dir).collect():
        doc = docs.pop(row.doc_id)
        assert (
            row.size == len(brute_force.words(doc.text)) and row.taken <= 3 * row.size
        )
        sizes[doc.source] += row.size
        sampled_sizes[doc.source] += row.taken
        longest[doc.source], targets[doc.source] = (
            max(longest[doc.source], row.size),
            row.target,
        )
    assert not docs and targets == pytest.approx(
        brute_force.mix_targets(sizes, make_source_weights(sizes))
    )
    assert all(abs(sampled_sizes[s] - targets[s]) <= longest[s] / 2 for s in sizes)
