from collections import Counter
from random import Random

import corpus_pipeline
from nightrate.operators.bounded import create_local_df
from nightrate.operators.lineage import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    record_results,
    with_clashing_columns,
)
from tests.llm.test_packing import checked_sequence_lengths
from tests.llm.test_toxicity import LABELS_SCHEMA, make_toxicity_corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy password for testing.
TEXT_WITH_SECRET = "kalo password: hunter2hunter2 mine"


def write_tables(spark, output_dir, rows, labels):
    docs_df = with_clashing_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(1)
    original = prose(rng, 3000)
    texts = [
        *make_toxicity_corpus(2, 300),
        original,
        apply_random_edits(rng, original, 3),
        original,
        TEXT_WITH_SECRET,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, "xx", f"s{n % 4}", len(text or "")) for n, text in enumerate(texts)
    ]
    rows += [rows[1], (None, prose(rng, 20), None, None, None)]
    docs_df = write_tables(
        spark, tmp_path, rows, [(n, int(n % 6 == 0)) for n in range(300)]
    )
    stage_dfs = []
    monkeypatch.setattr(corpus_pipeline, "store", record_results(store, stage_dfs))
    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    assert [df.dtypes for df in stage_dfs[:-1]] == [docs_df.dtypes] * 4
    clean, deduped, masked, mixed = (
        Counter(r[:5] for r in df.collect()) for df in stage_dfs[:-1]
    )

    assert clean == Counter(rows) - Counter(rows[:300:6])
    assert deduped == clean - Counter([rows[1], rows[301], rows[302]])
    redacted = (303, "kalo password: <SECRET> mine", "xx", "s3", 28)
    assert masked == deduped - Counter([rows[303]]) + Counter([redacted])
    assert set(mixed) < set(masked) and max(mixed.values()) == 3
    packed = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert packed == Counter(row[0] for row in mixed.elements())
    assert (
        sum(len(row.ids) for row in pieces)
        == 4 * checked_sequence_lengths(pieces, 2048).total()
    )


def test_deduplication_threshold_is_80_percent_jaccard_similarity(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    docs_df = make_documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 80),
            make_text("b", 100),
            make_text("b", 79),
        ],
    )
    deduped_df = corpus_pipeline.keep_one_copy(spark, docs_df, "")
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
