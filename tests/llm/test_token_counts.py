from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers.models import Unigram

from nightrate.llm import reports
from nightrate.llm.token_counts import (
    UnigramModel,
    count_tokens,
    read_pieces,
    trie_levels,
)
from nightrate.llm.tokenizing import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def test_common_prefixes_share_a_trie_path():
    levels = list(trie_levels(pa.array(["tea", "team", "ten", "to"])))
    assert [bytes(labels.tolist()) for _, labels, _, _ in levels] == [
        b"t",
        b"eo",
        b"an",
        b"m",
    ]
    assert [terminal_ids.tolist() for _, _, terminal_ids, _ in levels] == [
        [],
        [3],
        [0, 2],
        [1],
    ]


def test_counts_and_likelihoods_match_brute_force(spark):
    rng = Random(1)
    stems = ("".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(60))
    pieces = {rng.choice(["", " "]) + stem: -rng.uniform(1, 9) for stem in stems}
    pieces |= {" ": -3.0, "  ": -4.0, "z": -10.0}
    texts = [
        "".join(rng.choices("aabbé  \n語", k=rng.randint(1, 60))) for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS * 2
    docs_df = with_clashing_columns(make_documents(spark, texts, [None] * len(texts)))
    rows = count_tokens(
        docs_df.withColumn("n_tokens", docs_df.text), UnigramModel.of(pieces)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.unigram_scores(row.text, pieces, fallback=-20.0)
        assert (row.n_tokens, row.log_likelihood) == pytest.approx(expected)


def test_long_word_is_split_on_character_boundaries_and_fully_counted(spark):
    model = UnigramModel.of({" ": -1.0, "語": -1.0})
    row = count_tokens(make_documents(spark, ["語" * 200_000]), model).first()
    assert row.n_tokens == 200_001 and row.n_pretokens > 1


def test_empty_table(spark):
    assert count_tokens(make_documents(spark, []), UnigramModel.of({})).collect() == []


def test_report_matches_unigram_tokenizer_and_approximates_bpe(spark, data_dir):
    path = get_tokenizer_path(reports.COUNTING_VOCABULARY)
    pieces = list(read_pieces(path).items())
    fallbacks = [(f"<0x{byte:02X}>", pieces[-1][1]) for byte in range(256)]
    unigram = Unigram(
        [("<unk>", pieces[-1][1]), *fallbacks, *pieces], 0, byte_fallback=True
    )
    texts = [
        text or "" for _, text in sorted(reports.read_texts(spark, data_dir).collect())
    ]
    counts = [
        r.n_tokens
        for r in sorted(reports.document_token_counts(spark, data_dir).collect())
    ]
    assert counts == [
        len(unigram.tokenize(" " + text)) if text else 0 for text in texts
    ]
    bpe_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        texts, num_threads=1
    )
    assert sum(counts) == pytest.approx(sum(map(len, bpe_ids)), rel=0.05)
