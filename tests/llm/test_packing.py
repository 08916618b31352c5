import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nightrate.llm import packing, reports, tokenizing
from nightrate.llm.tokenizing import Encoder, get_tokenizer_path
from nightrate.operators.bounded import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_clashing_columns,
)

FRAGMENTS = [*"  \n\t\x0b\x1c\x85  　'.1é語😀\0", "word", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(reports.PACKING_TOKENIZER)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checked_sequence_lengths(packed_rows, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit the capacity."""
    lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("name", [reports.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 1000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = Random(1)
    encoder = Encoder(tokenizer.to_str())
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4000)
    ]
    for texts in (
        random_texts + EDGE_CASE_TEXTS,
        [None, ""],
        [" "],
        random_texts[::-1],
    ):
        token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
        actual = [part.tolist() for part in np.split(token_ids, counts.cumsum()[:-1])]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_sum_of_squares_packer_matches_brute_force():
    sizes = Random(2).choices(range(1, 13), k=400)
    packer = packing.SumOfSquaresPacker(12)
    gaps = [12 - packer.place(size)[1] for size in sizes]
    assert gaps == list(brute_force.pack_by_sum_of_squares(sizes, 12))


def test_packer_prefers_frequent_gap_over_best_fit():
    packer = packing.SumOfSquaresPacker(20)
    offsets = [packer.place(size)[1] for size in (16, 13, 13, 13, 3)]
    assert offsets == [0, 0, 0, 0, 13]


def test_sequences_preserve_tokens_of_edge_case_and_duplicate_rows(
    spark, monkeypatch, path
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 300)
    rng = Random(3)
    tokenizer = Tokenizer.from_file(path)
    texts = [prose(rng, n) for n in (*range(60), 5000)] + [
        " the" * 63,
        " the" * 64,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [*range(len(texts)), None, None]
    texts += ["twice", "twice"]
    pieces_df = packing.tokenize_into_pieces(
        with_clashing_columns(make_documents(spark, texts, doc_ids)), path, 64
    )
    pieces_by_doc = defaultdict(list)
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 64)
    ).collect():
        tokens = np.frombuffer(sequence.ids, "<u4")
        assert len(tokens) == sequence.length <= 64
        segments = np.split(tokens, [part.offset for part in sequence.parts[1:]])
        for part, segment in zip(sequence.parts, segments, strict=True):
            assert part.piece == 0 or len(segment) == 64
            pieces_by_doc[part.doc_id].append((part.piece, segment.tolist()))
    expected = defaultdict(list)
    for doc_id, text in zip(doc_ids, texts, strict=True):
        expected[doc_id] += [*reference_token_ids(tokenizer, text), 0]
    assert {
        key: sum((p for _, p in sorted(pieces)), [])
        for key, pieces in pieces_by_doc.items()
    } == expected


def test_packing_ignores_partitioning_and_spreads_duplicates_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 200)
    pieces_df = spark.range(600).selectExpr("id", "1 + id % 13 AS length")
    packed_rows = sorted(packing.pack_pieces(pieces_df, 16).collect())
    assert (
        sorted(packing.pack_pieces(pieces_df.repartition(7), 16).collect())
        == packed_rows
    )
    packed_duplicates = packing.pack_pieces(
        pieces_df.selectExpr("5 AS length"), 16
    ).collect()
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_duplicates).values()) < 260
    )


def test_packing_preserves_clashing_columns_and_rejects_oversized_pieces(spark):
    rows = [(length, "mine", "mine", "old") for length in (4, 4, 4, 4, 3, None, 0)]
    pieces_df = create_local_df(
        spark, rows, "length int, shard string, `a.b` string, offset string"
    )
    packed_rows = packing.pack_pieces(pieces_df, 8).collect()
    assert sorted(checked_sequence_lengths(packed_rows, 8).values()) == [3, 8, 8]
    assert [(row.shard, row["a.b"]) for row in packed_rows] == [("mine", "mine")] * 7
    with pytest.raises(Exception, match="between 0 and 3 tokens"):
        packing.pack_pieces(pieces_df, 3)


def test_empty_table(spark, path):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(make_documents(spark, []), path)
        ).collect()
        == []
    )


def test_report_checksums_all_pieces_and_packs_near_optimally(spark, data_dir, path):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in reports.read_texts(spark, data_dir).collect():
        token_ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_rows = reports.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = checked_sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= 1.01 * math.ceil(lengths.total() / 2048) + 1
