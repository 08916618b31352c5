"""Licence detection in pure Spark SQL, via an exact containment join of text blocks and templates.

Tokens are word bigrams, so matching ignores line breaks and punctuation but respects word order. A
block *contains* a template if it includes a given fraction of the template's tokens. The join
follows PPJoin (Xiao et al., 2008): tokens are sorted by ascending corpus frequency, and length,
prefix and positional filters prune candidate pairs before verification. Tokens outside the template
vocabulary cannot contribute to an overlap, so neither they nor the texts are ever shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    when,
)

from nightrate.llm.frames import text_or_empty
from nightrate.llm.license_notices import PHRASES, TEMPLATES
from nightrate.operators.bounded import broadcast_if_small
from nightrate.operators.lineage import store

# Digits, a-z and all non-ASCII characters. The JVM matches this far faster than the negated class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]++"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Notices = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    percent: int = 80,
    stride: int = 48,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, licence ``findings``, ``labels`` and ``score``.

    A block of ``2 * stride`` tokens starts every ``stride`` words, so a notice of up to ``stride``
    words fits entirely in some block. A finding is either a block that contains at least
    ``percent`` percent of a template or an ``exact`` phrase match. It records the starting ``word``
    offset, the ``label`` and the ``containment`` (1 for a phrase). The score is the maximum
    containment.

    Only A-Z are lower-cased. Null or empty texts have no words, no findings and a score of 0. Long
    texts are not truncated. Rows are scanned independently, even if their ids are null or
    duplicated. All tied templates are reported. Other columns are ignored. Empty input produces
    empty output.
    """
    token_sets = [
        (label, set(map(" ".join, pairwise(_words(text))))) for label, text in templates
    ]
    phrase_words = [(label, _words(text)) for label, text in phrases]
    if not (
        0 < percent <= 100
        and stride > 0
        and all(terms for _, terms in token_sets + phrase_words)
    ):
        raise ValueError(
            "templates need two words, phrases one, and the settings must be in range"
        )

    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))
    positions = store(_find_match_positions(docs, vocabulary, phrase_words))
    tokens = positions.select("row", "word", "token").filter("token IS NOT NULL")
    template_matches = _containment_join(
        tokens, vocabulary, token_sets, percent, stride
    )
    phrase_matches = positions.select(
        "row", "word", explode("phrases").alias("label"), lit(1.0)
    )
    matches = template_matches.withColumn("exact", lit(False)).union(
        phrase_matches.withColumn("x", lit(True))
    )
    finding = struct("word", "label", "containment", "exact")
    findings_by_row = matches.groupBy("row").agg(
        sort_array(collect_set(finding)).alias("findings"),
        sort_array(collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    rows = positions.filter("word = 0").select("row", "doc_id", "n_words")
    return rows.join(findings_by_row.hint("merge"), "row", "left").select(
        "doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("findings", "labels")),
        coalesce("score", lit(0.0)).alias("score"),
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER))


def _find_match_positions(
    docs: DataFrame, vocabulary: list[str], phrases: list[tuple[str, list]]
) -> DataFrame:
    """Return position 0 of each text and every position where a known token or phrase starts.

    This is the only pass over the texts.
    """
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    doc_words = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words"),
    )
    ngram_size = max([2, *(len(words) for _, words in phrases)])
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(ngram_size)
    ]
    positions = doc_words.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("ahead"),
    ).select(
        "row", "doc_id", "n_words", posexplode_outer("ahead").alias("word", "ahead")
    )
    ngram = [col(f"ahead.w{i}") for i in range(ngram_size)]

    def matches_phrase(words: list[str]) -> Column:
        return struct(*ngram[: len(words)]) == struct(*map(lit, words))

    first_words = {token.split(" ")[0] for token in vocabulary} | {
        words[0] for _, words in phrases
    }
    bigram = concat(ngram[0], lit(" "), ngram[1])
    labels = array(*(when(matches_phrase(words), label) for label, words in phrases))
    labels = labels.cast("array<string>")
    word_pos = coalesce("word", lit(0)).cast("long")
    in_vocabulary = bigram.isin(vocabulary)
    is_match = ngram[0].isin(sorted(first_words)) & (
        in_vocabulary | array_max(labels).isNotNull()
    )
    return positions.filter((word_pos == 0) | is_match).select(
        "row",
        "doc_id",
        "n_words",
        word_pos.alias("word"),
        when(in_vocabulary, bigram).alias("token"),
        array_except(labels, array(lit(None))).alias("phrases"),
    )


def _containment_join(
    tokens: DataFrame,
    vocabulary: list[str],
    token_sets: list[tuple[str, set]],
    percent: int,
    stride: int,
) -> DataFrame:
    """Return ``row``, block start ``word``, ``label`` and ``containment`` per template match."""
    spark = tokens.sparkSession
    # Safe to collect: there is at most one row per template token.
    frequency = dict(tokens.groupBy("token").count().collect())
    rarest_first = sorted(vocabulary, key=lambda token: frequency.get(token, 0))
    token_ranks = {token: rank for rank, token in enumerate(rarest_first)}
    index = _build_prefix_index(
        [(label, sorted(map(token_ranks.get, terms))) for label, terms in token_sets],
        percent,
    )
    min_overlap = min((required_overlap for *_, required_overlap in index), default=1)
    ranks = _literal_table(spark, list(token_ranks.items()), token="string", rank="int")
    col_types = dict(
        rank="int",
        template_at="int",
        label="string",
        template="array<int>",
        needed="int",
    )
    prefixes = _literal_table(spark, index, **col_types)

    last_block = floor(col("word") / stride)
    blocks = (
        tokens.join(broadcast_if_small(ranks, len(token_ranks)), "token")
        .withColumn(
            "block", explode(sequence(greatest(last_block - 1, lit(0)), last_block))
        )
        .groupBy("row", "block")
        .agg(sort_array(collect_set("rank")).alias("ranks"))
    )
    size = F.size("ranks")
    required_overlap = col("needed")
    probes = blocks.filter(size >= min_overlap).select(
        "*", posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias("at", "rank")
    )
    length_filter = size >= required_overlap
    positional_filter = (
        least(size - col("at"), F.size("template") - col("template_at"))
        >= required_overlap
    )
    pairs = probes.join(
        broadcast_if_small(prefixes, sum(len(row[3]) for row in index)), "rank"
    )
    overlap = array_intersect("ranks", "template")
    # Deduplicate by emitting each pair only at its rarest shared token.
    is_match = (F.size(overlap) >= required_overlap) & (
        array_min(overlap) == col("rank")
    )
    return pairs.filter(length_filter & positional_filter & is_match).select(
        "row",
        (col("block") * stride).alias("word"),
        "label",
        (F.size(overlap) / F.size("template")).alias("containment"),
    )


def _literal_table(
    spark: SparkSession, rows: list[tuple], **col_types: str
) -> DataFrame:
    """Build a DataFrame from a single JSON literal. Intended for small, template-sized data."""
    records = json.dumps([dict(zip(col_types, row, strict=True)) for row in rows])
    schema = ", ".join(f"{name}: {col_type}" for name, col_type in col_types.items())
    return spark.tvf.inline(from_json(lit(records), f"array<struct<{schema}>>"))


def _build_prefix_index(
    templates: list[tuple[str, list[int]]], percent: int
) -> list[tuple]:
    """Index each template's prefix tokens; a matching block must contain at least one of them."""
    index = []
    for label, ranks in templates:
        required_overlap = math.ceil(percent * len(ranks) / 100)
        prefix = ranks[: len(ranks) - required_overlap + 1]
        index += [
            (rank, pos, label, ranks, required_overlap)
            for pos, rank in enumerate(prefix)
        ]
    return index
