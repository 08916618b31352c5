"""Token feature extraction and weak token labels derived from document labels.

A *cue* is a word or prefix that is far more frequent in toxic documents than in clean ones,
across many distinct contexts. A token that matches a cue is labelled toxic if its document is.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, least, log, log1p, when

from nightrate.llm import arrays, frames
from nightrate.llm.words import LOW_BYTE_MASKS, Words, hash_ngrams, leading_bytes

PREFIX_BYTES = (4, 5, 6, 7, 8)
EXCERPT_TOKENS = 16
MAX_CUES = 100_000
_RATE_RATIO = 20
_CONTEXT_BITS = 64
_IN_TOKEN = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


def _in_token(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to tokens.

    Tokens consist of ASCII letters and digits, and of any non-ASCII characters outside the three
    main punctuation blocks.
    """
    mask = _IN_TOKEN[data]
    latin_punct = np.flatnonzero(data == 0xC2)
    wide_punct = np.flatnonzero(data | 1 == 0xE3)
    wide_punct = wide_punct[data[wide_punct + 1] == 0x80]
    mask[
        np.concatenate(
            [latin_punct, latin_punct + 1, wide_punct, wide_punct + 1, wide_punct + 2]
        )
    ] = False
    return mask


class Tokens(Words):
    """Lower-cased tokens. The features of token ``i`` are in column ``types[i]`` of ``features``.

    Features are hashes of the whole token and of its prefixes; zero marks a missing feature.
    """

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts), _in_token)
        encoded = pa.array(self.hashes()).dictionary_encode()
        self.types = encoded.indices.to_numpy()
        unique_hashes = encoded.dictionary.to_numpy()
        example_idx = np.empty(len(unique_hashes), np.int64)
        example_idx[self.types] = np.arange(len(self))
        starts = self.starts[example_idx]
        ends = self.ends[example_idx]
        first_bytes = leading_bytes(self.data, starts, ends)
        prefixes = [
            arrays.mix64(first_bytes & LOW_BYTE_MASKS[n]) * (ends - starts >= n)
            for n in PREFIX_BYTES
        ]
        self.features = np.stack([unique_hashes, *prefixes])

    def contexts(self) -> np.ndarray:
        """Hash the trigram centred on each token, without crossing text boundaries."""
        padded = np.insert(self.features[0][self.types], self.bounds, 0)
        return hash_ngrams(padded, 3)[
            np.arange(len(self)) + arrays.segment_ids(self.counts)
        ]


def label_tokens(examples_df: DataFrame, n_plain: int) -> DataFrame:
    """Build excerpts of ``tokens`` and ``tags`` from rows with ``text`` and a boolean ``toxic``.

    Returns every excerpt with a cue, even from clean documents, and about ``n_plain`` others.
    Only the ``MAX_CUES`` best supported cues are used, which bounds the data sent to each task.
    """
    count_tokens_udf = frames.make_text_udf(
        lambda texts: pa.array(Words(texts, _in_token).counts), "long"
    )
    totals = dict(
        examples_df.groupBy("toxic").agg(F.sum(count_tokens_udf("text"))).collect()
    )
    n_toxic = totals.get(True, 0) + 1
    n_clean = totals.get(False, 0) + 1
    cues = _select_cues(examples_df, n_toxic, n_clean)
    spacing = math.ceil((n_toxic + n_clean) / EXCERPT_TOKENS / n_plain)
    schema = "tokens array<string>, tags array<boolean>"
    return frames.map_chunks(
        examples_df, partial(_extract_excerpts, cues, spacing), schema
    ).distinct()


def _select_cues(examples_df: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    schema = "feature long, toxic long, clean long, documents long, contexts long"
    feature_counts = frames.map_chunks(examples_df, _count_features, schema).groupBy(
        "feature"
    )
    feature_counts = feature_counts.agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "documents")),
        bit_count(bit_or("contexts")).alias("contexts"),
    )
    # Duplicates and boilerplate repeat a word in one context without adding evidence, so cap the
    # count at the estimated number of distinct contexts unless the bitmap is nearly saturated.
    toxic_count = when(col("contexts") > 0.75 * _CONTEXT_BITS, col("toxic")).otherwise(
        least("toxic", -_CONTEXT_BITS * log1p(-col("contexts") / _CONTEXT_BITS))
    )
    clean_count = col("clean") + 1e-9
    toxic_prior = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = toxic_count * log(
        toxic_count / (toxic_count + clean_count) / toxic_prior
    )
    log_likelihood_ratio += clean_count * log(
        clean_count / (toxic_count + clean_count) / (1 - toxic_prior)
    )
    cues_df = (
        feature_counts.filter("documents > 1")
        .filter(toxic_count / n_toxic > _RATE_RATIO * clean_count / n_clean)
        .filter(log_likelihood_ratio > math.log(n_toxic))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(MAX_CUES)
    )
    return np.sort(
        cues_df.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _count_features(chunk: pa.RecordBatch) -> dict:
    """Return each feature's count per class, toxic document count and toxic context bitmap."""
    tokens = Tokens(chunk["text"])
    doc_idx = arrays.segment_ids(tokens.counts)
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    features, codes = np.unique(tokens.features, return_inverse=True)
    toxic_codes, clean_codes = (
        codes[:, tokens.types[mask]] for mask in (is_toxic, ~is_toxic)
    )
    feature_doc_keys = np.sort(toxic_codes * len(chunk) + doc_idx[is_toxic], axis=None)
    context_bitmaps = np.zeros(len(features), np.uint64)
    context_bits = np.uint64(1) << tokens.contexts()[is_toxic] % np.uint64(
        _CONTEXT_BITS
    )
    np.bitwise_or.at(
        context_bitmaps, toxic_codes.ravel(), np.tile(context_bits, len(toxic_codes))
    )
    occurrences = {
        "toxic": toxic_codes.ravel(),
        "clean": clean_codes.ravel(),
        "documents": feature_doc_keys[arrays.change_mask(feature_doc_keys)]
        // len(chunk),
    }
    columns = {
        name: np.bincount(indices, minlength=len(features))
        for name, indices in occurrences.items()
    }
    columns |= {
        "feature": features.view(np.int64),
        "contexts": context_bitmaps.view(np.int64),
    }
    return {name: column[features != 0] for name, column in columns.items()}


def _extract_excerpts(cues: np.ndarray, spacing: int, chunk: pa.RecordBatch) -> dict:
    tokens = Tokens(chunk["text"])
    has_cue = (arrays.find_sorted(cues, tokens.features) >= 0).any(axis=0)[tokens.types]
    is_toxic = np.repeat(chunk["toxic"].to_numpy(zero_copy_only=False), tokens.counts)
    excerpt_starts = np.flatnonzero(
        arrays.concat_ranges(0, tokens.counts) % EXCERPT_TOKENS == 0
    )
    offsets = np.append(excerpt_starts, len(tokens))
    excerpt_hashes = arrays.mix64(
        arrays.sums(tokens.features[0][tokens.types], offsets)
    )
    is_selected = (arrays.sums(has_cue, offsets) > 0) | (
        excerpt_hashes % np.uint64(spacing) == 0
    )
    lengths = np.diff(offsets)[is_selected]
    token_idx = arrays.concat_ranges(excerpt_starts[is_selected], lengths)
    return {
        "tokens": arrays.to_list_array(
            lengths, tokens.spelled(token_idx).cast(pa.string())
        ),
        "tags": arrays.to_list_array(lengths, (has_cue & is_toxic)[token_idx]),
    }
