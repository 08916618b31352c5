"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of words weighted by term frequency. The probability that two
fingerprints match at a given sample equals the generalised Jaccard similarity of their bags: the
sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, substring

from nightrate.llm import arrays, frames
from nightrate.llm.words import Words

N_SAMPLES = 64
_HEX_DIGITS_PER_SAMPLE = 8
_CELLS_PER_BATCH = 1 << 15
_TABLE_CELLS = 1 << 22
_N_UNIFORMS = 5
_EMPTY_HASH = np.uint64(2**64 - 1)


def fingerprint(text: Column, n_samples: int = N_SAMPLES) -> Column:
    """Fingerprint the full text as eight hex digits per sample, ignoring ASCII case.

    The result depends only on the text. All null and blank texts share one fingerprint.
    """
    if n_samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    return frames.make_text_udf(partial(_compute_fingerprints, n_samples), "string")(
        frames.to_valid_utf8(text)
    )


def with_fingerprints(docs: DataFrame, n_samples: int = N_SAMPLES) -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle.

    Duplicate texts get the same fingerprint regardless of the other columns, which pass through
    unchanged. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), n_samples))


def fingerprint_similarity(
    left: Column, right: Column, n_samples: int = N_SAMPLES
) -> Column:
    """Return the fraction of matching samples, or null if either fingerprint is null."""

    def sample_matches(pos: Column) -> Column:
        left_sample, right_sample = (
            substring(col.cast("binary"), pos, _HEX_DIGITS_PER_SAMPLE)
            for col in (left, right)
        )
        return (left_sample == right_sample).cast("int")

    starts = lit(
        list(range(1, _HEX_DIGITS_PER_SAMPLE * n_samples, _HEX_DIGITS_PER_SAMPLE))
    )
    return (
        aggregate(starts, lit(0), lambda acc, pos: acc + sample_matches(pos))
        / n_samples
    )


def _compute_fingerprints(n_samples: int, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    terms = pa.array(words.hashes()).dictionary_encode()
    doc_term_keys = arrays.segment_ids(words.counts) << 32 | terms.indices.to_numpy()
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    hashes = terms.dictionary.to_numpy()[doc_term_keys & 0xFFFFFFFF]
    sizes = np.bincount(doc_term_keys >> 32, minlength=len(texts))
    signatures = compute_signatures(hashes, counts, sizes, n_samples).astype(">u4")
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())


def compute_signatures(
    terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_samples: int
):
    """Compute a weighted MinHash signature of 32-bit samples for each bag of words.

    ``sizes`` gives the number of consecutive term hashes and weights that belong to each bag.
    """
    weights = weights.astype(np.float64)
    encoded = pa.array(
        terms + arrays.mix64(weights.view(np.uint64))
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    bags = np.split(codes, arrays.counts_to_offsets(sizes)[1:-1])

    min_hashes = np.empty((len(sizes), n_samples), np.uint64)
    width = 4 * max(_TABLE_CELLS // 4 // max(len(unique_indices), 1), 1)
    for start in range(0, n_samples, width):
        samples = range(start, min(start + width, n_samples))
        hashes = _weighted_hashes(
            terms[unique_indices], weights[unique_indices], samples
        )
        for row, bag in zip(min_hashes[:, start : start + width], bags, strict=False):
            hashes.take(bag, axis=0).min(axis=0, initial=_EMPTY_HASH, out=row)
    return min_hashes.astype(np.uint32)


def _weighted_hashes(
    terms: np.ndarray, weights: np.ndarray, samples: range
) -> np.ndarray:
    """Hash each weighted term per sample, packing its rank (high 32 bits) and value (low 32)."""
    n_hashes = -(-samples.stop // 4)
    salts = arrays.generate_salts(n_hashes * _N_UNIFORMS).reshape(-1, _N_UNIFORMS)[
        samples.start // 4 :
    ]
    hashes = np.empty((len(terms), 4 * len(salts), 2), "<u4")
    batch_size = max(_CELLS_PER_BATCH // hashes.shape[1], 1)
    for start in range(0, len(terms), batch_size):
        batch = slice(start, start + batch_size)
        u1, u2, u3, u4, beta = (
            _draw_uniforms(terms[batch, None] + salt) for salt in salts.T
        )
        # The negative log of a product of two uniforms is Gamma(2, 1) distributed.
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(np.log(weights[batch, None]).astype(np.float32) / r + beta)
        hashes[batch, :, 1] = (c * np.exp(r * (beta - level - 1))).view(np.uint32)
        term_ids = terms[batch, None].astype(np.uint32)
        hashes[batch, :, 0] = term_ids + level.astype(np.int32).view(np.uint32)
    return hashes.view("<u8")[:, : len(samples), 0]


def _draw_uniforms(seeds: np.ndarray) -> np.ndarray:
    """Four numbers strictly between 0 and 1 from every seed."""
    values = arrays.mix64(seeds).view("<u2").astype(np.float32)
    values += 0.5
    values *= 2.0**-16
    return values
