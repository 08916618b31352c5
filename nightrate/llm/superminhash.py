"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and exact set intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightrate.llm import arrays
from nightrate.llm.words import Words, hash_ngrams

_UNSET = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_ELEMENTS_AT_ONCE = 1 << 16
_CELLS_PER_BATCH = 1 << 22


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, and the count per text.

    ASCII letters are lowercased. A text of fewer than ``length`` words forms a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    offsets = arrays.counts_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_lengths - length + 1, 0)
    shingles = hash_ngrams(padded, length)[arrays.concat_ranges(offsets[:-1], counts)]
    bounds = arrays.counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = arrays.change_mask(shingles, arrays.segment_ids(counts))
    return shingles[is_first], arrays.sums(is_first, bounds)


def compute_signatures(
    elements: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` values for each set.

    The fraction of matching positions in two signatures estimates their sets' Jaccard similarity.
    Each element seeds its own permutation of the positions and hashes to ``j`` plus a fraction at
    the ``j``-th one. Each position keeps its minimum. The upper 32 bits of a value hold ``j``.
    """
    signatures = np.full((len(counts), size), _UNSET)
    set_ids = arrays.segment_ids(counts)
    # Small sets need the most iterations, so sort by size to batch them together.
    order = arrays.concat_ranges(
        *(a[np.argsort(counts)] for a in (arrays.counts_to_offsets(counts), counts))
    )
    for offset in range(0, len(order), _ELEMENTS_AT_ONCE):
        batch_indices = order[offset : offset + _ELEMENTS_AT_ONCE]
        _update_signatures(signatures, elements[batch_indices], set_ids[batch_indices])
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * size
    signature_offsets = set_ids * size
    set_starts = np.flatnonzero(arrays.change_mask(set_ids))
    active_sets = set_ids[set_starts]
    counts = np.diff(set_starts, append=len(set_ids))
    for step, salt in enumerate(arrays.generate_salts(size)):
        bits = arrays.mix64(elements + salt)
        step_indices = row_offsets + step
        swap_indices = step_indices + (
            (bits >> _HALF_BITS) * np.uint64(size - step) >> _HALF_BITS
        ).view(np.int64)
        positions = permutations[swap_indices]
        permutations[swap_indices] = permutations[step_indices]
        hash_values = bits & _LOW_HALF_MASK | np.uint64(step << 32)
        np.minimum.at(signatures.ravel(), signature_offsets + positions, hash_values)

        # Stop early for a set once no later hash value can be below its signature's maximum.
        is_active = signatures[active_sets].max(axis=1) >> _HALF_BITS > step
        if not is_active.any():
            return
        if not is_active.all():
            mask = np.repeat(is_active, counts)
            elements = elements[mask]
            row_offsets = row_offsets[mask]
            signature_offsets = signature_offsets[mask]
            active_sets = active_sets[is_active]
            counts = counts[is_active]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted so that different bands do not share keys."""
    salted = arrays.mix64(
        signatures + arrays.generate_salts(signatures.shape[1], seed=1)
    )
    return salted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def intersection_sizes(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. The diagonal is not meaningful."""
    order = np.argsort(elements)
    is_first = arrays.change_mask(elements[order])
    is_shared = ~is_first | ~np.append(is_first[1:], True)
    rows = arrays.segment_ids(counts)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    batch_width = max(_CELLS_PER_BATCH // len(counts), 1)
    intersections = np.zeros((len(counts), len(counts)), np.int64)
    batch_starts = np.flatnonzero(arrays.change_mask(columns // batch_width))
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(counts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
