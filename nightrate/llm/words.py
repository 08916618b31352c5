"""Vectorised word splitting and hashing that operates directly on Arrow's UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightrate.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    concat_ranges,
    runs,
    sums,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten(texts: pa.Array, before: bytes = b"", after: bytes = b""):
    """Return all texts as one byte array, along with their offsets. Nulls are treated as empty."""
    binary_type = pa.large_binary()
    prefix, suffix, empty = (
        pa.scalar(part, binary_type) for part in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix, texts.cast(binary_type).fill_null(empty), suffix, empty
    )
    offsets = counts_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy byte ranges, which may overlap, into an Arrow binary array."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    # Entries between the requested ranges may have decreasing offsets, but they are never read.
    interleaved = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return interleaved.take(np.arange(1, len(interleaved), 2))


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, and tab to carriage return)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, length):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)


class Words:
    """A batch of texts split into words, the maximal runs of bytes that ``word_mask_fn`` accepts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` holds the words from ``bounds[t]``
    up to ``bounds[t + 1]``. A line feed follows every text in ``data``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_mask_fn: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        self.data, self.text_bounds = flatten(texts, after=b"\n")
        self.starts, self.ends = runs(word_mask_fn(self.data))
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> pa.LargeBinaryArray:
        return copy_byte_ranges(self.data, self.starts[indices], self.ends[indices])

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def code_points(self, offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets within the given texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[texts]
        n_continuation = np.searchsorted(continuation_idx, offsets) - np.searchsorted(
            continuation_idx, text_starts
        )
        return offsets - text_starts - n_continuation


def leading_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the first eight bytes of each range as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    lengths = ends - starts
    hashes = mix64(
        leading_bytes(data, starts, ends) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) >> 3
    range_idx = np.repeat(long_idx, n_extra)
    block_idx = concat_ranges(1, n_extra)
    extra_blocks = leading_bytes(
        data, starts[range_idx] + 8 * block_idx, ends[range_idx]
    )
    hashes[long_idx] += sums(
        mix64(extra_blocks - block_idx.view(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(n_extra),
    )
    return hashes
