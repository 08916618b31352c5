"""Build one subtree of a sparse, word-level suffix tree and find repeats at its deep nodes.

The tree is sparse (Kärkkäinen and Ukkonen, 1996): of the suffixes that start in a window, it
indexes only the *anchor* (minimizer), whose first few words have the lowest hash. Identical windows
have the same anchor, so no repeat is missed, and about nine adjacent windows share one suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from nightrate.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
)
from nightrate.llm.words import Words, hash_ngrams

# N-gram size for choosing anchors: each window contains at least this many words of its anchor.
STEM_WORDS = 4
_POSITION_MASK = np.uint64(2**32 - 1)
_END = 0


class Windows:
    """All sliding windows of ``length`` words, each with its text index, start and anchor."""

    def __init__(self, texts: pa.Array, length: int):
        self.length, self.words = length, Words(texts)
        self.hashes = self.words.hashes()
        counts = np.maximum(self.words.counts - length + 1, 0)
        self.texts, self.starts = segment_ids(counts), concat_ranges(
            self.words.bounds[:-1], counts
        )
        self.stems = hash_ngrams(self.hashes, min(STEM_WORDS, length))
        self.reach = length - min(STEM_WORDS, length) + 1
        packed_keys = self.stems & ~_POSITION_MASK | np.arange(
            len(self.stems), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_keys, self.reach)[self.starts]
        self.anchors = (minimizers & _POSITION_MASK).view(np.int64)

    def __len__(self) -> int:
        return len(self.starts)

    def lengthen(
        self, window_ids: np.ndarray, prefixes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the hashes of the windows' ``depth``-word anchor prefixes by one word.

        A prefix that reaches the end of its window wraps around to the words before the anchor, so
        that any two different windows can be distinguished.
        """
        positions = self.anchors[window_ids] + depth
        positions -= self.length * (positions >= self.starts[window_ids] + self.length)
        return mix64(prefixes * GOLDEN_GAMMA + self.hashes[positions])

    def passages(self, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window and window count of each run with the same anchor and labels."""
        first_windows = np.flatnonzero(change_mask(self.anchors, *labels))
        return first_windows, np.diff(first_windows, append=len(self))

    def passage_hashes(
        self, first_windows: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.stems)])
        starts = self.starts[first_windows]
        return mix64(
            prefix_sums[starts + counts + self.reach - 1] - prefix_sums[starts]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class SuffixTree:
    """A compacted trie, stored as a suffix array and a longest common prefix (LCP) array.

    ``paths`` has one zero-padded row of word codes per suffix. The leaves under an internal node
    are contiguous, and all but the first have an LCP of at least that node's depth.
    """

    def __init__(self, paths: np.ndarray):
        terminated = np.pad(paths, ((0, 0), (0, 1)), constant_values=_END)
        self.leaves = np.argsort(
            terminated.view(f"S{terminated.shape[1] * terminated.itemsize}").ravel()
        )
        sorted_paths = terminated[self.leaves]
        is_mismatch = (sorted_paths[1:] != sorted_paths[:-1]) | (
            sorted_paths[1:] == _END
        )
        self.branch_depths = np.zeros(len(paths), np.int64)
        self.branch_depths[1:] = is_mismatch.argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return each suffix's shallowest node at ``depth`` or deeper, which may be its leaf."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids

    def parent_depths(self) -> np.ndarray:
        """Return each suffix's parent node depth, the length of its longest repeated prefix."""
        depths = np.empty(len(self.leaves), np.int64)
        depths[self.leaves] = np.maximum(
            self.branch_depths, np.roll(self.branch_depths, -1)
        )
        return depths


def find_repeated_windows(passages: pa.Array, anchor_offsets: np.ndarray, length: int):
    """Return (passage, start, end) word spans covered by windows that occur in an earlier passage.

    A passage is the text covered by the windows that share an anchor, with ``anchor_offsets`` words
    of left context before that anchor. Suffixes under the same deep node match to the right. A
    second tree over the reversed left contexts extends these matches as far left as possible. Words
    are compared exactly, never by hash.
    """
    words = Words(passages)
    codes = words.spelled().dictionary_encode().indices.to_numpy() + 1
    anchors = words.bounds[:-1] + anchor_offsets
    ngram_size = min(STEM_WORDS, length)
    right_tree = SuffixTree(
        _build_suffix_paths(codes, anchors, words.counts - anchor_offsets, length)
    )
    right_lcp = right_tree.parent_depths()
    candidates = np.flatnonzero(right_lcp >= ngram_size)
    left_tree = SuffixTree(
        _build_suffix_paths(
            codes[::-1],
            len(codes) - anchors[candidates],
            anchor_offsets[candidates],
            length - ngram_size,
        )
    )
    left_lcp = left_tree.parent_depths()
    right_lcp = right_lcp[candidates]

    width = length + 1
    is_repeated = np.zeros((len(candidates), width), bool)
    for offset in range(length - ngram_size + 1):
        matches = np.flatnonzero((left_lcp >= offset) & (right_lcp >= length - offset))
        if len(matches):
            node_pairs = (
                right_tree.nodes(length - offset)[candidates[matches]] << 32
                | left_tree.nodes(offset)[matches]
            )
            duplicates = np.delete(matches, np.unique(node_pairs, return_index=True)[1])
            is_repeated[duplicates, anchor_offsets[candidates[duplicates]] - offset] = (
                True
            )
    starts, ends = runs(is_repeated.ravel())
    return candidates[starts // width], starts % width, ends % width + length - 1


def _build_suffix_paths(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(codes, (0, depth)), depth)
    return np.where(np.arange(depth) < sizes[:, None], windows[starts], _END)
