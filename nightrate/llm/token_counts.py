"""Count tokens under a unigram model using dynamic programming on a trie of pre-tokens.

A pre-token is a word with its leading spaces. A chunk's distinct pre-tokens are inserted into a
byte trie. Each node extends the scores of its ancestors, so a prefix is scored once for all words
that share it, and a pre-token's terminal node holds its token count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from nightrate.llm import arrays, frames
from nightrate.llm.words import copy_byte_ranges, flatten

# Longer words are split into several pre-tokens to bound the depth of the trie.
PRETOKEN_BYTES = 256
# Bytes of text per trie. Larger chunks allow more prefix sharing.
TRIE_BYTES = 8 << 20
_FALLBACK_PENALTY = 10.0
_COUNTS_SCHEMA = "struct<n_pretokens long, n_tokens long, log_likelihood double>"


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary stored as a byte trie. The root is state 0; ``edges[i]`` leads to ``i + 1``.

    An edge is encoded as ``256 * state + byte``. ``scores`` holds the log probability of the piece
    that ends in each state, or negative infinity if there is none.
    """

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> UnigramModel:
        """Build a model from piece log probabilities, adding a low-probability byte fallback."""
        fallback_score = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
        piece_scores |= {
            piece.encode(): score for piece, score in pieces.items() if piece
        }
        transitions, terminal_states = {}, []
        for piece in piece_scores:
            state = 0
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_states.append(state)
        scores = np.full(len(transitions) + 1, -np.inf)
        scores[terminal_states] = list(piece_scores.values())
        return cls(np.array(list(transitions)), scores)

    @classmethod
    def read(cls, path: str) -> UnigramModel:
        """Load a model from a SentencePiece model file."""
        return cls.of(read_pieces(path))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.edges)

    def advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the next states after consuming one byte, or 0 where there is no transition."""
        return self._index.get_indexer(256 * states + labels) + 1


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities. BPE models store only ranks, which are converted using
    Zipf's law, so the resulting token counts only approximate those of the actual BPE merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.round(scores)):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    pieces = (model.id_to_piece(i).replace("▁", " ") for i in ids)
    return dict(zip(pieces, scores.tolist(), strict=True))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_likelihood``, computed over each full text.

    ``n_tokens`` is the length of the Viterbi segmentation, with ties broken in favor of the longer
    last piece. The likelihood sums over all segmentations. A space is prepended to the text, as in
    SentencePiece. Words longer than ``PRETOKEN_BYTES`` are split, and no piece spans a split.

    A null or empty text yields zeros. Results depend only on the text, so duplicate texts get
    identical results. Empty input yields an empty DataFrame. Other columns are preserved unless an
    output column overwrites them.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    count_udf = frames.make_text_udf(
        lambda texts: _count_chunk_tokens(model_bc.value, texts),
        _COUNTS_SCHEMA,
        TRIE_BYTES,
    )
    return frames.with_struct_fields(docs, count_udf(frames.text_or_empty()))


def _count_chunk_tokens(model: UnigramModel, texts: pa.Array) -> pa.StructArray:
    data, text_bounds = flatten(texts, before=b" ")
    boundaries = _pretoken_boundaries(data, text_bounds)
    pretokens = copy_byte_ranges(
        data, boundaries[:-1], boundaries[1:]
    ).dictionary_encode()
    counts, log_likelihoods = score_pretokens(model, pretokens.dictionary)
    codes = pretokens.indices.to_numpy()
    pretoken_offsets = np.searchsorted(boundaries, text_bounds)
    is_nonempty = np.diff(text_bounds) > 1
    return arrays.records(
        n_pretokens=np.where(is_nonempty, np.diff(pretoken_offsets), 0),
        n_tokens=np.where(is_nonempty, arrays.sums(counts[codes], pretoken_offsets), 0),
        log_likelihood=np.where(
            is_nonempty, arrays.sums(log_likelihoods[codes], pretoken_offsets), 0
        ),
    )


def _pretoken_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > PRETOKEN_BYTES)
    n_splits = (boundaries[oversized + 1] - boundaries[oversized] - 1) // PRETOKEN_BYTES
    splits = np.repeat(
        boundaries[oversized], n_splits
    ) + PRETOKEN_BYTES * arrays.concat_ranges(1, n_splits)
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return np.insert(boundaries, np.searchsorted(boundaries, splits), splits)


def trie_levels(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Build a trie of non-empty words level by level.

    Each level yields its nodes' parents and byte labels, then the indices and terminal nodes of
    the words that end there.
    """
    data, bounds = flatten(words)
    active_ids = np.arange(len(words))
    positions = bounds[:-1]
    nodes = np.zeros(len(words), np.int64)
    while len(active_ids):
        nodes, edges = pd.factorize(256 * nodes + data[positions])
        is_terminal = positions + 1 == bounds[active_ids + 1]
        yield edges >> 8, edges & 255, active_ids[is_terminal], nodes[is_terminal]
        active_ids = active_ids[~is_terminal]
        positions = positions[~is_terminal] + 1
        nodes = nodes[~is_terminal]


@dataclass
class _Scores:
    """The Viterbi score, best-path token count and forward score of each node in a trie level."""

    best: np.ndarray
    tokens: np.ndarray
    forward: np.ndarray

    @classmethod
    def filled(cls, size: int, score: float) -> _Scores:
        return cls(np.full(size, score), np.zeros(size, np.int64), np.full(size, score))

    def offer(
        self,
        nodes: np.ndarray,
        start_level: _Scores,
        ancestors: np.ndarray,
        piece_scores: np.ndarray,
    ):
        """Update the scores of ``nodes`` with paths that extend ``ancestors`` by one piece."""
        self.forward[nodes] = np.logaddexp(
            self.forward[nodes], start_level.forward[ancestors] + piece_scores
        )
        scores = start_level.best[ancestors] + piece_scores
        is_better = scores > self.best[nodes]
        self.best[nodes[is_better]] = scores[is_better]
        self.tokens[nodes[is_better]] = start_level.tokens[ancestors[is_better]] + 1


def score_pretokens(
    model: UnigramModel, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log likelihood of each distinct word."""
    counts = np.zeros(len(words), np.int64)
    log_likelihoods = np.zeros(len(words))
    level = _Scores.filled(1, 0.0)
    # Partial piece matches, grouped by start level: that level's scores, each node's ancestor at
    # that level, and each node's state in the vocabulary trie.
    partial_matches = []
    for parents, labels, word_ids, terminals in trie_levels(words):
        size = len(level.best)
        candidates = [
            *partial_matches,
            (level, np.arange(size), np.zeros(size, np.int64)),
        ]
        level = _Scores.filled(len(parents), -np.inf)
        partial_matches = []
        for start_level, ancestors, states in candidates:
            nodes = np.flatnonzero(states[parents] >= 0)
            next_states = model.advance(states[parents[nodes]], labels[nodes])
            nodes = nodes[next_states > 0]
            next_states = next_states[next_states > 0]
            if len(nodes):
                ancestors = ancestors[parents]
                states = np.full(len(parents), -1)
                states[nodes] = next_states
                partial_matches.append((start_level, ancestors, states))
                level.offer(
                    nodes, start_level, ancestors[nodes], model.scores[next_states]
                )
        counts[word_ids], log_likelihoods[word_ids] = (
            level.tokens[terminals],
            level.forward[terminals],
        )
    return counts, log_likelihoods
