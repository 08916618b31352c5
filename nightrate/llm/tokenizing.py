"""Tokenize text with a ``tokenizers`` file, caching the token ids of frequent words."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightrate.llm import arrays
from nightrate.llm.words import copy_byte_ranges, flatten

REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 256
# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:] = True


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_byte_lengths(json.loads(definition))
        self._words = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.token_bytes is None:
            return self._encode_whole(texts.fill_null(""))
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        is_boundary[spaces[_SOLID[data[spaces + 1]]]] = True
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = copy_byte_ranges(
            data, word_offsets[:-1], word_offsets[1:]
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        counts = np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        )
        return encoded.flatten().to_numpy(), counts

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        On overflow, the cache shrinks to half its capacity, keeping the words seen in most chunks.
        """
        matches = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[matches] = np.arange(len(matches))
        cache_idx, misses = cache_idx[:-1], np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[misses] = len(matches) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_idx] += 1
        token_ids = self._ids.take(cache_idx)
        if len(self._words) > REMEMBERED_WORDS:
            most_used = np.argsort(-self._uses)[: REMEMBERED_WORDS // 2]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        return token_ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids per word using token byte lengths."""
        data, word_offsets = flatten(words)
        starts = word_offsets[:-1]
        second_byte_idx = np.minimum(word_offsets[:-1] + 1, word_offsets[1:] - 1)
        continues_batch = (data[starts] == 32) & _SOLID[data[second_byte_idx]]
        continues_batch[::_WORDS_PER_CALL] = False
        batch_offsets = np.append(starts[~continues_batch], len(data))
        ids, _ = self._encode_whole(
            copy_byte_ranges(data, batch_offsets[:-1], batch_offsets[1:]).cast(
                pa.large_string()
            )
        )
        token_offsets = arrays.counts_to_offsets(self.token_bytes[ids])
        return arrays.to_list_array(
            np.diff(np.searchsorted(token_offsets, word_offsets)), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.zeros(0, "<u4")]
        for text in texts.to_pylist():
            (encoding,) = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, "<u4"))
        return np.concatenate(id_arrays), np.array(
            [len(ids) for ids in id_arrays[1:]], np.int64
        )


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder.

    Tokenizer parallelism is off by default because Spark gives each task one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer is unsafe to apply word by word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    boundary_flags = ("lstrip", "rstrip", "single_word")
    if (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            " " in token["content"] or any(map(token.get, boundary_flags))
            for token in added_tokens
        )
    ):
        return None
    vocab_lengths = (
        (token_id, len(token)) for token, token_id in model["vocab"].items()
    )
    added_lengths = (
        (token["id"], len(token["content"].encode())) for token in added_tokens
    )
    lengths = dict(chain(vocab_lengths, added_lengths))
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
