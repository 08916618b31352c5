"""Remove passages that occur earlier in the corpus, using prefix-partitioned suffix trees.

1. *Plan.* A hot prefix, one with too many suffixes for a single task, is extended by a word, as in
   ERa (Mansour et al., 2011). Prefixes of all lengths are then hash-partitioned into groups.
2. *Shuffle.* Each suffix is sent to its prefix's group with the few words that its windows cover.
   Each map-side buffer is deduplicated first, so a passage in every document causes no skew.
3. *Build.* Subtrees are built for each group; their deep internal nodes are the repeats.
4. *Remove.* Each document's repeats are merged into maximal spans, whose words are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, desc, struct

from nightrate.llm import arrays, frames
from nightrate.llm.suffix_tree import Windows, find_repeated_windows
from nightrate.llm.words import Words, copy_byte_ranges, flatten
from nightrate.operators.lineage import store

# Target number of suffixes per tree build; each suffix carries about 28 words.
GROUP_SUFFIXES = 48_000
MAX_CROWDED_PREFIXES = 500_000
MAX_TASKS = 200_000
PARCEL_BYTES = 16 << 20
_GROUPS_PER_TASK = 4
_SAMPLES_PER_GROUP = 32
_HOT_PREFIX_FRACTION = 0.25
_PASSAGES_PER_BATCH = 50_000

_POSITION_COLUMNS = ["rank", "digest", "start"]
_SPAN_COLUMNS = [*_POSITION_COLUMNS, "size"]
_SHUFFLE_SCHEMA = """group long, rank array<long>, digest array<long>, start array<int>,
    size array<short>, lead array<short>, texts binary"""
_RESULT_SCHEMA = """struct<text string, n_words long, n_removed long,
    removed array<struct<start long, end long>>>"""


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id`` or an earlier word of the same document, always based on the
    original input. Every row is returned with its deduplicated ``text``, its original ``n_words``,
    ``n_removed`` and the maximal ``removed`` spans as word offsets. Removing a word also removes
    its trailing whitespace.

    Null text stays null and has zero words. Texts shorter than the window are unchanged, and long
    texts are processed in full. Null ids sort last. Different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document and get the same result. Empty input
    yields an empty DataFrame. Other columns are preserved unless an output column overwrites them.
    """
    if not 1 <= window <= 1000:
        raise ValueError("a window has between 1 and 1,000 words")
    keyed_df = frames.nest_row(docs, **frames.document_key_columns())
    texts = keyed_df.select(
        "rank", "digest", frames.text_or_empty("row.text").alias("text")
    )
    repeats = _find_repeated_spans(texts, window).groupBy("rank", "digest")
    repeats = store(repeats.agg(collect_set(struct("start", "size")).alias("repeats")))
    result_col = frames.make_text_udf(_remove_spans, _RESULT_SCHEMA)(
        frames.to_valid_utf8("row.text"), "repeats"
    )
    joined_df = keyed_df.join(repeats.hint("merge"), ["rank", "digest"], "left")
    result_df = joined_df.select("row", frames.expand_struct(result_col))
    return frames.unnest_row(result_df, *result_df.columns[1:])


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns each suffix to a group by its shortest prefix that is not hot.

    ``crowded`` lists the hot prefixes. Prefixes of fewer than ``shortest`` words are implicitly
    hot, which keeps the list within ``MAX_CROWDED_PREFIXES`` for any corpus.
    """

    n_groups: int
    shortest: int
    crowded: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, window: int) -> PrefixPartitioner:
        """Build a partitioner from a uniform sample. Sampling affects load balance, not results."""
        spacing = max(GROUP_SUFFIXES // _SAMPLES_PER_GROUP, 1)
        sample_df = frames.map_chunks(
            texts.select("text"),
            partial(_probe, window, spacing),
            "passage long, depth int, prefix long",
        )
        is_root = col("depth") == 0
        prefix_stats = (
            sample_df.distinct()
            .groupBy("depth", "prefix")
            .agg((count("*") * spacing).alias("size"))
            .filter(is_root | (col("size") > GROUP_SUFFIXES * _HOT_PREFIX_FRACTION))
            .orderBy(is_root.desc(), desc("depth"))
            .limit(MAX_CROWDED_PREFIXES + 2)
            .toArrow()
        )
        depths, prefixes, sizes = (column.to_numpy() for column in prefix_stats.columns)
        min_depth = (
            int(depths[-1]) + 1 if len(prefix_stats) > MAX_CROWDED_PREFIXES + 1 else 1
        )
        min_groups = (
            _GROUPS_PER_TASK * texts.sparkSession.sparkContext.defaultParallelism
        )
        n_groups = max(math.ceil(sizes.max(initial=0) / GROUP_SUFFIXES), min_groups)
        return cls(
            n_groups, min_depth, np.sort(prefixes[depths >= min_depth].view(np.uint64))
        )

    def groups(self, windows: Windows) -> np.ndarray:
        prefixes = np.zeros(len(windows), np.uint64)
        active_ids = np.arange(len(windows))
        for depth in range(windows.length):
            extended = prefixes[active_ids] = windows.lengthen(
                active_ids, prefixes[active_ids], depth
            )
            if depth + 1 >= self.shortest:
                active_ids = active_ids[arrays.find_sorted(self.crowded, extended) >= 0]
        return (prefixes % np.uint64(self.n_groups)).view(np.int64)


def _probe(window: int, spacing: int, chunk: pa.RecordBatch) -> dict:
    """Return all prefixes of one in ``spacing`` passages, hash-sampled so duplicates count once."""
    windows = Windows(chunk["text"], window)
    first_windows, counts = windows.passages()
    hashes = windows.passage_hashes(first_windows, counts)
    is_sampled = hashes % np.uint64(spacing) == 0
    window_ids = arrays.concat_ranges(first_windows[is_sampled], counts[is_sampled])
    levels = [np.zeros(len(window_ids), np.uint64)]
    for depth in range(window):
        levels.append(windows.lengthen(window_ids, levels[-1], depth))
    columns = {
        "passage": np.tile(
            np.repeat(hashes[is_sampled], counts[is_sampled]), len(levels)
        ).view(np.int64),
        "depth": np.repeat(np.arange(len(levels)), len(window_ids)),
        "prefix": np.concatenate(levels).view(np.int64),
    }
    is_run_start = arrays.change_mask(*columns.values())
    return {name: column[is_run_start] for name, column in columns.items()}


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word spans that also occur earlier in the corpus. Spans may overlap."""
    partitioner = PrefixPartitioner.of(texts, window)
    partitioner_bc = texts.sparkSession.sparkContext.broadcast(partitioner)
    buffer_limit = PARCEL_BYTES
    shuffle_df = frames.map_batches(
        texts,
        lambda batches: _partition_passages(
            batches, partitioner_bc.value, window, buffer_limit
        ),
        _SHUFFLE_SCHEMA,
    )
    return frames.map_groups(
        shuffle_df,
        ["group"],
        partial(_find_group_repeats, window, GROUP_SUFFIXES),
        "rank long, digest long, start int, size int",
        min(math.ceil(partitioner.n_groups / _GROUPS_PER_TASK), MAX_TASKS),
    )


def _extract_passages(
    chunk: pa.RecordBatch, partitioner: PrefixPartitioner, window: int
) -> Iterator[pa.RecordBatch]:
    windows = Windows(chunk["text"], window)
    words = windows.words
    groups = partitioner.groups(windows)
    all_first_windows, counts = windows.passages(groups)
    for offset in range(0, len(counts), _PASSAGES_PER_BATCH):
        batch_slice = slice(offset, offset + _PASSAGES_PER_BATCH)
        first_windows = all_first_windows[batch_slice]
        sizes = counts[batch_slice] + window - 1
        starts = windows.starts[first_windows]
        text_ids = windows.texts[first_windows]
        yield pa.record_batch(
            {
                "group": groups[first_windows],
                "rank": chunk["rank"].take(text_ids),
                "digest": chunk["digest"].take(text_ids),
                "start": (starts - words.bounds[text_ids]).astype(np.int32),
                "size": sizes.astype(np.int16),
                "lead": (windows.anchors[first_windows] - starts).astype(np.int16),
                "text": copy_byte_ranges(
                    words.data, words.starts[starts], words.ends[starts + sizes - 1]
                ),
            }
        )


def _deduplicate_passages(batches: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, dict]:
    """Return each passage's first occurrence, in corpus order, and the spans of the duplicates."""
    passages = pa.concat_batches(batches)
    sort_keys = [passages[name].to_numpy() for name in _POSITION_COLUMNS]
    order = np.lexsort(sort_keys[::-1])
    order = order[arrays.change_mask(*(column[order] for column in sort_keys))]
    text_codes = passages["text"].dictionary_encode().indices.to_numpy()[order]
    is_first = np.zeros(len(order), bool)
    is_first[np.unique(text_codes, return_index=True)[1]] = True
    duplicate_spans = {
        name: passages[name].to_numpy()[order[~is_first]] for name in _SPAN_COLUMNS
    }
    return passages.take(order[is_first]), duplicate_spans


def _partition_passages(
    batches: Iterable[pa.RecordBatch],
    partitioner: PrefixPartitioner,
    window: int,
    limit: int,
):
    buffer, buffer_bytes = [], 0
    for chunk in frames.iter_text_chunks(batches):
        for passages in _extract_passages(chunk, partitioner, window):
            buffer.append(passages)
            buffer_bytes += passages.nbytes
            if buffer_bytes >= limit:
                yield from _build_shuffle_rows(
                    *_deduplicate_passages(buffer), partitioner.n_groups
                )
                buffer, buffer_bytes = [], 0
    if buffer:
        yield from _build_shuffle_rows(
            *_deduplicate_passages(buffer), partitioner.n_groups
        )


def _build_shuffle_rows(
    passages: pa.RecordBatch, duplicate_spans: dict, n_groups: int
) -> Iterator[dict]:
    """Yield one compressed row per group, plus a row with null ``texts`` for known duplicates."""
    if len(duplicate_spans["digest"]):
        arbitrary_group = (
            int(duplicate_spans["digest"].sum() ^ duplicate_spans["rank"].sum())
            % n_groups
        )
        duplicates_row = {name: [column] for name, column in duplicate_spans.items()}
        yield duplicates_row | {
            "group": [arbitrary_group],
            "lead": [None],
            "texts": [None],
        }
    passages = passages.sort_by("group")
    groups, (data, bounds) = passages["group"].to_numpy(), flatten(
        passages["text"], after=b"\xff"
    )
    columns = {name: passages[name].to_numpy() for name in [*_SPAN_COLUMNS, "lead"]}
    group_offsets = np.append(np.flatnonzero(arrays.change_mask(groups)), len(groups))
    compress = zstandard.ZstdCompressor(level=1).compress
    yield {
        name: arrays.to_list_array(np.diff(group_offsets), column)
        for name, column in columns.items()
    } | {
        "group": groups[group_offsets[:-1]],
        "texts": [
            compress(data[start : end - 1])
            for start, end in pairwise(bounds[group_offsets])
        ],
    }


def _find_group_repeats(
    window: int, capacity: int, _: tuple, parcels: Iterator[pa.RecordBatch]
):
    """Yield the repeated spans in one group, deduplicating passages as batches arrive."""
    buffer, limit = [], 2 * capacity
    for batch in parcels:
        is_known_duplicate = batch["texts"].is_null()
        yield {
            name: batch[name].filter(is_known_duplicate).flatten()
            for name in _SPAN_COLUMNS
        }
        batch = batch.filter(pc.invert(is_known_duplicate))
        columns = {name: batch[name].flatten() for name in _SPAN_COLUMNS}
        # Passages are delimited by 0xFF, which never occurs in valid UTF-8.
        decompressed = pa.array(
            map(zstandard.decompress, batch["texts"].to_pylist()), pa.large_binary()
        )
        texts = pc.split_pattern(decompressed, b"\xff").flatten()
        buffer.append(
            pa.record_batch(columns | {"lead": batch["lead"].flatten(), "text": texts})
        )
        if sum(map(len, buffer)) > limit:
            passages, duplicate_spans = _deduplicate_passages(buffer)
            buffer = [passages]
            limit = max(limit, 2 * len(passages))
            yield duplicate_spans
    if any(map(len, buffer)):
        passages, duplicate_spans = _deduplicate_passages(buffer)
        buffer.clear()
        yield duplicate_spans
        passage_ids, starts, ends = find_repeated_windows(
            passages["text"], passages["lead"].to_numpy(), window
        )
        positions = {
            name: passages[name].to_numpy()[passage_ids] for name in _POSITION_COLUMNS
        }
        yield positions | {"start": positions["start"] + starts, "size": ends - starts}


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    words, spans = Words(texts), repeats.flatten()
    text_ids = arrays.segment_ids(pc.list_value_length(repeats).fill_null(0).to_numpy())
    first_words = words.bounds[text_ids] + spans.field("start").to_numpy()
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=len(words) + 1)
        for endpoints in (first_words, first_words + spans.field("size").to_numpy())
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    starts, ends, text_ids = arrays.segmented_runs(is_removed, words.bounds)

    # Skip the byte ranges of the removed spans and of the newline appended to every text.
    newlines = words.text_bounds[1:] - 1
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], newlines[text_ids]
    )
    gap_starts = np.sort(np.concatenate([words.starts[starts], newlines]))
    gap_ends = np.sort(np.concatenate([span_ends, newlines + 1]))
    fragments = copy_byte_ranges(words.data, np.append(0, gap_ends[:-1]), gap_starts)
    n_spans = np.bincount(text_ids, minlength=len(texts))
    cleaned_texts = pc.binary_join(
        arrays.to_list_array(n_spans + 1, fragments), pa.scalar(b"", fragments.type)
    )
    offsets = words.bounds[text_ids]
    return arrays.records(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=words.counts,
        n_removed=arrays.sums(is_removed, words.bounds),
        removed=arrays.to_list_array(
            n_spans, arrays.records(start=starts - offsets, end=ends - offsets)
        ),
    )
