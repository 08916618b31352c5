import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from nightrate.llm import arrays, frames
from nightrate.llm.words import Words
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é😀 \t\n\x0b\x1c ", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
def test_words_match_brute_force_and_hash_one_to_one(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [brute_force.words(text) for text in texts]
    decoded = [word.decode() for word in words.spelled().to_pylist()]
    assert words.counts.tolist() == list(map(len, expected))
    assert decoded == sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(decoded))
        == len(set(hashes))
        == len(set(zip(decoded, hashes, strict=True)))
    )


@given(TEXTS_STRATEGY)
def test_offsets_count_code_points(texts):
    words = Words(pa.array(texts, pa.string()))
    text_indices = arrays.segment_ids(words.counts)
    starts, ends = (
        words.code_points(offsets, text_indices)
        for offsets in (words.starts, words.ends)
    )
    actual = [
        texts[i][start:end]
        for i, start, end in zip(text_indices, starts, ends, strict=True)
    ]
    assert actual == [word for text in texts for word in brute_force.words(text)]


def test_runs_split_at_segment_boundaries():
    mask = np.array([1, 1, 1, 0, 1, 1], bool)
    runs = arrays.segmented_runs(mask, np.array([0, 2, 2, 5, 6]))
    assert np.transpose(runs).tolist() == [[0, 2, 0], [2, 3, 2], [4, 5, 2], [5, 6, 3]]


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 900, None, "b" * 5000, "", "c" * 700])
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in frames.iter_chunk_slices(texts, 1000)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()
