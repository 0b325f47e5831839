"""Test that vectorized word splitting matches a regex reference and that equal hashes imply equal words."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rowtrail.llm.arrays import HashLookup
from rowtrail.llm.tasks import iter_row_slices, rebatch_by_key
from rowtrail.llm.words import Words, generate_hash_constants, hash_windows
from tests.llm.corpus import split_into_words

TEXTS = st.lists(st.text("ab\x00é😀 \n\x0b\xa0", max_size=40), max_size=6)
SIMILAR_WORDS = st.sampled_from(
    ["a", "a\x00", "b" * 8, "b" * 9, "b" * 16 + "c", "b" * 17]
)


def decode_words(words):
    return [
        words.data[start : start + size].tobytes().decode()
        for start, size in zip(words.starts, words.sizes)
    ]


@given(TEXTS)
def test_splits_words_on_whitespace_and_text_boundaries(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [
        word for text in texts for word in split_into_words(text)
    ]
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert [
        texts[words.text_of[n]][slice(*words.span(n, n))] for n in range(len(words))
    ] == decode_words(words)


@given(st.lists(SIMILAR_WORDS, max_size=60), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(tokens, size):
    hashes = hash_windows(
        Words.between_spaces(pa.array([" ".join(tokens)])).hashes(), size
    ).tolist()
    windows = [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_normalization_lowercases_and_strips_punctuation():
    words = Words.folded(pa.array(["«ÉTÉ»—it’s\u00a0No.5, ПРИВЕТ。漢字"]))
    assert decode_words(words) == ["été", "it", "s", "no", "5", "привет", "漢字"]


def test_lookup_finds_only_known_hashes():
    hashes = generate_hash_constants(5000, seed=1)
    matched_indices, positions = HashLookup(hashes[::-7]).find(hashes)
    assert len(matched_indices) == len(hashes[::-7])
    assert (hashes[matched_indices] == hashes[::-7][positions]).all()


def test_slices_cover_all_rows_without_splitting_values():
    assert list(iter_row_slices(np.array([0, 4, 4, 9, 45, 46]), 10)) == [
        slice(0, 4),
        slice(4, 5),
    ]
    assert not list(iter_row_slices(np.array([0]), 10))


def test_rebatch_merges_key_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([None, 0], [], [0, 0], [0, 1, 2])
    ]
    key_groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_key(batches, ["key"])
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert key_groups == [[None], [0, 0, 0, 0], [1], [2]]
