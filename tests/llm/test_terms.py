"""Tests that term counts computed over distinct words and shared stems match a naive per-word count."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rowtrail.llm.terms import (
    N_BUCKETS,
    STEM_BYTES,
    HashedTerms,
    TermTree,
    TermTable,
    Vocabulary,
)
from rowtrail.llm.words import Words, hash_ranges

WORDS = st.text("abé", min_size=1, max_size=15) | st.sampled_from(
    ["a", "abab", "ababa", "ab" * 7]
)
TEXTS = st.lists(st.lists(WORDS, max_size=20).map(" ".join), max_size=4)
PARTS = st.lists(TEXTS, min_size=1, max_size=3)
WEIGHTS = np.random.default_rng(0).normal(size=N_BUCKETS)


def build_vocabulary(texts):
    return Vocabulary(Words.folded(pa.array(texts, pa.string())))


def build_shared_terms(batches):
    return TermTree([HashedTerms(build_vocabulary(texts)) for texts in batches])


def buckets(text):
    def hash_term(term, is_stem):
        return int(
            hash_ranges(
                np.frombuffer(term, np.uint8),
                np.array([0]),
                np.array([len(term)]),
                is_stem,
            )[0]
        )

    words = text.encode().split()
    stem_hashes = [
        hash_term(word[:size], True)
        for word in words
        for size in STEM_BYTES
        if len(word) > size
    ]
    return [
        term_hash % N_BUCKETS
        for term_hash in stem_hashes + [hash_term(word, False) for word in words]
    ]


@settings(deadline=None)
@given(PARTS)
@example([["ababa " * 300, ""], [], ["abab ababa"]])
def test_weighted_sums_include_every_word_and_stem(batches):
    reference_buckets = [buckets(text) for texts in batches for text in texts]
    weights = np.rint(WEIGHTS * 1000)
    expected = [weights[text_buckets].sum() for text_buckets in reference_buckets]
    assert [
        total
        for texts in batches
        for total in HashedTerms(build_vocabulary(texts)).by_text(weights)
    ] == expected
    assert build_shared_terms(batches).by_text(weights).tolist() == expected

    bucket_totals = np.zeros(N_BUCKETS)
    for text_buckets, weight in zip(reference_buckets, weights):
        np.add.at(bucket_totals, text_buckets, weight)
    assert np.array_equal(
        build_shared_terms(batches).by_bucket(weights[: len(reference_buckets)]),
        bucket_totals,
    )


@settings(deadline=None)
@given(PARTS)
def test_floating_point_sums_are_independent_of_other_texts(batches):
    individual_sums = [
        build_shared_terms([[text]]).by_text(WEIGHTS)[0]
        for texts in batches
        for text in texts
    ]
    assert build_shared_terms(batches).by_text(WEIGHTS).tolist() == individual_sums


@settings(deadline=None)
@given(TEXTS)
def test_counts_each_word_under_most_specific_term(texts):
    table = TermTable(
        [b"a", b"ab*", b"abab", b"abab*", b"ababababababa*", "é*".encode()]
    )
    expected = Counter()
    for row, text in enumerate(texts):
        for word in text.encode().split():
            candidate_terms = [
                word,
                *(word[:size] + b"*" for size in reversed(range(len(word)))),
            ]
            expected.update(
                [
                    (row, table.number_of[term])
                    for term in candidate_terms
                    if term in table.number_of
                ][:1]
            )
    counts = table.count(build_vocabulary(texts))
    assert list(zip(zip(counts.rows, counts.columns), counts.values)) == sorted(
        expected.items()
    )
