"""Term frequencies for words and stems, using either a fixed term list or feature hashing.

A term is a lowercase word such as ``b"idiot"``, or a stem such as ``b"idiot*"``, which matches all longer
words with that prefix. Stems are truncated at byte offsets, so terms are bytes rather than strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from rowtrail.llm.arrays import (
    HashLookup,
    get_string_buffers,
    sizes_to_offsets,
    parent_indices,
    pack_lists,
    concat_ranges,
    flag_run_starts,
    sums,
)
from rowtrail.llm.logistic import SparseRows
from rowtrail.llm.words import Words, hash_ranges

STEM_BYTES = range(3, 13)
N_BUCKETS = 1 << 18
_WILDCARD = b"*"


class Vocabulary:
    """The distinct words in a batch of texts, deduplicated so that each word's stems are computed only once.

    ``numbers`` maps each word occurrence to its index in ``hashes``. Distinct words are sorted by descending length,
    so those long enough to have a stem of a given size form a leading slice.
    """

    def __init__(self, words: Words):
        hashes, codes = _factorize(words.hashes())
        representatives = np.empty(len(hashes), np.intp)
        ranks = np.empty(len(hashes), np.int32)
        representatives[codes] = np.arange(len(words))
        order = np.argsort(-words.sizes[representatives])
        ranks[order] = np.arange(len(order))
        self.words = words
        self.hashes = hashes[order]
        self.numbers = ranks.take(codes)
        self._starts = words.starts[representatives[order]]
        self._sizes = words.sizes[representatives[order]]
        self._stems: dict[int, np.ndarray] = {}

    def stems(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-byte prefix of each distinct word longer than ``size`` bytes."""
        if size not in self._stems:
            starts = self._starts[: np.count_nonzero(self._sizes > size)]
            self._stems[size] = hash_ranges(
                self.words.data, starts, np.full(len(starts), size), seed=True
            )
        return self._stems[size]


class TermTable:
    """A fixed list of terms. Each word is counted once, under its most specific matching term."""

    def __init__(self, terms: Iterable[bytes]):
        self.terms = sorted(set(terms))
        self.number_of = {term: term_id for term_id, term in enumerate(self.terms)}

    def count(self, vocabulary: Vocabulary) -> SparseRows:
        """Return a sparse document-term count matrix, with entries ordered by text."""
        best_match = np.full(len(vocabulary.hashes), -1)
        words = vocabulary.words
        stem_sizes = sorted(
            {len(term) - 1 for term in self.terms if term.endswith(_WILDCARD)}
        )
        for hashes in (*map(vocabulary.stems, stem_sizes), vocabulary.hashes):
            hits, term_ids = self._lookup.find(hashes)
            best_match[hits] = term_ids
        matched_idx = np.flatnonzero((best_match >= 0).take(vocabulary.numbers))
        flat_idx = (
            words.text_of[matched_idx] * len(self.terms)
            + best_match[vocabulary.numbers[matched_idx]]
        )
        unique_idx, counts = np.unique(flat_idx, return_counts=True)
        return SparseRows(
            *np.divmod(unique_idx, len(self.terms)),
            counts,
            (len(words.counts), len(self.terms)),
        )

    def with_stems(self, counts: SparseRows) -> tuple[SparseRows, np.ndarray]:
        """Expand ``counts`` to all matching terms. Also return each expanded entry's source index in ``counts``."""
        covering_ids, offsets = self._covering
        sizes = np.diff(offsets)[counts.columns]
        source_idx = np.repeat(np.arange(len(sizes)), sizes)
        columns = covering_ids[concat_ranges(offsets[counts.columns], sizes)]
        return (
            SparseRows(
                counts.rows[source_idx],
                columns,
                counts.values[source_idx],
                counts.shape,
            ),
            source_idx,
        )

    def members(self, lexicon: Iterable[bytes]) -> np.ndarray:
        """Return a mask of the terms that are in ``lexicon`` or match one of its stems."""
        covering_ids, offsets = self._covering
        return (
            sums(
                np.isin(covering_ids, [self.number_of[term] for term in lexicon]),
                offsets,
            )
            > 0
        )

    @cached_property
    def _covering(self) -> tuple[np.ndarray, np.ndarray]:
        """The IDs of each term and its matching stems in the table, as a flat array with per-term offsets."""
        prefix_sets = [{term, *_stems(term)} for term in self.terms]
        term_ids = [
            sorted(map(self.number_of.get, prefixes & self.number_of.keys()))
            for prefixes in prefix_sets
        ]
        return np.concatenate(term_ids), sizes_to_offsets(
            np.array(list(map(len, term_ids)))
        )

    @cached_property
    def _lookup(self) -> HashLookup:
        data, offsets = get_string_buffers(pa.array(self.terms, pa.binary()))
        is_stem = data[offsets[1:] - 1] == ord(_WILDCARD)
        word_hashes, stem_hashes = (
            hash_ranges(data, offsets[:-1], np.diff(offsets) - is_stem, seed)
            for seed in (False, True)
        )
        return HashLookup(np.where(is_stem, stem_hashes, word_hashes))


class HashedTerms:
    """Word and stem counts for a batch of texts, hashed into `N_BUCKETS` buckets.

    ``buckets`` holds one array per stem size, followed by one for whole words, all in vocabulary order.
    """

    def __init__(self, vocabulary: Vocabulary):
        term_hashes = *map(vocabulary.stems, STEM_BYTES), vocabulary.hashes
        self.buckets = [
            (hashes & (N_BUCKETS - 1)).astype(np.int32) for hashes in term_hashes
        ]
        self.numbers = vocabulary.numbers
        self.n_words = vocabulary.words.counts

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes for array in (*self.buckets, self.numbers, self.n_words)
        )

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's counts with the per-bucket ``weights``."""
        word_scores = weights.take(self.buckets[-1])
        for buckets in self.buckets[:-1]:
            word_scores[: len(buckets)] += weights.take(buckets)
        return _segment_sums(word_scores.take(self.numbers), self.n_words)


class TermTree:
    """A prefix tree over several `HashedTerms` batches. Slower to build, but smaller and faster to score.

    A stem's parent is the next shorter stem, and a word's parent is its longest stem. Each stem is therefore scored
    once for all its words and each word once for all texts. A text stores one entry per distinct word.
    """

    def __init__(self, batches: Sequence[HashedTerms]):
        # Each batch's distinct words start at the root (node 0) and descend level by level to their leaf nodes.
        word_nodes = [np.zeros(len(batch.buckets[-1]), np.int64) for batch in batches]
        self._levels, self._n_nodes = [], 1
        for level in zip(*(batch.buckets for batch in batches)):
            edges = [
                nodes[: len(buckets)] * N_BUCKETS + buckets
                for nodes, buckets in zip(word_nodes, level)
            ]
            unique_edges, codes = _factorize(np.concatenate(edges))
            for nodes, children in zip(
                word_nodes, _split_by_sizes(codes, map(len, edges))
            ):
                nodes[: len(children)] = self._n_nodes + children
            parents, buckets = (
                column.astype(np.int32) for column in np.divmod(unique_edges, N_BUCKETS)
            )
            self._levels.append(
                (
                    slice(self._n_nodes, self._n_nodes + len(unique_edges)),
                    parents,
                    buckets,
                )
            )
            self._n_nodes += len(unique_edges)
        self._parts = [
            self._counted(nodes.take(batch.numbers), batch.n_words)
            for nodes, batch in zip(word_nodes, batches)
        ]

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's counts with the per-bucket ``weights``."""
        node_scores = np.zeros(self._n_nodes)
        for level, parents, buckets in self._levels:
            np.add(
                node_scores.take(parents), weights.take(buckets), out=node_scores[level]
            )
        return np.concatenate(
            [
                _segment_sums(node_scores.take(nodes) * counts, sizes)
                for nodes, counts, sizes in self._parts
            ]
        )

    def by_bucket(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each bucket's counts with the per-text ``weights``."""
        node_totals = np.zeros(self._n_nodes)
        bucket_totals = np.zeros(N_BUCKETS)
        weights_by_batch = _split_by_sizes(
            weights, (len(sizes) for _, _, sizes in self._parts)
        )
        for (nodes, counts, sizes), batch_weights in zip(self._parts, weights_by_batch):
            np.add.at(node_totals, nodes, np.repeat(batch_weights, sizes) * counts)
        for level, parents, buckets in reversed(self._levels):
            np.add.at(node_totals[: level.start], parents, node_totals[level])
            np.add.at(bucket_totals, buckets, node_totals[level])
        return bucket_totals

    def _counted(
        self, nodes: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct nodes, their occurrence counts and the number of distinct nodes per text.

        Nodes are ordered by first occurrence within a text, so the order is independent of other texts.
        """
        unique_keys, codes = _factorize(parent_indices(n_words) * self._n_nodes + nodes)
        (text_idx, nodes), counts = np.divmod(unique_keys, self._n_nodes), np.bincount(
            codes
        )
        count_dtype = np.min_scalar_type(counts.max(initial=0))
        return (
            nodes.astype(np.int32),
            counts.astype(count_dtype),
            np.bincount(text_idx, minlength=len(n_words)),
        )


def term_statistics(
    words: Words, is_positive: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Compute frequency statistics for every word and stem in a batch of texts.

    Returns the terms, their document frequencies, their document frequencies among texts flagged in
    ``is_positive``, and their occurrence counts in those texts.
    """
    forms = [
        (
            hash_ranges(words.data, words.starts[word_idx], sizes, is_stem),
            word_idx,
            sizes,
            np.full(len(sizes), is_stem),
        )
        for word_idx, sizes, is_stem in _iter_word_forms(words, STEM_BYTES)
    ]
    hashes, word_idx, sizes, is_stem = map(np.concatenate, zip(*forms))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = words.text_of[word_idx[order]]
    run_offsets = np.append(np.flatnonzero(flag_run_starts(hashes)), len(order))
    is_first_in_text = flag_run_starts(hashes, text_idx)
    in_positive_text = is_positive[text_idx]

    representatives = order[run_offsets[:-1]]
    lengths = sizes[representatives] + is_stem[representatives]
    term_bytes = words.data[
        concat_ranges(words.starts[word_idx[representatives]], lengths)
    ]
    offsets = sizes_to_offsets(lengths)
    term_bytes[offsets[1:][is_stem[representatives]] - 1] = ord(_WILDCARD)
    count_masks = (
        is_first_in_text,
        is_first_in_text & in_positive_text,
        in_positive_text,
    )
    return pack_lists(term_bytes, offsets), *(
        sums(mask, run_offsets) for mask in count_masks
    )


def prune_redundant_stems(term_counts: Mapping[bytes, int]) -> list[bytes]:
    """Return the sorted terms, dropping stems whose occurrences all come from a single longer term.

    There is no evidence that such a stem generalizes beyond that term.
    """
    redundant_stems = {
        stem
        for term, count in term_counts.items()
        for stem in _stems(term)
        if term_counts.get(stem) == count
    }
    return sorted(term_counts.keys() - redundant_stems)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in first-seen order and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _split_by_sizes(values: np.ndarray, sizes: Iterable[int]) -> list[np.ndarray]:
    return np.split(values, np.cumsum(list(sizes))[:-1])


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment separately so that rounding does not depend on other segments. Empty segments sum to 0."""
    totals = np.zeros(len(sizes))
    non_empty = np.flatnonzero(sizes)
    totals[non_empty] = np.add.reduceat(values, sizes_to_offsets(sizes)[non_empty])
    return totals


def _stems(term: bytes) -> list[bytes]:
    return [
        term[:size] + _WILDCARD for size in range(len(term.removesuffix(_WILDCARD)))
    ]


def _iter_word_forms(
    words: Words, stem_sizes: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (word indices, byte lengths, is_stem) for each stem size, shortest first, and then for whole words."""
    word_idx = np.arange(len(words))
    for size in stem_sizes:
        word_idx = word_idx[words.sizes[word_idx] > size]
        yield word_idx, np.full(len(word_idx), size), True
    yield np.arange(len(words)), words.sizes, False
