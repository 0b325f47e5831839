"""MinHash LSH banding and sequential Bayesian candidate verification (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtrail.llm.arrays import sizes_to_offsets, concat_ranges, flag_run_starts, sums
from rowtrail.llm.words import Words, generate_hash_constants, hash_windows, mix

BATCH_HASHES = 32
N_BATCHES = 8


@dataclass(frozen=True)
class MinHash:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The false negative rate is about ``miss_probability`` at the threshold and far lower above it. Half of that
    error budget sets the number of bands and the other half goes to pruning. There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    rows_per_band: int = 7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the miss probability lie between 0 and 1, and a shingle has a word"
            )

    @cached_property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.rows_per_band))
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        With a uniform prior and m matches among n hashes, the similarity has posterior Beta(m + 1, n - m + 1).
        Its mass above the threshold t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        t = self.threshold
        error_bound = self.miss_probability / 2 / N_BATCHES
        min_matches = []
        for trials in range(
            BATCH_HASHES + 1, N_BATCHES * BATCH_HASHES + 2, BATCH_HASHES
        ):
            cdf = accumulate(
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(trials)
            )
            min_matches.append(sum(probability < error_bound for probability in cdf))
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
        words yields a single shingle, and a text with no words yields none.
        """
        words = Words.between_spaces(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        sizes = np.minimum(
            words.counts, (words.counts - self.shingle_words + 1).clip(min=1)
        )
        offsets = sizes_to_offsets(sizes)
        shingles = np.empty(offsets[-1], np.uint64)
        lengths = words.counts.clip(max=self.shingle_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            text_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(words.first[text_indices], sizes[text_indices])
            shingles[concat_ranges(offsets[text_indices], sizes[text_indices])] = (
                hash_windows(word_hashes, length)[starts]
            )
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = flag_run_starts(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys for each non-empty shingle set."""
        n_hashes = self.n_bands * self.rows_per_band
        mixed = mix(
            _compute_signatures(shingles, offsets, n_hashes, seed=3)
            + generate_hash_constants(n_hashes, seed=4)
        )
        return (
            mixed.reshape(-1, self.n_bands, self.rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return 8-bit MinHash signatures. Reusing the banding hashes would overestimate candidate similarity.

        Different minima occasionally collide on the same byte, which can only make pruning more conservative.
        """
        return mix(
            _compute_signatures(shingles, offsets, N_BATCHES * BATCH_HASHES, seed=5)
        ).astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune ``candidates`` against ``query_idx`` batch by batch and return the rest, most similar first."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            hash_slice = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
            matches += (
                signatures[candidates, hash_slice] == signatures[query_idx, hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def links(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        query_idx: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to the set at ``query_idx`` meets the threshold."""
        query_set = shingles[offsets[query_idx] : offsets[query_idx + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_sets = shingles[concat_ranges(offsets[candidates], sizes)]
        n_common = sums(
            query_set.take(query_set.searchsorted(candidate_sets), mode="clip")
            == candidate_sets,
            sizes_to_offsets(sizes),
        )
        return candidates[
            n_common * self._ratio.denominator
            >= (len(query_set) + sizes - n_common) * self._ratio.numerator
        ]

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute the minimum of each non-empty set under each of ``n_hashes`` permutations of the odd 32-bit integers."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
    minima = np.empty((n_hashes, len(starts)), np.uint32)
    permuted = np.empty_like(odd_hashes)
    for row, multiplier in zip(
        minima, generate_hash_constants(n_hashes, seed).astype(np.uint32) | np.uint32(1)
    ):
        np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts, out=row
        )
    return minima.T.astype(np.uint64, order="C")
