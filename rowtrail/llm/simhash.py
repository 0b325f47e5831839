"""SimHash window fingerprints (Charikar, 2002) and exact search by Hamming distance."""

from __future__ import annotations

import numpy as np

from rowtrail.llm.arrays import sizes_to_offsets, concat_ranges

_N_BLOCKS = 4
_BUCKETS_PER_BLOCK = 1 << 16


class BitCounts:
    """Per-bit prefix sums over 64-bit feature hashes, for windows of up to ``max_width`` features.

    Several counters are packed into each machine word. Overflow into adjacent counters is safe because
    the carries cancel when two prefix sums are subtracted.
    """

    def __init__(self, features: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width)
        bits = np.zeros((len(features) + 1, 64), self._counter)
        bits[1:] = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
        self._running = np.cumsum(bits.view(np.uint64), axis=0)

    def sliding(self, width: int) -> np.ndarray:
        """Return the fingerprint of each sliding window of ``width`` features."""
        return self._majority(
            self._running[width:] - self._running[:-width], width // 2
        )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._majority(
            self._running[stops] - self._running[starts], (stops - starts)[:, None] // 2
        )

    def _majority(self, counts: np.ndarray, threshold: np.ndarray | int) -> np.ndarray:
        return np.packbits(counts.view(self._counter) > threshold).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints within ``radius`` bits of a query using multi-index hashing (Norouzi et al., 2012).

    A matching pair differs by at most ``radius // 4`` bits in at least one of its four 16-bit blocks.
    Each block is indexed under every value within that distance, so a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BUCKETS_PER_BLOCK)) <= radius // _N_BLOCKS
        ).astype(np.uint16)
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            buckets = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(buckets, minlength=_BUCKETS_PER_BLOCK)
            entries = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matches. A pair appears once per matching block."""
        pairs = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hit_idx = np.flatnonzero(is_occupied.take(block))
            buckets = block[hit_idx].astype(np.intp)
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - starts
            query_idx = np.repeat(hit_idx, sizes)
            candidate_idx = entries[concat_ranges(starts, sizes)]
            matches = np.flatnonzero(
                np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints.take(candidate_idx)
                )
                <= self._radius
            )
            pairs.append((query_idx[matches], candidate_idx[matches]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
