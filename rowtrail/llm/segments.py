"""Tokenization with a segment cache, to avoid re-encoding repeated text.

The standard byte-level pre-tokenizer pattern always splits before a space followed by non-whitespace, and
between an ASCII letter or digit and a following non-alphanumeric ASCII character. Splitting at these points
gives segments, mostly single words, that can be encoded independently. Most are already in a worker's cache.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rowtrail.llm.arrays import get_string_buffers, pack_lists, value_offsets

# Matches contractions, then words, numbers and symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ENCODING_SLICE_BYTES = 2 << 20

_CACHE_BYTES = 16 << 20
_SEGMENTS_PER_CALL = 8192
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# Bytes that cannot be the first byte of a UTF-8 whitespace character.
_IS_NON_SPACE_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class SegmentEncoder:
    """Wraps ``encode_batch``, which maps strings to token IDs, with a size-bounded segment cache."""

    def __init__(
        self, encode_batch: Callable[[list[str]], pa.ListArray], may_cut: bool
    ):
        self._encode_all = encode_batch
        self._may_cut = may_cut
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and each text's offset into them."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[1:])
            is_boundary[spaces[_IS_NON_SPACE_START[data[spaces + 1]]]] = True
            is_alphanumeric = _IS_ALPHANUMERIC[data]
            is_boundary[1:-1] |= (
                is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
            )
        segment_offsets = np.flatnonzero(is_boundary)
        token_ids = self._look_up(pack_lists(data, segment_offsets, pa.large_string()))
        return (
            token_ids.flatten().to_numpy(),
            value_offsets(token_ids)[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        """Return each segment's token IDs, encoding only cache misses.

        Dictionary encoding assigns indices in first-seen order, so cached segments keep their indices.
        """
        n_cached = len(self._segments)
        dict_array = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        self._segments, indices = (
            dict_array.dictionary,
            dict_array.indices[n_cached:].to_numpy(),
        )
        uncached = self._segments[n_cached:]
        batches = (
            uncached.slice(start, _SEGMENTS_PER_CALL).to_pylist()
            for start in range(0, len(uncached), _SEGMENTS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_all, batches)])
        previous_counts, self._uses = self._uses, np.bincount(
            indices, minlength=len(self._segments)
        )
        self._uses[:n_cached] += previous_counts
        token_ids = self._ids.take(indices)
        while self._segments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            most_frequent = np.argsort(-self._uses)[: len(self._uses) // 2]
            self._segments, self._ids = self._segments.take(
                most_frequent
            ), self._ids.take(most_frequent)
            self._uses = self._uses[most_frequent] // 2
        return token_ids
