"""Split batches of texts into words and hash them without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtrail.llm.arrays import (
    get_string_buffers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into a shared UTF-8 buffer.

    Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and contains words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace without normalizing them."""
        data, bounds = get_string_buffers(texts)
        return cls._runs(
            data, bounds, (data != ord(" ")) & ~_in_byte_range(data, "\t", "\r")
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words, ignoring case and punctuation."""
        data, bounds = get_string_buffers(pc.utf8_lower(texts))
        is_word_byte = (
            _in_byte_range(data, "a", "z")
            | _in_byte_range(data, "0", "9")
            | (data >= 0x80)
        )
        # Treat U+0080-00BF, U+2000-2BFF and U+3000-303F as non-ASCII whitespace and punctuation.
        lead_offsets = np.flatnonzero((data == 0xE2) | (data == 0xE3))
        separator_offsets = lead_offsets[
            data[lead_offsets + 1] <= np.where(data[lead_offsets] == 0xE2, 0xAF, 0x80)
        ]
        is_word_byte[separator_offsets[:, None] + np.arange(3)] = False
        is_word_byte[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
        return cls._runs(data, bounds, is_word_byte)

    @classmethod
    def _runs(
        cls, data: np.ndarray, bounds: np.ndarray, is_word_byte: np.ndarray
    ) -> Words:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        sizes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(data, bounds, starts, sizes, np.searchsorted(starts, bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.sizes, seed)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of each ``size``-word window that fits within a single text."""
        return concat_ranges(self.first[:-1], (self.counts - size + 1).clip(min=0))

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the code point offsets of words ``first`` through ``last`` in their text. The end is exclusive."""
        byte_offsets = np.array(
            [
                self.bounds[self.text_of[first]],
                self.starts[first],
                self.starts[last] + self.sizes[last],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            self.continuation_bytes, byte_offsets
        )
        return int(start - text_start), int(end - text_start)

    @cached_property
    def continuation_bytes(self) -> np.ndarray:
        """The offsets of the UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def generate_hash_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 40))
        * _GOLDEN_RATIO
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    keys = generate_hash_constants(int(sizes.max(initial=0)) // 8 + 1, seed)
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)] ^ keys[0])
    long_ranges = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_ranges] - 1) >> 3
    range_indices = np.repeat(long_ranges, n_tail_blocks)
    block_indices = concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        uint64_view[starts[range_indices] + 8 * block_indices]
        & _LOW_BYTE_MASKS[(sizes[range_indices] - 8 * block_indices).clip(max=8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix(tail_blocks ^ keys[block_indices]), sizes_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes + sizes.astype(np.uint64) * _GOLDEN_RATIO


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` words in O(log(size)) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
        width += step
    return hashes


def _in_byte_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
