"""Utilities for ragged arrays: variable-length lists stored as a flat array plus start offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def window_coverage_mask(
    starts: np.ndarray, window_size: int, length: int
) -> np.ndarray:
    """Return a mask of the positions covered by windows beginning at ``starts``, which must be distinct."""
    deltas = np.zeros(length + window_size, np.int32)
    deltas[starts] += 1
    deltas[starts + window_size] -= 1
    return np.cumsum(deltas[:length]) > 0


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow string, binary or list array."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    if not len(values):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string bytes and the offsets into that view."""
    offsets = value_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_lists(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Pack the raw bytes of each list into a single binary or string value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unpack_lists(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_lists` into flat values and offsets."""
    data, offsets = get_string_buffers(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashLookup:
    """Looks up the positions of 64-bit hashes in a fixed array. A small prefix filter rejects most misses early."""

    _SHIFT = np.uint64(46)

    def __init__(self, known: np.ndarray):
        self._order = np.argsort(known)
        self._sorted = known[self._order]
        self._may_hold = np.zeros(1 << (64 - int(self._SHIFT)), bool)
        self._may_hold[known >> self._SHIFT] = True

    def __len__(self) -> int:
        return len(self._order)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their positions in the ``known`` array."""
        candidate_indices = np.flatnonzero(
            self._may_hold[(hashes >> self._SHIFT).view(np.int64)]
        )
        sorted_positions = np.searchsorted(
            self._sorted, hashes[candidate_indices]
        ).clip(max=len(self) - 1)
        is_match = self._sorted[sorted_positions] == hashes[candidate_indices]
        return candidate_indices[is_match], self._order[sorted_positions[is_match]]
