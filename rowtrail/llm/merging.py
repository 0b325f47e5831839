"""Byte-pair encoding (BPE) merges: repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties.

A segment tree has one leaf per byte position of a piece. The leaf of an active token stores
``rank * width + position`` for its pair with the next token, so the root identifies the next merge. Each merge
updates three leaves, so a piece of n bytes takes O(n log n) steps. A piece already in the vocabulary is not split.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtrail.llm.arrays import (
    HashLookup,
    get_string_buffers,
    to_list_array,
    sizes_to_offsets,
)
from rowtrail.llm.words import mix

_NO_PAIR = sys.maxsize
_TREE_WIDTHS = (8, 16, 32)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_priority(position: int) -> int:
        right_pos = next_pos[position]
        rank = (
            ranks.get(piece[position : next_pos[right_pos]])
            if right_pos < size
            else None
        )
        return _NO_PAIR if rank is None else rank * size + position

    def update_tree(position: int, priority: int) -> None:
        node = size + position
        while node and tree[node] != priority:
            tree[node] = priority
            if tree[node ^ 1] < priority:
                priority = tree[node ^ 1]
            node >>= 1

    tree = [_NO_PAIR] * size + [get_pair_priority(position) for position in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while size and tree[1] != _NO_PAIR:
        left = tree[1] % size
        right = next_pos[left]
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        update_tree(right, _NO_PAIR)
        if left:
            update_tree(prev_pos[left], get_pair_priority(prev_pos[left]))
        update_tree(left, get_pair_priority(left))

    ids, position = [], 0
    while position < size:
        ids.append(ranks[piece[position : next_pos[position]]])
        position = next_pos[position]
    return ids


class BatchPairMerger:
    """Vectorized `merge_pairs`. The segment trees of short pieces are rows of one array and are updated together."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(ranks, pa.binary())
        self._token_ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], token)
            for token in ranks
            for i in range(1, len(token))
        )
        pairs = [
            [ranks[part] for part in parts]
            for parts in splits
            if parts[0] in ranks and parts[1] in ranks
        ]
        left, right, self._pair_ranks = np.array(pairs, np.int64).reshape(-1, 3).T
        self._pairs = HashLookup(_hash_pairs(left, right))

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece."""
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        bucket = np.where(
            vocab_idx < 0,
            np.searchsorted(_TREE_WIDTHS, pc.binary_length(pieces).to_numpy()),
            -1,
        )
        vocab_ids = self._token_ids[vocab_idx[vocab_idx >= 0]]
        short_ids = (
            self._merge_together(pieces.filter(bucket == n), width)
            for n, width in enumerate(_TREE_WIDTHS)
        )
        long_ids = [
            merge_pairs(piece, self._ranks)
            for piece in pieces.filter(bucket == len(_TREE_WIDTHS)).to_pylist()
        ]
        ids_by_bucket = [
            to_list_array(vocab_ids, np.arange(len(vocab_ids) + 1)),
            *short_ids,
            pa.array(long_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(ids_by_bucket).take(
            np.argsort(np.argsort(bucket, kind="stable"))
        )

    def _merge_together(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        """Merge a batch of pieces using ``2 * width`` cells per piece in each array. Inactive cells have id -1."""
        data, offsets = get_string_buffers(pieces)
        id_matrix = np.full((len(pieces), 2 * width), -1)
        id_matrix[np.arange(2 * width) < np.diff(offsets)[:, None]] = self._byte_ids[
            data
        ]
        ids = id_matrix.ravel()
        flat_indices = np.arange(id_matrix.size)
        next_pos = flat_indices + 1
        prev_pos = flat_indices - 1

        def get_pair_priorities(indices: np.ndarray) -> np.ndarray:
            found, pair_indices = self._pairs.find(
                _hash_pairs(ids[indices], ids[next_pos[indices]])
            )
            priorities = np.full(len(indices), _NO_PAIR)
            priorities[found] = (
                self._pair_ranks[pair_indices] * width + indices[found] % width
            )
            return priorities

        def update_trees(indices: np.ndarray, priorities: np.ndarray | int) -> None:
            position = indices % width
            row_offset = indices - position
            node = position + width
            for _ in range(width.bit_length()):
                flat_trees[row_offset + node] = priorities
                priorities = np.minimum(priorities, flat_trees[row_offset + (node ^ 1)])
                node >>= 1

        trees = np.full(id_matrix.shape, _NO_PAIR)
        active_indices = np.flatnonzero(ids >= 0)
        flat_trees = trees.ravel()
        flat_trees[active_indices + width] = get_pair_priorities(active_indices)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        row_offsets = flat_indices[:: 2 * width]
        while len(row_offsets := row_offsets[flat_trees[row_offsets + 1] != _NO_PAIR]):
            rank, position = np.divmod(flat_trees[row_offsets + 1], width)
            left = row_offsets + position
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            update_trees(right, _NO_PAIR)
            for changed in (prev_pos[left[position > 0]], left):
                update_trees(changed, get_pair_priorities(changed))
        return to_list_array(
            ids[ids >= 0].astype(np.int32),
            sizes_to_offsets((id_matrix >= 0).sum(axis=1)),
        )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of token ids. Distinct pairs never collide because `mix` is a bijection."""
    return mix((left << 32 | right & 0xFFFFFFFF).view(np.uint64))
