"""Detect benchmark items that have leaked into a corpus, verbatim or lightly edited.

An item-length window matches if it contains enough of the item's weighted shingles. An item's anchors are its rarest
shingles, chosen so that the rest cannot reach the threshold alone (prefix filtering; Chaudhuri et al., 2006).
Every match therefore contains an anchor, so checking only windows around anchors equals an exhaustive search.

The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, with one corpus pass per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from rowtrail.llm.arrays import (
    HashLookup,
    sizes_to_offsets,
    concat_ranges,
    flag_run_starts,
)
from rowtrail.llm.tasks import add_computed_columns, iter_row_slices, sanitize_text
from rowtrail.llm.words import Words, hash_windows
from rowtrail.operators.frames import temp_column_name
from rowtrail.sources.scratch import Intermediate, materialize

LEAKS_TYPE = "array<struct<item_id:long,similarity:double,start:int,end:int>>"
BLOCK_BYTES = 4 << 20
# Per-item memory overhead of the index, expressed as the equivalent number of bytes of shingled text.
_BYTES_PER_ITEM = 400
_WINDOW_BATCH_SIZE = 1 << 14
_ROUNDING_TOLERANCE = 1e-12
# Fixed-point scale for the weights used in upper bounds, so that prefix sums are exact.
_WEIGHT_SCALE = 1 << 24
# Maps a shingle size in words to the hashes of all windows of that size.
_Shingles = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a text window to a benchmark item.

    A window matches if it contains at least a ``threshold`` fraction, by weight, of the item's ``shingle_words``-word
    shingles. A shingle's weight is one over the number of items containing it, which downweights template boilerplate.
    """

    shingle_words: int = 5
    threshold: float = 0.8


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the best window for each matching item of ``benchmark_df`` (``item_id``, ``text``).

    Each leak has the ``item_id``, the ``similarity``, and the window's ``start`` and exclusive ``end`` in code
    points. Ties go to the leftmost window. Case, punctuation and whitespace are ignored. Items shorter than
    a shingle must match in full, items without words never match, and duplicate items are counted once.

    A null or empty text, or an empty benchmark, yields no leaks. Each row is searched independently,
    regardless of its id. ``block_bytes`` limits the size of a benchmark block and does not affect the result.
    """
    return _with_leaks(docs_df, "leaks", benchmark_df, rule, block_bytes)


def drop_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, preserving the input schema."""
    leaks_col = temp_column_name()
    return (
        _with_leaks(docs_df, leaks_col, benchmark_df, rule, block_bytes)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs_df: DataFrame,
    leaks_col: str,
    benchmark_df: DataFrame,
    rule: LeakRule,
    block_bytes: int,
) -> DataFrame:
    distinct_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items_df = materialize(
        add_computed_columns(
            distinct_df,
            "shingles array<long>",
            partial(_compute_item_shingles, rule=rule),
        )
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    items_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    shingles_df = items_df.select("block", explode("shingles").alias("shingle"))

    block_leaks_col = temp_column_name()
    checkpoint = None
    result_df = docs_df.withColumn(leaks_col, array().cast(LEAKS_TYPE))
    for block in range(n_blocks):
        if block:
            checkpoint = Intermediate(result_df, replaces=checkpoint)
            result_df = checkpoint.rows
        in_block = col("block") == block
        counts_df = shingles_df.groupBy("shingle").agg(
            count("*").alias("n_items"), bool_or(in_block).alias("is_needed")
        )
        shared_counts = (
            counts_df.filter("is_needed AND n_items > 1")
            .select("shingle", "n_items")
            .collect()
        )
        block_items = items_df.filter(in_block).select("item_id", "text").collect()
        index = docs_df.sparkSession.sparkContext.broadcast(
            ItemIndex(list(map(tuple, block_items)), dict(shared_counts), rule)
        )
        result_df = add_computed_columns(
            result_df,
            f"{block_leaks_col} {LEAKS_TYPE}",
            partial(_search_index, index=index),
        )
        result_df = result_df.withColumn(
            leaks_col, sort_array(concat(leaks_col, block_leaks_col))
        ).drop(block_leaks_col)
    return result_df


class _ShingleIndex(NamedTuple):
    """Inverted index for shingles of one size.

    Shingle ``n`` has fixed-point weight ``units[n]`` and is an anchor for ``items[offsets[n]:offsets[n + 1]]``.
    """

    lookup: HashLookup
    units: np.ndarray
    offsets: np.ndarray
    items: np.ndarray

    def anchors(
        self, positions: np.ndarray, shingle_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of shingle positions and the items they anchor, each sorted by item and position."""
        sizes = self.offsets[shingle_ids + 1] - self.offsets[shingle_ids]
        positions = positions[sizes > 0]
        shingle_ids = shingle_ids[sizes > 0]
        sizes = sizes[sizes > 0]
        for batch in iter_row_slices(sizes_to_offsets(sizes), _WINDOW_BATCH_SIZE):
            items = self.items[
                concat_ranges(self.offsets[shingle_ids[batch]], sizes[batch])
            ]
            order = np.argsort(items, kind="stable")
            yield np.repeat(positions[batch], sizes[batch])[order], items[order]


class ItemIndex:
    """In-memory search index over a block of ``(item_id, text)`` pairs. Each worker builds the lookup tables once."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        items_per_shingle: dict[int, int],
        rule: LeakRule,
    ):
        self._items = items
        self._items_per_shingle = items_per_shingle
        self._rule = rule

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        words = Words.folded(texts)
        get_shingles = cache(partial(hash_windows, words.hashes()))
        best_matches: dict[tuple[int, int], tuple] = {}
        for text_id, item, start, stop in self._candidates(words, get_shingles):
            size = min(self._rule.shingle_words, int(self._words.counts[item]))
            weights = self._weights[item]
            window = (
                get_shingles(size)[start : max(start, stop - size + 1)]
                .view(np.int64)
                .tolist()
            )
            similarity = math.fsum(
                map(weights.get, weights.keys() & window)
            ) / math.fsum(weights.values())
            if (
                similarity
                > best_matches.get(
                    (text_id, item), [self._rule.threshold - _ROUNDING_TOLERANCE]
                )[0]
            ):
                best_matches[text_id, item] = similarity, *words.span(start, stop - 1)
        leaks = [[] for _ in range(len(texts))]
        for (text_id, item), leak in best_matches.items():
            leaks[text_id].append((self._items[item][0], *leak))
        return leaks

    def _candidates(self, words: Words, get_shingles: _Shingles) -> Iterator[list[int]]:
        """Yield the text, item and word range of each candidate for an item's best match, left to right per item."""
        for size, index in self._shelves.items():
            positions, shingle_ids = index.lookup.find(get_shingles(size))
            in_same_text = (
                words.text_of[positions] == words.text_of[positions + size - 1]
            )
            positions = positions[in_same_text]
            shingle_ids = shingle_ids[in_same_text]
            scaled_weights = np.zeros(len(words), np.int64)
            scaled_weights[positions] = index.units[shingle_ids]
            prefix_sums = sizes_to_offsets(scaled_weights)
            for anchors, items in index.anchors(positions, shingle_ids):
                for windows in self._windows_around(words, anchors, items, size):
                    text_id, item, start, stop = windows
                    # A window's weight across all items is an upper bound on its weight for any single item.
                    can_match = (
                        prefix_sums[stop - size + 1] - prefix_sums[start]
                        >= self._needed[item] * _WEIGHT_SCALE
                    )
                    # A window can only outscore the previous one if its last shingle adds weight.
                    can_improve = (start == words.first[text_id]) | (
                        scaled_weights[stop - size] > 0
                    )
                    yield from windows.T[can_match & can_improve].tolist()

    def _windows_around(
        self, words: Words, anchors: np.ndarray, items: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield the text, item, start and stop of the item-length windows that contain an anchor.

        A text shorter than the item is treated as a single window.
        """
        text_ids = words.text_of[anchors]
        widths = self._words.counts[items]
        text_start = words.first[text_ids]
        text_stop = words.first[text_ids + 1]
        min_start = np.maximum(text_start, anchors + size - widths)
        max_start = np.clip(text_stop - widths, text_start, anchors)
        min_start = np.where(
            flag_run_starts(items),
            min_start,
            np.maximum(min_start, np.roll(max_start, 1) + 1),
        )
        counts = max_start - min_start + 1
        for batch in iter_row_slices(sizes_to_offsets(counts), _WINDOW_BATCH_SIZE):
            anchor_ids = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            start = concat_ranges(min_start[batch], counts[batch])
            yield np.stack(
                [
                    text_ids[anchor_ids],
                    items[anchor_ids],
                    start,
                    np.minimum(start + widths[anchor_ids], text_stop[anchor_ids]),
                ]
            )

    @cached_property
    def _words(self) -> Words:
        return Words.folded(pa.array([text for _, text in self._items], pa.string()))

    @cached_property
    def _weights(self) -> list[dict[int, float]]:
        return [
            {
                shingle: 1 / self._items_per_shingle.get(shingle, 1)
                for shingle in shingles
            }
            for shingles in _distinct_shingles(self._words, self._rule.shingle_words)
        ]

    @cached_property
    def _needed(self) -> np.ndarray:
        """Per-item lower bound on the weight of a match, allowing for rounding error."""
        totals = np.array([math.fsum(weights.values()) for weights in self._weights])
        return totals * (self._rule.threshold - 2 * _ROUNDING_TOLERANCE)

    @cached_property
    def _shelves(self) -> dict[int, _ShingleIndex]:
        """Inverted indexes keyed by shingle size. Only items shorter than ``shingle_words`` use a smaller size."""
        entries_by_size: dict[int, list[tuple]] = {}
        for item, (n_words, weights) in enumerate(
            zip(self._words.counts.tolist(), self._weights)
        ):
            if size := min(self._rule.shingle_words, n_words):
                sorted_shingles = sorted(weights, key=weights.get)
                scaled_weights = np.array(
                    [
                        math.ceil(weights[shingle] * _WEIGHT_SCALE)
                        for shingle in sorted_shingles
                    ]
                )
                is_anchor = (
                    np.cumsum(scaled_weights) >= self._needed[item] * _WEIGHT_SCALE
                )
                entries_by_size.setdefault(size, []).append(
                    (
                        sorted_shingles,
                        scaled_weights,
                        is_anchor,
                        np.full(len(scaled_weights), item),
                    )
                )
        indexes = {}
        for size, entries in entries_by_size.items():
            shingles, scaled_weights, is_anchor, items = map(
                np.concatenate, zip(*entries)
            )
            distinct, first_indices, shingle_ids = np.unique(
                shingles.view(np.uint64), return_index=True, return_inverse=True
            )
            offsets = sizes_to_offsets(
                np.bincount(shingle_ids[is_anchor], minlength=len(distinct))
            )
            postings = items[is_anchor][np.argsort(shingle_ids[is_anchor])]
            indexes[size] = _ShingleIndex(
                HashLookup(distinct), scaled_weights[first_indices], offsets, postings
            )
        return indexes


def _search_index(texts: pa.Array, index: Broadcast) -> list:
    return [index.value.search(texts)]


def _compute_item_shingles(texts: pa.Array, rule: LeakRule) -> list:
    return [_distinct_shingles(Words.folded(texts), rule.shingle_words)]


def _distinct_shingles(words: Words, size: int) -> list[list[int]]:
    hashes_by_text = np.split(words.hashes(), words.first[1:-1])
    return [
        np.unique(hash_windows(hashes, min(size, len(hashes))).view(np.int64)).tolist()
        for hashes in hashes_by_text
    ]
