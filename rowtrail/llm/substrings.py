"""Corpus-wide substring deduplication with a count-min sketch prefilter.

Most word windows are unique, and grouping all of them would shuffle several times the corpus size.
Instead, documents are partitioned into blocks and processed in three passes:

1. Sketch each block's windows and merge the results into one count-min sketch (Cormode and
   Muthukrishnan, 2005), which can overestimate a count but never underestimates one.
2. Verify the candidate duplicates by grouping only those windows on their 128-bit fingerprints.
3. Remove the words covered by confirmed duplicate windows.

The sketch must grow with the corpus to stay selective, so it is never collected or broadcast. It is
sharded by fingerprint: a block sends each shard four bytes per distinct window and receives one bit back.
This limits skew: even a passage shared by a third of the corpus reaches its shard only once per block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from rowtrail.llm.arrays import (
    window_coverage_mask,
    sizes_to_offsets,
    pack_lists,
    concat_ranges,
    flag_run_starts,
    sums,
    unpack_lists,
    value_offsets,
)
from rowtrail.llm.tasks import map_groups, iter_row_slices, sanitize_text
from rowtrail.llm.words import Words, generate_hash_constants, hash_windows
from rowtrail.operators.skew import shuffle_partitions

SKETCH_DEPTH = 3
_BLOCKS_PER_SHARD = 4
_ROUTING_SCHEMA = "block int, shard int, n_windows int"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    block_bytes: int = 8 << 20,
    cells_per_window: float = 4,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including repeats within a document, and duplicates are detected on the original input. Each word
    is removed with its trailing whitespace. A task holds about ``block_bytes`` of text at a time, and
    each sketch row has ``cells_per_window`` counters per window. Neither setting affects the result.

    Returns only ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed``, one row per input row.
    Null text becomes an empty string, and text shorter than a window is unchanged. IDs may be null or
    duplicated; a duplicate row counts as another occurrence of its text.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = shuffle_partitions(docs.sparkSession)
    n_bytes = docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    n_blocks = max(n_cores, n_bytes // block_bytes + 1)
    processor = _BlockProcessor(
        window_words, n_shards=max(n_cores, n_blocks // _BLOCKS_PER_SHARD)
    )

    def repartition_by_id(rows: DataFrame, id_col: str) -> DataFrame:
        """Partition directly by ID, since hash partitioning a few large groups would cause skew."""
        return rows.repartitionById(n_partitions, id_col)

    # Derive the block ID from row content so that task retries rebuild identical blocks.
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    rows = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumn("block", block_id)
    blocks = (
        repartition_by_id(rows, "block")
        .groupBy("block", "doc_id", "text")
        .agg(count("*").alias("copies"))
    )

    bitmap_schema = f"{_ROUTING_SCHEMA}, flagged binary"
    merge_fn = partial(_merge_sketches, cells_per_window=cells_per_window)
    sketches = map_groups(
        "block",
        f"{_ROUTING_SCHEMA}, keys binary, twice binary",
        processor.sketch,
        blocks,
    )
    candidate_bitmaps = repartition_by_id(
        map_groups(
            "shard", bitmap_schema, merge_fn, repartition_by_id(sketches, "shard")
        ),
        "block",
    )
    candidates = map_groups(
        "block",
        f"{bitmap_schema}, prints binary, twice binary",
        processor.suspects,
        blocks,
        candidate_bitmaps,
    )
    duplicate_bitmaps = repartition_by_id(
        map_groups(
            "shard",
            bitmap_schema,
            _verify_candidates,
            repartition_by_id(candidates, "shard"),
        ),
        "block",
    )
    output_schema = (
        "doc_id long, text string, n_words long, n_removed long, copies long"
    )
    deduplicated = map_groups(
        "block", output_schema, processor.cut, blocks, duplicate_bitmaps
    )
    return deduplicated.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def estimate_repeats(keys: np.ndarray, twice: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the ``keys`` whose count-min estimate exceeds one. Keys flagged in ``twice`` count double."""
    is_repeated = np.ones(len(keys), bool)
    for multiplier in generate_hash_constants(SKETCH_DEPTH, seed=2) | np.uint64(1):
        cells = (
            (keys * multiplier >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)
        ).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, twice + np.uint32(1))
        is_repeated &= counters[cells] > 1
    return is_repeated


class _BlockWindows:
    """A block's distinct windows, sorted by fingerprint so that their order is the same in every pass."""

    def __init__(self, rows: pa.Table, layout: _BlockProcessor):
        self.texts = rows["text"].combine_chunks()
        is_duplicate_row = rows["copies"].to_numpy() > 1
        hash_halves = [[], []]
        in_duplicate_row = []
        for row_slice in iter_row_slices(value_offsets(self.texts)):
            words = Words.between_spaces(self.texts[row_slice])
            starts = words.window_starts(layout.window_words)
            in_duplicate_row.append(is_duplicate_row[row_slice][words.text_of[starts]])
            for seed, hash_chunks in enumerate(hash_halves):
                hash_chunks.append(
                    hash_windows(words.hashes(seed), layout.window_words)[starts]
                )
        high, low = map(np.concatenate, hash_halves)
        self.order, run_starts = _sort_fingerprints(high, low)
        self.high, self.low = high[self.order[run_starts]], low[self.order[run_starts]]
        self.times = np.diff(run_starts, append=len(high))
        self.twice = (self.times > 1) | np.concatenate(in_duplicate_row)[
            self.order[run_starts]
        ]
        shard_ids = (self.high >> np.uint64(32)) * np.uint64(
            layout.n_shards
        ) >> np.uint64(32)
        self.offsets = np.append(
            np.flatnonzero(flag_run_starts(shard_ids)), len(shard_ids)
        )
        self.shards = shard_ids[self.offsets[:-1]].astype(np.int32)

    def flagged(self, bitmaps: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct windows flagged in the shard bitmaps, and per-bitmap offsets into them."""
        sizes = bitmaps["n_windows"].to_numpy()
        flags = _unpack_flags(bitmaps["flagged"], sizes)
        window_idx = concat_ranges(
            self.offsets[np.searchsorted(self.shards, bitmaps["shard"].to_numpy())],
            sizes,
        )
        return window_idx[flags], sizes_to_offsets(flags)[sizes_to_offsets(sizes)]


@dataclass(frozen=True)
class _BlockProcessor:
    """Implements the three per-block passes: sketching, candidate extraction and duplicate removal."""

    window_words: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> tuple:
        """Build the block's sparse sketch: the 32-bit window keys for each shard, with counts capped at two."""
        block = _BlockWindows(rows, self)
        routing_cols = (
            np.full(len(block.shards), rows["block"][0].as_py()),
            block.shards,
            np.diff(block.offsets),
        )
        return (
            *routing_cols,
            pack_lists(block.low.astype(np.uint32), block.offsets),
            _pack_flags(block.twice, block.offsets),
        )

    def suspects(self, rows: pa.Table, bitmaps: pa.Table) -> tuple:
        block = _BlockWindows(rows, self)
        window_idx, offsets = block.flagged(bitmaps)
        fingerprints = np.stack(
            [block.high[window_idx], block.low[window_idx]], axis=1
        ).ravel()
        passthrough_cols = (column.combine_chunks() for column in bitmaps.columns)
        return (
            *passthrough_cols,
            pack_lists(fingerprints, 2 * offsets),
            _pack_flags(block.twice[window_idx], offsets),
        )

    def cut(self, rows: pa.Table, bitmaps: pa.Table) -> tuple:
        block = _BlockWindows(rows, self)
        window_idx, _ = block.flagged(bitmaps)
        occurrences = block.order[
            concat_ranges(
                sizes_to_offsets(block.times)[window_idx], block.times[window_idx]
            )
        ]
        words = Words.between_spaces(block.texts)
        remove_mask = window_coverage_mask(
            words.window_starts(self.window_words)[occurrences],
            self.window_words,
            len(words),
        )
        doc_ids = rows["doc_id"].combine_chunks()
        copies = rows["copies"].combine_chunks()
        return (
            doc_ids,
            _remove_words(words, remove_mask),
            words.counts,
            sums(remove_mask, words.first),
            copies,
        )


def _merge_sketches(sketches: pa.Table, cells_per_window: float) -> tuple:
    keys, _ = unpack_lists(sketches["keys"], np.uint32)
    repeats_in_block = _unpack_flags(
        sketches["twice"], sketches["n_windows"].to_numpy()
    )
    return _build_block_bitmaps(
        sketches,
        estimate_repeats(
            keys, repeats_in_block, max(1, int(cells_per_window * len(keys)))
        ),
    )


def _verify_candidates(suspects: pa.Table) -> tuple:
    fingerprints, offsets = unpack_lists(suspects["prints"], np.uint64)
    is_repeated = _unpack_flags(suspects["twice"], np.diff(offsets) // 2)
    order, run_starts = _sort_fingerprints(fingerprints[::2], fingerprints[1::2])
    n_blocks = np.diff(run_starts, append=len(order))
    is_repeated[order[np.repeat(n_blocks > 1, n_blocks)]] = True
    flags = _unpack_flags(suspects["flagged"], suspects["n_windows"].to_numpy())
    flags[np.flatnonzero(flags)] = is_repeated
    return _build_block_bitmaps(suspects, flags)


def _build_block_bitmaps(shard_rows: pa.Table, flags: np.ndarray) -> tuple:
    """Build a bitmap for each block with one bit per window sent to this shard, dropping all-zero bitmaps."""
    offsets = sizes_to_offsets(shard_rows["n_windows"].to_numpy())
    routing_cols = [
        shard_rows[name].combine_chunks() for name in ("block", "shard", "n_windows")
    ]
    has_flagged_windows = pa.array(sums(flags, offsets) > 0)
    return tuple(
        column.filter(has_flagged_windows)
        for column in (*routing_cols, _pack_flags(flags, offsets))
    )


def _sort_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the start of each run of equal fingerprints.

    Sorting by the high 64 bits is almost always enough; the low bits are only needed to order collisions.
    """
    order = np.argsort(high)
    is_run_start = flag_run_starts(high[order])
    if (flag_run_starts(low[order]) & ~is_run_start).any():
        order = np.lexsort((low, high))
        is_run_start = flag_run_starts(high[order], low[order])
    return order, np.flatnonzero(is_run_start)


def _pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sizes = np.diff(offsets)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[concat_ranges(8 * byte_offsets[:-1], sizes)] = flags
    return pack_lists(np.packbits(padded), byte_offsets)


def _unpack_flags(bitmaps: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    data, byte_offsets = unpack_lists(bitmaps, np.uint8)
    return np.unpackbits(data).view(bool)[concat_ranges(8 * byte_offsets[:-1], sizes)]


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts with the flagged words and their trailing whitespace removed."""
    stops = np.minimum(
        np.append(words.starts[1:], len(words.data)), words.bounds[words.text_of + 1]
    )
    removed_sizes = (stops - words.starts) * remove_mask
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[remove_mask]] += 1
    deltas[stops[remove_mask]] -= 1
    remaining_data = words.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
    return pack_lists(
        remaining_data,
        words.bounds - sizes_to_offsets(removed_sizes)[words.first],
        pa.large_string(),
    )
