"""Text quality heuristics: word and repetition counts, and compression ratio thresholds.

Prose of a given length compresses to a narrow range of ratios in any language. A much lower ratio indicates
repetitive text; a much higher one indicates encoded or random data. Short texts compress less, so the thresholds
depend on length. Chunks are checked too, since the two defects can cancel out over a whole document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from rowtrail.llm.arrays import window_coverage_mask, sums
from rowtrail.llm.tasks import add_computed_columns
from rowtrail.llm.words import Words, hash_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
COMPRESSION_LEVEL = 3


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-raw size ratios for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    low: float
    high: float


# Wide enough for Cyrillic prose, which compresses best, and for Chinese, which compresses least.
PROSE_BANDS = (
    CompressionBand(0, 0.40, math.inf),
    CompressionBand(256, 0.35, 1.00),
    CompressionBand(512, 0.31, 0.87),
    CompressionBand(1024, 0.28, 0.75),
    CompressionBand(2048, 0.25, 0.70),
    CompressionBand(4096, 0.22, 0.65),
    CompressionBand(16384, 0.18, 0.59),
    CompressionBand(65536, 0.15, 0.55),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word and repetition counts for each text, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters that are in `SYMBOLS`;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    All counts are 0 for a null or empty text. Rows are processed independently, regardless of id.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return add_computed_columns(docs, schema, _compute_text_counts)


def compression_verdicts(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    max_bad_chunks: float = 0.3,
) -> DataFrame:
    """Add ``compression_verdict``: ``repetitive``, ``incompressible``, ``empty`` or ``ok``.

    A text fails if its ``compression_ratio`` is outside the band for its length, or if the fraction of its
    ``n_chunks`` outside the band for ``chunk_bytes`` exceeds ``max_bad_chunks``. Those chunks are
    counted in ``n_repetitive_chunks`` and ``n_incompressible_chunks``. Band limits are inclusive. The last
    chunk overlaps the previous one so that it is full size, and a text shorter than one chunk has no chunks.

    A null or empty text is ``empty`` and has a null ratio. Rows are processed independently, regardless of id.
    """
    bands = sorted(bands)
    if not bands or bands[0].from_bytes > 0 or chunk_bytes < 1:
        raise ValueError(
            "The bands must begin at 0 bytes, and chunks need at least one byte"
        )
    schema = "n_bytes long, compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
    chunk_band = max(band for band in bands if band.from_bytes <= chunk_bytes)
    with_metrics = add_computed_columns(
        docs, schema, partial(_compress, chunk_bytes=chunk_bytes, band=chunk_band)
    )
    ratio, n_repetitive, n_incompressible = map(
        col, ("compression_ratio", "n_repetitive_chunks", "n_incompressible_chunks")
    )
    verdict = (
        when(ratio.isNull(), "empty")
        .when(ratio < _get_band_limit(bands, "low"), "repetitive")
        .when(ratio > _get_band_limit(bands, "high"), "incompressible")
        .when(n_repetitive + n_incompressible <= max_bad_chunks * col("n_chunks"), "ok")
        .when(n_repetitive >= n_incompressible, "repetitive")
        .otherwise("incompressible")
    )
    return with_metrics.withColumn("compression_verdict", verdict)


def _get_band_limit(bands: Sequence[CompressionBand], bound: str) -> Column:
    return coalesce(
        *(
            when(col("n_bytes") >= band.from_bytes, getattr(band, bound))
            for band in reversed(bands)
        )
    )


def _compute_text_counts(texts: pa.Array) -> tuple:
    words = Words.between_spaces(texts)
    word_chars = sums(words.sizes, words.first) - np.diff(
        np.searchsorted(words.continuation_bytes, words.bounds)
    )
    n_symbols, n_dup_lines = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_dup_lines.append(len(lines) - len(set(lines)))
        n_symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
    starts = words.window_starts(REPEAT_WORDS)
    ngram_keys = hash_windows(words.hashes(), REPEAT_WORDS)[starts] + words.text_of[
        starts
    ].astype(np.uint64)
    _, ngram_indices, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = window_coverage_mask(
        starts[ngram_counts[ngram_indices] > 1], REPEAT_WORDS, len(words)
    )
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        sums(is_repeated, words.first),
    )


def _compress(texts: pa.Array, chunk_bytes: int, band: CompressionBand) -> list:
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, write_content_size=False
    ).compress
    rows = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        chunk_ratios = [
            len(compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ]
        n_repetitive = sum(ratio < band.low for ratio in chunk_ratios)
        n_incompressible = sum(ratio > band.high for ratio in chunk_ratios)
        rows.append(
            (
                len(text),
                len(compress(text)) / len(text) if text else None,
                len(chunk_ratios),
                n_repetitive,
                n_incompressible,
            )
        )
    return list(zip(*rows))
