"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rowtrail.llm.arrays import (
    get_string_buffers,
    to_list_array,
    sizes_to_offsets,
    pack_lists,
    sums,
    value_offsets,
)
from rowtrail.llm.merging import BatchPairMerger
from rowtrail.llm.segments import ENCODING_SLICE_BYTES, SPLIT_PATTERN, SegmentEncoder
from rowtrail.llm.tasks import add_computed_columns


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file with one base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


class BytePairCodec:
    """Encodes and decodes columns using a vocabulary that is broadcast once. No shuffle is required.

    ``ranks`` must contain all 256 single-byte tokens. Each match of ``pattern`` is encoded separately, and there
    are no special tokens. Rows are processed independently, so null or duplicate document ids have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(dict(ranks), pattern)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full text. Null or empty text yields an empty array."""
        broadcast_vocab = self._vocabulary
        return add_computed_columns(
            docs,
            "ids array<int>",
            lambda texts: [broadcast_vocab.value.encode(texts)],
            None,
            ENCODING_SLICE_BYTES,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column: empty if ``ids`` is null, null if any id is unknown."""
        broadcast_vocab = self._vocabulary
        return add_computed_columns(
            df,
            "decoded binary",
            lambda ids: [broadcast_vocab.value.decode(ids)],
            col("ids"),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> tuple:
            ids = broadcast_vocab.value.encode(texts)
            return ids, broadcast_vocab.value.decode(ids)

        return add_computed_columns(
            docs,
            "ids array<int>, decoded binary",
            encode_and_decode,
            None,
            ENCODING_SLICE_BYTES,
        )


class Vocabulary:
    """Executor-side implementation of `BytePairCodec`. Its lookup tables and cache are built once per worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(*self._encoder.encode(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._tokens) - 2)
        )
        tokens = self._tokens.take(ids + 1)
        list_offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, byte_offsets = get_string_buffers(tokens)
        has_unknown_id = (
            sums(tokens.is_null().to_numpy(zero_copy_only=False), list_offsets) > 0
        )
        return pack_lists(data, byte_offsets[list_offsets]).take(
            pa.array(range(len(id_lists)), pa.int64(), mask=has_unknown_id)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes in id order, with a null sentinel at each end for out-of-range ids."""
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(-1, max(tokens_by_rank) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _encoder(self) -> SegmentEncoder:
        # Unlike Python's regex engines, the one in tokenizers uses the same Unicode version as tiktoken.
        pre_tokenize = Split(
            Regex(self._pattern), "removed", invert=True
        ).pre_tokenize_str
        merger = BatchPairMerger(self._ranks)

        def encode_segments(segments: list[str]) -> pa.ListArray:
            pieces = pa.array(
                [[piece for piece, _ in pre_tokenize(segment)] for segment in segments],
                pa.list_(pa.binary()),
            )
            ids = merger.merge(pieces.flatten())
            return to_list_array(
                ids.flatten(), value_offsets(ids)[value_offsets(pieces)]
            )

        return SegmentEncoder(encode_segments, may_cut=self._pattern == SPLIT_PATTERN)
