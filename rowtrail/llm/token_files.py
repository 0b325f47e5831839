"""Store a corpus as compressed token files with random access to individual documents.

A folder contains files in the `seekable` format and a Parquet ``manifest`` that lists them with their
document id ranges. Each task attempt writes uniquely named files, and only those in the manifest are
read, so a failed or retried task cannot corrupt the output. The folder must be on storage accessible to
both Spark and Arrow: a shared disk, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from rowtrail.llm.arrays import sizes_to_offsets, pack_lists, value_offsets
from rowtrail.llm.seekable import FrameReader, FrameWriter
from rowtrail.llm.segments import ENCODING_SLICE_BYTES, SegmentEncoder
from rowtrail.llm.tasks import map_batches, iter_row_slices, sanitize_text
from rowtrail.sources.files import FileSystem
from rowtrail.sources.scratch import materialize

_MANIFEST_SCHEMA = "task int, sequence int, file string, min_id long, max_id long, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the token ids in ``doc_id`` order, and return the manifest.

    ``tokenizer_json`` is a serialized tokenizer from the tokenizers library. It adds no special tokens, and
    special token strings in the input are encoded as plain text. Files roll over once they reach ``file_bytes``.

    A null or empty text produces only ``end_id``. Null ids sort last, rows with the same id are ordered by
    text hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty
    manifest. Raises ``ValueError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    folder = filesystem.absolute(folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise ValueError(f"{folder} holds token files already")
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is not a token id")
    filesystem.make_folder(folder)
    input_df = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text"), col("origin")]
    sorted_df = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(
        _CachedTokenizer(tokenizer_json, end_id)
    )
    write_partition = partial(
        _write_partition,
        folder=folder,
        shared=broadcast_tokenizer,
        file_bytes=file_bytes,
    )
    manifest_df = materialize(map_batches(sorted_df, _MANIFEST_SCHEMA, write_partition))
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("task", "sequence")) - col(
        "n_tokens"
    )
    manifest_df.withColumn("start", start_offset).drop(
        "task", "sequence"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in a folder or, if ``doc_ids`` is given, only the frames of those documents.

    ``start`` is the number of tokens before the document, and ``ids`` holds its ``n_tokens`` ids as
    little-endian unsigned 32-bit integers. A frame checksum mismatch fails the job.
    """
    folder = FileSystem(spark, folder).absolute(folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return map_batches(
        repartitioned_df,
        _DOCUMENT_SCHEMA,
        partial(_read_files, folder=folder, wanted=requested_ids),
    )


class _CachedTokenizer:
    """A tokenizer that is loaded once per worker."""

    def __init__(self, tokenizer_json: str, end_id: int):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._has_usual_pattern = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config.get("normalizer")
                or config["model"].get("dropout")
            )
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        self._definition = tokenizer_json
        self._end_id = end_id
        self.id_bytes = (
            2
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 1 << 16
            else 4
        )

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_row_slices(
                value_offsets(batch["text"]), ENCODING_SLICE_BYTES
            ):
                ids, offsets = self._segments.encode(batch["text"][row_slice])
                doc_tokens = np.split(
                    np.insert(ids, offsets[1:], self._end_id),
                    sizes_to_offsets(np.diff(offsets) + 1)[1:-1],
                )
                yield from zip(
                    batch["doc_id"][row_slice].to_pylist(), doc_tokens, strict=True
                )

    @cached_property
    def _segments(self) -> SegmentEncoder:
        # Spark allocates one core per task, but the tokenizers library uses all cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True

        def encode_batch(texts: list[str]) -> pa.ListArray:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        return SegmentEncoder(encode_batch, self._has_usual_pattern)


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, shared: Broadcast, file_bytes: int
) -> Iterator[list]:
    filesystem, root = _resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    documents = shared.value.documents(batches)
    for file_index, first_doc in enumerate(documents):
        filename = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
        max_id, n_docs, n_tokens = None, 0, 0
        with filesystem.open_output_stream(
            f"{root}/{filename}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, shared.value.id_bytes)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                max_id, n_docs, n_tokens = (
                    max_id if doc_id is None else doc_id,
                    n_docs + 1,
                    n_tokens + len(ids),
                )
                if stream.tell() >= file_bytes:
                    break
            writer.finish()
        yield [
            [value]
            for value in (
                partition_id,
                file_index,
                filename,
                first_doc[0],
                max_id,
                n_docs,
                n_tokens,
            )
        ]


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[tuple]:
    filesystem, root = _resolve_filesystem(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        if wanted is not None and not _may_hold(entry, wanted):
            continue
        with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
            reader = FrameReader(file)
            frames = np.arange(len(reader.doc_ids))
            if wanted is not None:
                frames = frames[
                    pc.is_in(reader.doc_ids, pa.array(wanted)).to_numpy(
                        zero_copy_only=False
                    )
                ]
            starts, sizes = (
                entry["start"] + reader.token_offsets[frames],
                np.diff(reader.token_offsets)[frames],
            )
            for row_slice in iter_row_slices(sizes_to_offsets(sizes)):
                ids = np.concatenate(
                    [reader.ids(frame) for frame in frames[row_slice]], dtype="<u4"
                )
                yield reader.doc_ids.take(frames[row_slice]), starts[row_slice], sizes[
                    row_slice
                ], pack_lists(ids, sizes_to_offsets(sizes[row_slice]))


def _may_hold(entry: dict, wanted: np.ndarray) -> bool:
    if entry["min_id"] is None:
        return False
    return wanted.searchsorted(entry["min_id"]) < wanted.searchsorted(
        entry["max_id"], side="right"
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
