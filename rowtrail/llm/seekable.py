"""Reader and writer for token files in the Zstandard seekable format. All integers are little-endian.

1. One independent frame per document, containing its token IDs as 2- or 4-byte unsigned integers.
2. A skippable index frame containing the index checksum, the token ID width and the document IDs.
3. A skippable seek table containing each frame's compressed size, raw size and checksum, then a footer.

Standard Zstandard tools ignore skippable frames, so they decompress a file to a plain stream of token IDs.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from rowtrail.llm.arrays import sizes_to_offsets

_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_INDEX_HEADER = struct.Struct("<IB")
_FOOTER = struct.Struct("<IBI")
_ENTRY_DTYPE = np.dtype([("compressed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Writes one frame per document to a stream. Call `finish` to append the index and seek table."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._entries = bytearray()
        self._documents = bytearray()

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        raw = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._compress(raw)
        self._stream.write(frame)
        self._entries += struct.pack("<III", len(frame), len(raw), _checksum(raw))
        self._documents += struct.pack("<q?", doc_id or 0, doc_id is None)

    def finish(self) -> None:
        checksum_input = bytes([self._id_bytes]) + self._documents + self._entries
        index = _build_skippable_frame(
            _INDEX_MAGIC,
            _INDEX_HEADER.pack(_checksum(checksum_input), self._id_bytes)
            + self._documents,
        )
        entries = self._entries + struct.pack("<III", len(index), 0, _checksum(b""))
        footer = _FOOTER.pack(
            len(entries) // _ENTRY_DTYPE.itemsize, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            index + _build_skippable_frame(_TABLE_MAGIC, entries + footer)
        )


class FrameReader:
    """Loads the index from the end of a token file, then reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        n_frames, descriptor, magic = _FOOTER.unpack(
            self._read(table_end, _FOOTER.size)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFile("The file does not end in a seek table")
        seek_table = np.frombuffer(
            self._read(
                table_end - n_frames * _ENTRY_DTYPE.itemsize,
                n_frames * _ENTRY_DTYPE.itemsize,
            ),
            _ENTRY_DTYPE,
        )
        self._entries = seek_table[:-1]
        self._places = sizes_to_offsets(seek_table["compressed"])
        index = self._read(self._places[-2], seek_table["compressed"][-1])[
            _SKIPPABLE_HEADER.size :
        ]
        if index[:4] != struct.pack(
            "<I", _checksum(index[4:] + self._entries.tobytes())
        ):
            raise CorruptTokenFile("The index fails its checksum")
        _, self._id_bytes = _INDEX_HEADER.unpack_from(index)
        documents = np.frombuffer(index[_INDEX_HEADER.size :], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["id"].copy(), mask=documents["is_null"].copy()
        )
        self.token_offsets = sizes_to_offsets(self._entries["raw"] // self._id_bytes)

    def ids(self, frame_index: int) -> np.ndarray:
        compressed_size, raw_size, checksum = self._entries[frame_index].item()
        compressed = self._read(self._places[frame_index], compressed_size)
        try:
            raw = (
                zstandard.decompress(compressed)
                if zstandard.frame_content_size(compressed) == raw_size
                else None
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if raw is None or _checksum(raw) != checksum:
            raise CorruptTokenFile(f"Frame {frame_index} fails its checksum")
        return np.frombuffer(raw, f"<u{self._id_bytes}")

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0 or int(offset) + int(size) > self._file.size():
            raise CorruptTokenFile("The file is shorter than its seek table says")
        return self._file.read_at(int(size), int(offset))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
