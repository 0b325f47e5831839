import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from rowtrail.llm.queries import TOKENIZER_FILE, token_files
from rowtrail.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from rowtrail.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset

DOCUMENTS = {4: [1, 2, 3], 9: list(range(500)), None: [7]}


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_encodings(texts, end_id, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def make_small_token_file():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, id_bytes=2)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue().to_pybytes()


def contents(file_bytes):
    reader = FrameReader(pa.BufferReader(bytes(file_bytes)))
    return {
        doc_id: reader.ids(frame).tolist()
        for frame, doc_id in enumerate(reader.doc_ids.to_pylist())
    }


def test_standard_zstd_decompressor_returns_token_ids():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(make_small_token_file()), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in DOCUMENTS.values() for token in ids
    ]
    assert contents(make_small_token_file()) == DOCUMENTS


def test_corrupt_file_never_returns_wrong_ids():
    # Corrupt each byte in turn.
    for offset in range(len(make_small_token_file())):
        corrupted = bytearray(make_small_token_file())
        corrupted[offset] ^= 0x41
        try:
            assert contents(corrupted) == DOCUMENTS
        except CorruptTokenFile:
            continue
    for truncated in (make_small_token_file()[:-1], make_small_token_file()[40:], b""):
        with pytest.raises(CorruptTokenFile):
            contents(truncated)


def test_job_output_matches_reference_tokenizer(spark, mixed_dir, mixed_rows):
    rows = token_files(spark, mixed_dir).orderBy("start").collect()
    doc_ids, texts = zip(*mixed_rows)
    expected = [
        (doc_id, len(ids) // 4, zlib.crc32(ids))
        for doc_id, ids in zip(doc_ids, reference_encodings(texts, 2))
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_reads_only_requested_documents(spark, tmp_path, name):
    texts = [f"{generate_text(40, n)}  <|endoftext|> \n It's" for n in range(60)]
    token_dir = tmp_path / "token files"
    docs_df = documents(spark, list(enumerate(texts)), "origin", "ids")
    manifest = write_token_files(
        docs_df,
        str(token_dir),
        read_tokenizer_definition(name),
        end_id=70_000,
        file_bytes=2000,
    ).collect()
    assert len(manifest) > 3
    # Corrupt the first frame of every file that does not start with a requested document.
    for entry in (entry for entry in manifest if entry.min_id not in (3, 44)):
        with open(token_dir / entry.file, "r+b") as file:
            file.write(b"damaged")
    expected = reference_encodings(texts, 70_000, name)
    result_df = read_token_files(spark, str(token_dir), [44, 3, 1000]).select(
        "doc_id", "start", "ids"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, sum(map(len, expected[:n])) // 4, expected[n]) for n in (3, 44)
    )


def test_ignores_failed_attempt_files_and_rejects_completed_output_dir(spark, tmp_path):
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(make_small_token_file())
    docs_df = documents(spark, [(1, None)])
    write_token_files(docs_df, str(tmp_path), read_tokenizer_definition(), end_id=2)
    assert to_multiset(read_token_files(spark, str(tmp_path))) == to_multiset(
        [(1, 0, 1, b"\2\0\0\0")]
    )
    with pytest.raises(ValueError, match="already"):
        write_token_files(docs_df, str(tmp_path), read_tokenizer_definition(), end_id=2)


def test_empty_table(spark, no_documents_dir):
    assert token_files(spark, no_documents_dir).collect() == []
