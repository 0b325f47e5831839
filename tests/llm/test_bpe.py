import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtrail.llm import segments
from rowtrail.llm.bpe import BytePairCodec, Vocabulary, parse_ranks
from rowtrail.llm.merging import BatchPairMerger, merge_pairs
from rowtrail.llm.queries import RANKS_FILE, bpe_round_trip
from rowtrail.llm.segments import SPLIT_PATTERN
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset

RANKS = parse_ranks(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes())
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
VOCABULARY = Vocabulary(RANKS)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ast'1é漢😀.  \n\t\x1c\x85\xa0\u2003\u3000“", max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tiktoken(texts):
    token_ids = VOCABULARY.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert VOCABULARY.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_code_point_classification_matches_tiktoken():
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    actual = Vocabulary(RANKS).encode(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, token_ids in zip(texts, actual)
        if token_ids != REFERENCE_ENCODING.encode_ordinary(text)
    ]


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert merge_pairs(b"aaa", BYTE_RANKS | {b"aa": 256}) == [256, 97]
    assert merge_pairs(b"abcd", BYTE_RANKS | {b"bc": 256, b"ab": 257, b"bcd": 258}) == [
        97,
        258,
    ]
    assert merge_pairs(b"", BYTE_RANKS) == []


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40)),
)
def test_batch_merge_matches_individual_merges(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    merged = BatchPairMerger(ranks).merge(pa.array(texts, pa.binary()))
    assert merged.to_pylist() == [merge_pairs(text.encode(), ranks) for text in texts]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(segments, "_CACHE_BYTES", 1000)
    vocabulary = Vocabulary(RANKS)
    for text in (generate_text(60, seed) for seed in range(5)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            REFERENCE_ENCODING.encode_ordinary(text)
        ]


def test_custom_split_pattern_allows_merges_across_word_boundaries():
    assert Vocabulary(BYTE_RANKS | {b"a ": 256}, r"[^\n]+|\n").encode(
        pa.array(["a b"])
    ).to_pylist() == [[256, 98]]


def test_job_matches_tiktoken_on_edge_cases(spark, mixed_dir, mixed_rows):
    encoded = [
        (doc_id, text or "", REFERENCE_ENCODING.encode_ordinary(text or ""))
        for doc_id, text in mixed_rows
    ]
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in encoded
    ]
    assert to_multiset(bpe_round_trip(spark, mixed_dir)) == to_multiset(expected)


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark):
    id_arrays_sql = (
        "array(104, 105), array(104, 256), array(-1), array(NULL), array(), NULL"
    )
    decoded = (
        BytePairCodec(spark, BYTE_RANKS)
        .decode(spark.sql(f"SELECT explode(array({id_arrays_sql})) AS ids"))
        .collect()
    )
    assert [row.decoded for row in decoded] == [b"hi", None, None, None, b"", b""]


def test_codec_overwrites_existing_output_columns(spark):
    codec = BytePairCodec(spark, BYTE_RANKS)
    assert to_multiset(
        codec.decode(codec.encode(documents(spark, [(1, "é")], "ids", "decoded"))).drop(
            "ids"
        )
    ) == to_multiset([(1, "é", "é".encode())])


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})


def test_empty_table(spark, no_documents_dir):
    assert bpe_round_trip(spark, no_documents_dir).collect() == []
