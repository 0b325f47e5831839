import base64
import random
from collections import Counter

import pytest
import zstandard

from rowtrail.llm.quality import CompressionBand, compression_verdicts, text_statistics
from rowtrail.llm.queries import compression_quality
from tests.llm.corpus import documents, generate_text, stored, split_into_words
from tests.support import to_multiset

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def get_compression_verdicts(spark, texts, **options):
    rows = (
        compression_verdicts(documents(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.compression_verdict for row in rows]


def test_counts_match_reference_implementation(spark, mixed_dir, mixed_rows):
    report_df = compression_quality(spark, mixed_dir)
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in mixed_rows
    ]
    assert to_multiset(
        report_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert report_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_counts_match_known_values_and_overwrite_existing_columns(spark):
    docs_df = documents(
        spark, [(1, "a b c\n \na b c\n \n#é <x>\r\n#é <x>")], "n_words", "a.b"
    )
    row = text_statistics(docs_df).first()
    assert [row[name] for name in [*COUNT_COLUMNS, "a.b"]] == [10, 16, 6, 1, 6, "extra"]


def test_prose_passes_at_every_length(spark):
    assert set(
        get_compression_verdicts(
            spark,
            [
                generate_text(n_words, n_words)
                for n_words in (1, 20, 60, 200, 1000, 30_000)
            ],
        )
    ) == {"ok"}


def test_verdict_reports_failure_reason(spark):
    noise = base64.b64encode(random.Random(1).randbytes(6000)).decode()
    assert get_compression_verdicts(spark, ["buy now " * 500, noise, "", None]) == [
        "repetitive",
        "incompressible",
        "empty",
        "empty",
    ]


def test_chunk_check_detects_failures_masked_by_overall_ratio(spark):
    text = (
        "buy now " * 600 + base64.b64encode(random.Random(1).randbytes(3000)).decode()
    )
    assert get_compression_verdicts(spark, [text]) == ["repetitive"]
    assert get_compression_verdicts(spark, [text], max_bad_chunks=1) == ["ok"]


def test_document_check_detects_repetition_across_chunks(spark):
    row = compression_verdicts(
        documents(spark, [(1, generate_text(400, 1) * 10)], "n_chunks")
    ).first()
    assert (row.compression_verdict, row.n_repetitive_chunks) == ("repetitive", 0)


def test_ratio_bounds_depend_on_length_and_are_inclusive(spark):
    text = generate_text(100, 1)
    n_bytes = len(text.encode())
    ratio = (
        len(zstandard.ZstdCompressor(write_content_size=False).compress(text.encode()))
        / n_bytes
    )
    assert get_compression_verdicts(
        spark,
        [text, text[:-2]],
        bands=[CompressionBand(0, 2, 3), CompressionBand(n_bytes, ratio, ratio)],
    ) == ["ok", "repetitive"]
    with pytest.raises(ValueError, match="begin at 0"):
        get_compression_verdicts(spark, [text], bands=[CompressionBand(1, 0, 1)])


def test_compression_filter_keeps_documents_labelled_high_quality(spark, medium_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored(medium_dir, "labels", "doc_id", "quality")
        if quality
    }
    rejected = (
        compression_quality(spark, medium_dir)
        .filter("NOT base_failed AND NOT kept")
        .collect()
    )
    assert not high_quality_ids & {row.doc_id for row in rejected}


def test_empty_table(spark, no_documents_dir):
    assert compression_quality(spark, no_documents_dir).collect() == []
