"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from rowtrail.llm.pii import find_personal_data, mask_personal_data
from rowtrail.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, documents, write_documents
from tests.support import to_multiset

FRAGMENTS = [*"@.+-_ ()aé😀\n", "ab@c.de", "1", "25", "007", "256", "10.0."]
FRAGMENTS += ["4111 1111", "1111-1111", "+1 555", "order "]


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_report(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_DETECTORS.items())
        for match in re.finditer(
            pattern, text if re.search("[@0-9]", text or "") else ""
        )
        if is_valid(match[0])
    )
    counts = (
        sum(rank == detector_rank for _, rank, _ in spans)
        for detector_rank in range(len(PII_DETECTORS))
    )
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def found(spark, texts):
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts)), "spans"))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_job_matches_reference_regexes_on_edge_case_and_random_texts(
    spark, mixed_rows, tmp_path
):
    rng = random.Random(0)
    rows = mixed_rows + [
        (n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(3000)
    ]
    report_df = personal_data(spark, write_documents(tmp_path, rows))
    expected = [(doc_id, *reference_pii_report(text)) for doc_id, text in rows]
    assert to_multiset(report_df.select(report_df.columns[:6])) == to_multiset(expected)
    assert all(sum(counts) > 10 for counts in list(zip(*expected))[1:5])
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_validates_card_and_iban_checksums(spark):
    texts = [
        "4111 1111 1111 1111",
        "4111 1111 1111 1112",
        "GB82 WEST 1234 5698 7654 32 EUR",
        "GB83WEST12345698765432",
    ]
    assert found(spark, texts) == [
        [("card", texts[0], 0.7)],
        [],
        [("iban", texts[2][:-4], 0.8)],
        [],
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "Login from 10.1.2.3",
        "10.1.2.3",
        "version 10.1.2.3",
        f"login {'x' * 50} 10.1.2.3",
    ]
    assert found(spark, texts) == [
        [("ip", "10.1.2.3", score)] for score in (0.95, 0.6, 0.4, 0.6)
    ]


def test_low_confidence_patterns_require_context_words(spark):
    expected_by_text = {
        "SSN: 123-45-6789": [("social_security", "123-45-6789", 0.65)],
        "part 123-45-6789": [],
        "SSN: 000-45-6789": [],
        "social insurance no. 046 454 286": [("social_insurance", "046 454 286", 0.55)],
        "(212) 555-0142 is my phone": [("local_phone", "(212) 555-0142", 0.55)],
        "phone +1 (212) 555-0142": [("phone", "+1 (212) 555-0142", 1)],
        "call on 2024-05-06": [],
    }
    assert found(spark, expected_by_text) == list(expected_by_text.values())


def test_masking_merges_overlapping_spans_and_updates_length(spark):
    rows = [
        (1, "\ufeff😀 a@b.cd\ufeff, +378282246310005 é 10.0.0.1@x.org"),
        (2, "clean"),
    ]
    docs_df = documents(spark, rows, "spans").selectExpr("*", "-1L AS n_chars")
    expected = [
        (1, "\ufeff😀 [EMAIL]\ufeff, [PHONE] é [EMAIL]", "extra", 30),
        (2, "clean", "extra", -1),
    ]
    assert to_multiset(
        mask_personal_data(docs_df, length_column="n_chars")
    ) == to_multiset(expected)
    assert to_multiset(
        mask_personal_data(documents(spark, EDGE_CASE_ROWS))
    ) == to_multiset(EDGE_CASE_ROWS)


def test_masking_handles_long_runs_and_many_spans(spark):
    non_pii_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "1." * 3 + "9" * 300_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    texts = [*non_pii_texts, "a@" + "b." * 150_000, "é a@b.cd " * 30_000]
    masked = mask_personal_data(documents(spark, list(enumerate(texts)))).collect()
    assert [text for _, text in sorted(masked)] == [
        *non_pii_texts,
        "[EMAIL].",
        "é [EMAIL] " * 30_000,
    ]


def test_empty_table(spark, no_documents_dir):
    assert personal_data(spark, no_documents_dir).collect() == []
