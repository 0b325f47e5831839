"""Detect and mask personal data (PII) with built-in Spark functions, in one pass without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their score. Patterns are possessive and match only from the beginning of a run, and
offsets come from prefix sums, so a very long text neither overflows the stack nor takes quadratic time.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    decode,
    encode,
    exists,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from rowtrail.operators.frames import temp_column_name

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.4
# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regex that must not match the empty string; it runs only on texts that match the prefilter
    ``needs``. A match that passes ``is_valid`` gets the base ``score``, boosted if a word in ``cues`` is nearby.
    """

    kind: str
    pattern: str
    score: float
    cues: Sequence[str]
    is_valid: Callable[[Column], Column] | None = None
    needs: str = "[0-9]"


def passes_luhn(number: Column) -> Column:
    """Check whether ``number`` has a valid Luhn (mod 10) checksum, ignoring non-digit characters."""
    terms = transform(
        split(reverse(_extract_digits(number)), ""),
        lambda digit, index: when(index % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        ),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int")) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check the IBAN checksum: 1 modulo 97, with the first four characters moved to the end and A-Z read as 10-35."""
    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    return when(
        F.length(_extract_digits(match)).between(12, 19), passes_luhn(match)
    ).otherwise(False)


def _is_valid_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _build_iban_pattern(countries: str, length: int) -> str:
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"


# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

# High-confidence formats: negative context cannot lower their score below `MIN_SCORE`.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("address", "client", "host", "ip", "login"),
        _is_valid_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        ("card", "credit", "debit", "mastercard", "visa"),
        _is_valid_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        ("call", "fax", "mobile", "phone", "tel"),
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)
# Except for IBANs, these reach `MIN_SCORE` only when a context word is nearby.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(map(_build_iban_pattern, IBAN_LENGTHS.values(), IBAN_LENGTHS))})\b",
        0.8,
        ("account", "bank", "iban", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "social_security",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        ("social security", "ssn", "taxpayer"),
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "social_insurance",
        r"[0-9](?<![0-9].)[0-9]{2}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![ -]?[0-9])",
        0.2,
        ("social insurance", "assurance sociale"),
        passes_luhn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+(].)(?<![0-9)][ .-].)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+",
        0.2,
        ("call", "fax", "mobile", "phone", "tel"),
        lambda match: F.length(_extract_digits(match)).between(7, 11)
        & ~match.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match scoring at least ``min_score``.

    Offsets are zero-based, in code points, and the end is exclusive. Spans are sorted by start and then by
    the order of ``recognizers``. Spans of one kind are the leftmost non-overlapping matches, and substrings
    of a match that fails validation are not retried. Spans of different kinds may overlap.

    A null or empty text has no spans. Rows are processed independently, regardless of id.
    """
    return docs.withColumn("spans", _detect_spans(recognizers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans collapse into the first span's placeholder. All rows are kept, null texts stay null, and no
    column is added. In modified rows, ``length_column`` is set to the new length in code points.
    """
    text = col("text").cast("string")
    masked_col = temp_column_name()
    placeholders = create_map(
        *(
            lit(item)
            for rule in recognizers
            for item in (rule.kind, f"[{rule.kind.upper()}]")
        )
    )
    masked_text = _let(
        _detect_spans(recognizers, min_score),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, placeholders)),
    )
    updates = {"text": coalesce(masked_col, text)}
    if length_column:
        updates[length_column] = coalesce(F.length(masked_col), length_column)
    return (
        docs.withColumn(masked_col, masked_text).withColumns(updates).drop(masked_col)
    )


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    text = col("text").cast("string")
    empty_spans = array().cast("array<struct<start:int,rank:int,end:int,score:double>>")
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.needs, []).append(
            coalesce(_score_valid_matches(text, recognizer, rank), empty_spans)
        )
    spans = concat(
        *(
            when(text.rlike(prefilter), concat(*cols)).otherwise(empty_spans)
            for prefilter, cols in spans_by_prefilter.items()
        )
    )
    kinds = lit([recognizer.kind for recognizer in recognizers])
    sorted_spans = sort_array(F.filter(spans, lambda span: span["score"] >= min_score))
    labelled_spans = transform(
        sorted_spans,
        lambda span: struct(
            kinds[span["rank"]], span["start"], span["end"], span["score"]
        ),
    )
    return labelled_spans.cast(SPANS_TYPE)


def _score_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's valid matches as scored spans, or null if there are none."""
    is_valid = recognizer.is_valid or (lambda match: lit(True))

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            before = right(gaps[index], lit(CONTEXT_CHARS))
            after = left(gaps[index + 1], lit(CONTEXT_CHARS))
            score = _score(recognizer, concat_ws(" ", before, after))
            fields = {
                "start": end - F.length(matches[index]),
                "rank": lit(rank),
                "end": end,
                "score": score,
            }
            return when(
                is_valid(matches[index]),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        offset_deltas = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.filter(
            transform(_prefix_scan(offset_deltas, lambda a, b: a + b), build_span),
            lambda span: span.isNotNull(),
        )

    def build_spans_or_null(matches: Column) -> Column:
        gaps_expr = split(text, recognizer.pattern)
        return when(
            exists(matches, is_valid),
            _let(gaps_expr, lambda gaps: build_spans(matches, gaps)),
        )

    return _let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_null
    )


def _score(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    score = (
        recognizer.score
        + CONTEXT_BONUS * contains_any(recognizer.cues)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column, placeholders: Column) -> Column:
    """Replace spans with placeholders. Fixed-width UTF-32 allows slicing without rescanning the text from the start."""

    def build_masked_text(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so that the decoder does not strip one from the start of the slice.
            slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholders[span["kind"]]),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), F.length(text)),
        )

    max_ends_expr = _prefix_scan(spans["end"], greatest)
    return _let(
        encode(text, "UTF-32"),
        lambda utf32_text: _let(
            max_ends_expr, lambda max_ends: build_masked_text(utf32_text, max_ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in log(n) doubling steps (Hillis and Steele, 1986)."""
    strides = transform(
        sequence(lit(0), log2(size(values)).cast("int")), lambda n: (2**n).cast("int")
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(value, acc[index - stride])
            ).otherwise(value),
        )

    return aggregate(strides, values, apply_stride)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
