"""Corpus jobs: each applies one operator to a whole table and reports on every row.

A job is a function ``(spark, data_dir, *, options) -> DataFrame``. When an operator's output is as large
as the corpus, the report contains its digest instead, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from rowtrail.llm.bpe import BytePairCodec, parse_ranks
from rowtrail.llm.chat import digest_conversations, format_conversations
from rowtrail.llm.decontamination import LeakRule, find_leaks
from rowtrail.llm.licences import train_licence_scanner
from rowtrail.llm.minhash import MinHash
from rowtrail.llm.near_duplicates import near_duplicate_groups
from rowtrail.llm.pii import BASE_RECOGNIZERS, find_personal_data
from rowtrail.llm.quality import compression_verdicts, text_statistics
from rowtrail.llm.sources import read_corpus_table, read_vocabulary_file
from rowtrail.llm.substrings import remove_repeated_passages
from rowtrail.llm.token_files import read_token_files, write_token_files
from rowtrail.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from rowtrail.sources.scratch import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Holdout split: one third of the documents, whose labels must not be used for training.
IS_HELD_OUT = "(crc32(string(doc_id)) % 3 = 1) IS TRUE"


def compression_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Flag documents as ``kept`` if they pass the length, repetition and compression ratio checks."""
    quality_metrics = compression_verdicts(
        text_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return quality_metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("compression_verdict") == "ok")).alias("kept"),
        *(
            "compression_verdict",
            "compression_ratio",
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
        ),
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, window_words: int = 35
) -> DataFrame:
    """Remove passages that occur more than once in the corpus and return a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks_file: str = RANKS_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    codec = BytePairCodec(
        spark, parse_ranks(read_vocabulary_file(spark, ranks_file, tokenizer_dir))
    )
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = train_toxicity(docs, labels.filter(f"NOT {IS_HELD_OUT}")).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        expr(IS_HELD_OUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, read it back, and return digests of its turns and masked text."""
    return digest_conversations(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document and return them with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        train_licence_scanner(docs)
        .scan(docs)
        .select(
            "doc_id",
            size("licences").cast("long").alias("n_licences"),
            array_join("licences", ",").alias("licences"),
            to_json("notices").alias("notices"),
        )
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    end_id: int = 2,
    tokenizer_file: str = TOKENIZER_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files, read them back, and return each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer = read_vocabulary_file(spark, tokenizer_file, tokenizer_dir).decode()
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_path, tokenizer, end_id
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Report benchmark contamination: the items each document contains, verbatim or lightly edited."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(
        docs.select("doc_id", "text"), benchmark, LeakRule(shingle_words, threshold)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS item_ids",
        "nvl(array_max(leaks.similarity), 0) AS similarity",
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 2,
    threshold: float = 0.8,
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity and flag the smallest id in each group as ``kept``."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        MinHash(shingle_words, threshold),
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans and count its emails, IP addresses, card numbers and phone numbers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max(col("spans")["score"]).alias("top_score"),
    )
