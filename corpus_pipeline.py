"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, PII masking, tokenization.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns
exactly its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.llm.bpe import BytePairCodec, parse_ranks
from rowtrail.llm.decontamination import drop_leaks
from rowtrail.llm.near_duplicates import drop_near_duplicates
from rowtrail.llm.pii import mask_personal_data
from rowtrail.llm.queries import IS_HELD_OUT, RANKS_FILE
from rowtrail.llm.sources import read_corpus_table, read_vocabulary_file
from rowtrail.llm.toxicity import train_toxicity
from rowtrail.sources.scratch import Intermediate


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the documents and labels in ``sf_dir``, excluding the held-out set. Scores depend
    only on the text, so duplicate rows are all kept or all dropped. Null text is treated as empty.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(corpus, labels.filter(f"NOT {IS_HELD_OUT}")).drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Identical rows are deduplicated, null ids rank last, and null or empty texts never match other documents.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, regardless of id. Rows with null or empty text are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null.

    If ``n_chars`` is present, it is recomputed for rows whose text changes.
    """
    return mask_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and byte-level BPE ``ids`` for each row. Null or empty text has no tokens."""
    codec = BytePairCodec(spark, parse_ranks(read_vocabulary_file(spark, RANKS_FILE)))
    return codec.encode(docs).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory to avoid recomputation."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    intermediate = None
    for _, stage in STAGES:
        intermediate = Intermediate(stage(spark, docs, sf_dir), replaces=intermediate)
        docs = intermediate.rows
    return docs
