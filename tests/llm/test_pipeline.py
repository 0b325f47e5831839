"""End-to-end tests for the corpus pipeline. The toxic text and the email address are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowtrail.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    write_documents,
    table,
)
from tests.llm.test_bpe import REFERENCE_ENCODING
from tests.support import to_multiset

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCUMENTS = [(n, generate_text(150, n)) for n in range(40)]
TOXIC_DOCUMENTS = [
    (n, f"{generate_text(50, n)} you worthless idiot, you moron")
    for n in range(100, 112)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("pipeline")
    labels = [
        (doc_id, int(doc_id >= 100))
        for doc_id, _ in CLEAN_DOCUMENTS[::2] + TOXIC_DOCUMENTS[::2]
    ]
    pq.write_table(
        table(labels, doc_id="int64", toxic="int32"), input_dir / "labels.parquet"
    )
    pq.write_table(
        table([(1, BENCHMARK_ITEM)], item_id="int64", text="string"),
        input_dir / "benchmark.parquet",
    )
    duplicates = [
        (200, CLEAN_DOCUMENTS[3][1]),
        (201, f"{CLEAN_DOCUMENTS[4][1]} and more"),
    ]
    contaminated_doc = (
        300,
        f"{generate_text(90, 'a')} {BENCHMARK_ITEM} {generate_text(90, 'b')}",
    )
    pii_doc = (400, "Write to ann@example.org today")
    return write_documents(
        input_dir,
        [*CLEAN_DOCUMENTS, *TOXIC_DOCUMENTS, *duplicates, contaminated_doc, pii_doc],
    )


def decoded(encoded_df):
    return to_multiset(
        (row.doc_id, REFERENCE_ENCODING.decode(row.ids)) for row in encoded_df.collect()
    )


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    assert decoded(corpus_pipeline.run(spark, folder)) == to_multiset(
        [*CLEAN_DOCUMENTS, (400, "Write to [EMAIL] today")]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_stages_preserve_schema(spark, folder, rows):
    docs_df = input_df = documents(
        spark, rows, "score", "leaks", "spans", "ids", "kept"
    ).selectExpr("*", "7L AS n_chars")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
    assert to_multiset(docs_df) == to_multiset(input_df.distinct())
    assert decoded(encode(spark, docs_df, folder)) == to_multiset(
        (doc_id, text or "") for doc_id, text in set(rows)
    )
