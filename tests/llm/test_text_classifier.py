"""Tests that training uses little memory in Python workers and their batches, which Spark cannot manage."""

import os

import numpy as np
import pytest

from rowtrail.llm.tasks import map_batches, small_batches
from rowtrail.llm.text_classifier import _feature_aggregator
from tests.llm.corpus import documents, generate_text

BLOCK_BYTES = 5000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def examples(spark, monkeypatch):
    """Return 200 training examples that span many blocks and are processed on executors rather than the driver."""
    monkeypatch.setattr("rowtrail.llm.text_classifier._LOCAL_BYTES", 0)
    monkeypatch.setattr("rowtrail.llm.text_classifier._BLOCK_BYTES", BLOCK_BYTES)
    return documents(
        spark, [(n, generate_text(100, n)) for n in range(200)]
    ).selectExpr("text", "0.5D AS target")


def test_aggregation_shares_worker_pool_with_map_batches(examples):
    parent_pids_df = map_batches(
        examples, "pid long", lambda batches: (([os.getppid()],) for _ in batches)
    )
    with _feature_aggregator(examples, len) as aggregate:
        assert set(aggregate(lambda features, targets: [os.getppid()])) == {
            row.pid for row in parent_pids_df.collect()
        }


def test_worker_processes_all_texts_in_bounded_blocks(examples):
    with _feature_aggregator(
        examples.coalesce(1), lambda texts: (len(texts), texts.get_total_buffer_size())
    ) as aggregate:
        counts, sizes = zip(*aggregate(lambda features, targets: [features]))
    assert sum(counts) == 200
    assert max(sizes) < 2 * BLOCK_BYTES


def test_empty_partitions_do_not_affect_aggregation(examples):
    with _feature_aggregator(examples.repartition(4, "target"), len) as aggregate:
        assert aggregate(
            lambda count, targets: np.array([count, targets.sum()])
        ).tolist() == [200, 100]


def test_batch_size_is_restored_after_error(spark):
    original_batch_size = spark.conf.get(BATCH_SETTING)
    with pytest.raises(KeyError), small_batches(spark):
        raise KeyError
    assert spark.conf.get(BATCH_SETTING) == original_batch_size
