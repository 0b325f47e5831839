"""Tests for reading exports, publishing outputs and checkpointing intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rowtrail.sources import scratch
from rowtrail.sources.exports import read_table
from rowtrail.sources.files import FileSystem
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import STUDENTS
from tests.support import to_multiset


def failing_rows(spark):
    return spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )


def test_failed_write_leaves_existing_tables_readable(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    output.replace_all({"parents": spark.range(1), "children": spark.range(2)})
    with pytest.raises(PySparkException, match="disk full"):
        output.replace_all({"parents": spark.range(5), "children": failing_rows(spark)})
    assert [output.read(name).count() for name in ("parents", "children")] == [1, 2]
    assert to_multiset(
        output.replace("children", output.read("children").filter("id = 1"))
    ) == to_multiset([(1,)])


def test_interrupted_publish_commits_no_tables_or_labels(
    spark, output_dir, monkeypatch
):
    def fail_move(*_):
        raise OSError("stopped")

    output = OutputFolder(spark, output_dir)
    output.replace_all({"table": spark.range(1), "log": spark.range(1)})
    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "move", fail_move)
        with pytest.raises(OSError, match="stopped"):
            output.replace_all({"table": spark.range(2), "log": spark.range(2)})
        with pytest.raises(OSError, match="stopped"):
            output.append("log", spark.range(5), "monday")
    reopened_output = OutputFolder(spark, output_dir)
    reopened_output.report(attempt=2)
    reopened_output.append("log", spark.range(2), "monday")
    assert [reopened_output.read(name).count() for name in ("table", "log")] == [1, 3]


def test_append_is_idempotent_per_label_and_retryable_after_failure(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    with pytest.raises(PySparkException):
        output.append("log", failing_rows(spark), "monday")
    for label, row_count in (("monday", 1), ("tuesday", 2), ("monday", 7)):
        output.append("log", spark.range(row_count), label)
    assert OutputFolder(spark, output_dir).read("log").count() == 3


def test_pinned_documents_persist_across_restarts(spark, output_dir):
    assert OutputFolder(spark, output_dir).pin("note.txt", "первый\r\n") == "первый\r\n"
    assert OutputFolder(spark, output_dir).pin("note.txt", "second") == "первый\r\n"
    assert OutputFolder(spark, output_dir).read_document("other.txt") is None


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="students"):
        read_table(spark, str(tmp_path), STUDENTS)


def test_schema_validation_reports_each_missing_or_mistyped_column(spark, tmp_path):
    spark.sql("SELECT '1' AS id, 'Ann' AS name").write.parquet(
        str(tmp_path / "students.parquet")
    )
    with pytest.raises(
        ValueError,
        match="id should be bigint but is string; group_id should be bigint but is missing",
    ):
        read_table(spark, str(tmp_path), STUDENTS, verify=True)


def test_iteration_keeps_only_latest_checkpoint_in_configured_folder(
    spark, tmp_path, monkeypatch
):
    Path(tmp_path, "not ours").write_text("")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    result_df = scratch.iterate_until_converged(
        spark.range(4), lambda df: df.selectExpr("id DIV 2 AS id"), pending="id > 0"
    )
    assert to_multiset(result_df) == to_multiset([(0,)] * 4)
    assert all(str(tmp_path) in path for path in result_df.inputFiles())
    assert len(list(tmp_path.iterdir())) == 2


def test_long_iteration_skips_converged_rows_and_compacts_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    initial_df = spark.sql("FROM VALUES (0, 0), (3, 0), (19, 0) AS t(n, passes)")
    result_df = scratch.iterate_pending_rows(
        initial_df,
        lambda df: df.selectExpr("n - 1 AS n", "passes + 1 AS passes"),
        pending="n > 0",
    )
    assert to_multiset(result_df) == to_multiset([(0, 0), (0, 3), (0, 19)])
    assert len(list(tmp_path.iterdir())) == 6


def test_cluster_requires_shared_checkpoint_folder():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        scratch.shared_folder(
            make_cluster_session({scratch.CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(make_cluster_session({}))
