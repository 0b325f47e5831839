"""Jobs for the typed students log, which stores the old and new value of every column."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import changes, history
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import JSON_LOG, STUDENTS, STUDENTS_LOG

_OLD_AND_NEW = changes.old_new_column_exprs(STUDENTS.value_fields)


def snapshot_as_of(spark: SparkSession, data_dir: str, *, at: datetime) -> DataFrame:
    """Rebuild the students table as of ``at`` from the log alone, with each row's source ``log_id``."""
    return history.rows_as_of(
        _read_student_changes(spark, data_dir), STUDENTS.key, at
    ).withColumnRenamed("change_id", "log_id")


def capture_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: datetime,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Diff the students snapshot rebuilt as of ``earlier`` against the current table, and write a change log.

    Applying that log syncs a replica taken at ``earlier``, even if the original log has missing entries.
    """
    snapshot = history.rows_as_of(
        _read_student_changes(spark, data_dir), STUDENTS.key, earlier
    )
    snapshot_diff = changes.compare_snapshots(
        snapshot, read_table(spark, data_dir, STUDENTS), STUDENTS
    )
    audited_changes = changes.add_audit_metadata(
        number_rows(snapshot_diff, [STUDENTS.key], "change_id"), now, "SNAPSHOT"
    )
    entries = audited_changes.selectExpr(
        "id", "change_id", "op", *_OLD_AND_NEW, "change_time", "user_name"
    )
    return OutputFolder(spark, output_dir).replace("captured_changes", entries)


def net_changes_between(
    spark: SparkSession, data_dir: str, *, start: datetime, end: datetime
) -> DataFrame:
    """Return at most one net change per student between ``start`` and ``end``, ready to merge into a replica."""
    net_changes = history.net_changes(
        _read_student_changes(spark, data_dir), STUDENTS.key, start, end
    )
    return net_changes.selectExpr("id", "op", *_OLD_AND_NEW, "n_entries")


def row_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with every version of each student and its validity interval."""
    versions = history.row_versions(
        _read_student_changes(spark, data_dir), STUDENTS.key
    ).selectExpr(
        "change_id AS log_id",
        "id",
        "version",
        "after.name",
        "after.group_id",
        "valid_from",
        "valid_to",
    )
    return OutputFolder(spark, output_dir).replace("student_versions", versions)


def log_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies caused by missing entries, to validate the log before using it for recovery."""
    return history.find_history_gaps(
        _read_student_changes(spark, data_dir), STUDENTS.key
    ).toDF("id", "log_id", "prev_log_id", "kind")


def student_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each student's former ids to the final id, so stale references can be updated."""
    return history.key_lineage(
        _read_student_changes(spark, data_dir), STUDENTS.key
    ).withColumnRenamed("change_id", "log_id")


def json_audit_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the changes as a shared log of JSON row images, then read it back and return the decoded entries."""
    output = OutputFolder(spark, output_dir)
    output.replace(
        JSON_LOG.stored_as,
        changes.to_json_log(_read_student_changes(spark, data_dir), STUDENTS),
    )
    decoded = changes.from_json_log(read_table(spark, output.root, JSON_LOG), STUDENTS)
    return changes.to_typed_log(decoded, STUDENTS, "op").drop("action_type")


def _read_student_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.from_typed_log(read_table(spark, data_dir, STUDENTS_LOG), STUDENTS)
