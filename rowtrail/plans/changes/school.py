"""Applying request batches to groups and students.

Rows inserted without a key are assigned consecutive keys above those in use, no lower than ``first_key``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtrail.model import TableSpec
from rowtrail.operators.cascade import apply_with_cascades
from rowtrail.operators.changes import to_typed_log
from rowtrail.operators.counters import ChildCounter
from rowtrail.operators.frames import derive_columns, max_value, union_all
from rowtrail.operators.replay import IS_APPLIED, BatchResult, Batch
from rowtrail.operators.requests import (
    get_referenced_keys,
    last_used_key,
    requested_keys,
)
from rowtrail.operators.rules import replay_with_constraints
from rowtrail.operators.unique import insert_unique
from rowtrail.session import run_concurrently
from rowtrail.sources.runs import RequestRun
from rowtrail.sources.tables import GROUPS, SCHOOL_SPECS, STUDENTS, STUDENTS_LOG

_MEMBER_COUNTER = ChildCounter(GROUPS, STUDENTS)


def apply_student_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_key: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the pending student requests in order, with generated keys, an audit trail and group counters.

    Writes the students, the groups and the rejected or unmatched requests, and appends to the log.
    Returns the updated students.
    """
    run = RequestRun(
        spark, data_dir, output_dir, [STUDENTS], "apply_student_changes", first_key
    )
    result = _apply_to_students(run, first_key)
    outputs = {
        STUDENTS.stored_as: result.table,
        GROUPS.stored_as: _MEMBER_COUNTER.adjust(run.read(GROUPS), result.changes),
        "quarantine": result.rejected,
    }
    return run.publish(
        outputs, {STUDENTS_LOG: _build_log_entries(result, run.read(STUDENTS_LOG))}
    )[STUDENTS.stored_as]


def log_student_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_key: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a log entry with old and new values for every change that the student requests produce.

    Appends these entries to the log without modifying the students table.
    """
    run = RequestRun(
        spark, data_dir, output_dir, [STUDENTS], "log_student_changes", first_key
    )
    entries = _build_log_entries(
        _apply_to_students(run, first_key), run.read(STUDENTS_LOG), "request_id"
    )
    run.publish({}, {STUDENTS_LOG: entries})
    return entries


def insert_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    first_key: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert the requested groups, enforcing unique ids and names; on conflict, the earlier request wins.

    Writes the groups and the rejected requests. Returns each request's outcome and assigned id.
    """
    run = RequestRun(
        spark,
        data_dir,
        output_dir,
        [GROUPS],
        "insert_groups",
        first_key,
        kinds=["INSERT"],
    )
    groups = run.read(GROUPS)
    outcomes = insert_unique(run.feed, groups, GROUPS, first_key)
    outputs = {
        GROUPS.stored_as: groups.union(
            outcomes.filter("outcome = 'inserted'").selectExpr(*GROUPS.columns)
        ),
        "quarantine": outcomes.filter("outcome != 'inserted'").withColumnRenamed(
            "outcome", "reason"
        ),
    }
    run.publish(outputs)
    return outcomes.selectExpr(
        "request_id", "outcome", "if(outcome = 'inserted', id, NULL) AS id", "name"
    )


def apply_school_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_key: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the interleaved group and student requests with the same result as serial execution.

    Group names stay unique, deleting a group cascades to its students at that point in the batch, every
    student change is logged, and the member counters are kept in sync. Writes both tables and the rejected
    requests, and appends to the log. Returns one row per request, plus one with the outcome 'cascaded' per
    cascade-deleted student. Generated keys never reuse a key that appears in the log.
    """
    run = RequestRun(
        spark, data_dir, output_dir, SCHOOL_SPECS, "apply_school_changes", first_key
    )
    log = run.read(STUDENTS_LOG)
    tables = run.read_all(SCHOOL_SPECS)
    batch_builders = (
        partial(Batch.of, run.feed, rows, spec) for spec, rows in tables.items()
    )
    group_batch, student_batch = run_concurrently(spark, *batch_builders)

    def get_last_key(spec: TableSpec, log_column: str) -> int:
        logged_keys = log.selectExpr(f"greatest(old_{log_column}, new_{log_column})")
        return last_used_key(
            *get_referenced_keys(run.feed, tables, spec),
            logged_keys,
            first_key=first_key,
        )

    # No constraint on groups depends on students, so the groups can be committed first.
    groups = group_batch.commit(
        replay_with_constraints([group_batch])[GROUPS], get_last_key(GROUPS, "group_id")
    )
    deletes = groups.outcomes.filter(f"{IS_APPLIED} AND op = 'D'").withColumnRenamed(
        "id", "group_id"
    )
    students = apply_with_cascades(
        student_batch, "group_id", deletes, get_last_key(STUDENTS, "id")
    )
    outputs = {
        GROUPS.stored_as: _MEMBER_COUNTER.adjust_interleaved(
            groups.table, groups.changes, students.changes
        ),
        STUDENTS.stored_as: students.table,
        "quarantine": union_all([groups.rejected, students.rejected]),
    }
    run.publish(outputs, {STUDENTS_LOG: _build_log_entries(students, log)})
    outcomes = union_all([groups.receipts(), students.receipts("cascaded")])
    return derive_columns(outcomes, outcome="if(cascaded, 'cascaded', outcome)").drop(
        "cascaded"
    )


def _apply_to_students(run: RequestRun, first_key: int | None) -> BatchResult:
    students = run.read(STUDENTS)
    last_key = last_used_key(
        students.select("id"), requested_keys(run.feed, STUDENTS), first_key=first_key
    )
    return Batch.of(run.feed, students, STUDENTS).apply(last_key)


def _build_log_entries(
    result: BatchResult, log: DataFrame, *extra_cols: str
) -> DataFrame:
    return to_typed_log(
        result.numbered_changes(max_value(log.select("log_id"))), STUDENTS, *extra_cols
    )
