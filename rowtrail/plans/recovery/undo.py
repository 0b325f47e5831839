"""Roll back changes to the students table using its typed change log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.times import target_time
from rowtrail.functions.values import change_statement
from rowtrail.operators import history
from rowtrail.operators.changes import (
    OP_TO_ACTION_SQL,
    apply_changes,
    from_typed_log,
    old_new_column_exprs,
    add_audit_metadata,
    to_typed_log,
)
from rowtrail.operators.counters import ChildCounter
from rowtrail.operators.frames import max_value
from rowtrail.operators.replay import Batch
from rowtrail.operators.requests import requested_keys
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.runs import JobRun
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import CHANGE_REQUESTS, GROUPS, STUDENTS, STUDENTS_LOG


def undo_to_time(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime,
    now: datetime | None = None,
    user_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Restore students to a point in time by reverting every change logged at or after it.

    History is preserved: compensating changes are appended to the log, by default with the current time
    and user, and the group counters are adjusted. Returns the restored table.
    """
    _, students = _undo(
        JobRun(spark, data_dir, output_dir, "undo", at, now=now), at, user_name
    )
    return students


def restore_by_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime | None = None,
    offset: timedelta | None = None,
    now: datetime | None = None,
    user_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll back students to a timestamp or by a time offset, and return the compensating changes.

    Either ``at`` or ``offset`` is required; ``at`` takes precedence. Writes the same output as `undo_to_time`.
    """
    run = JobRun(spark, data_dir, output_dir, "undo", at or offset, now=now)
    changes, _ = _undo(run, target_time(at, offset, run.now), user_name)
    value_exprs = old_new_column_exprs(STUDENTS.value_fields)
    return changes.selectExpr(
        "id",
        f"{OP_TO_ACTION_SQL} AS action_type",
        *value_exprs,
        "change_time AS action_time",
    )


def undo_script(
    spark: SparkSession, data_dir: str, *, at: datetime, output_dir: str | None = None
) -> DataFrame:
    """Write a SQL script that applies the `undo_to_time` rollback to the live database.

    There is at most one statement per student, so the statements can run in any order.
    """
    change_log = from_typed_log(read_table(spark, data_dir, STUDENTS_LOG), STUDENTS)
    changes = history.compensating_changes(
        read_table(spark, data_dir, STUDENTS), change_log, STUDENTS, at
    )
    statement_col = change_statement(STUDENTS.stored_as, STUDENTS.schema, STUDENTS.key)
    statements = materialize(changes.select("id", statement_col.alias("statement")))
    OutputFolder(spark, output_dir).write_lines(
        "undo_script", statements.select("statement")
    )
    return statements


def apply_then_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a recovery: apply the student change requests, then roll back those at or after ``at``.

    The apply step writes the table and a new log to ``applied``. The restore step reads only that folder,
    as a real recovery would, and writes to ``restored``. Returns the restored table.
    """
    root = OutputFolder(spark, output_dir).root
    students = read_table(spark, data_dir, STUDENTS)
    requests = read_table(spark, data_dir, CHANGE_REQUESTS)
    applied = Batch.of(requests, students, STUDENTS).apply(
        max_value(students.select("id"), requested_keys(requests, STUDENTS))
    )
    typed_log = to_typed_log(applied.numbered_changes(0), STUDENTS)
    OutputFolder(spark, f"{root}/applied").replace_all(
        {STUDENTS.stored_as: applied.table, STUDENTS_LOG.stored_as: typed_log}
    )
    last_change_time = typed_log.selectExpr("max(action_time)").collect()[0][0]
    _, restored = _undo(
        JobRun(
            spark, f"{root}/applied", f"{root}/restored", now=last_change_time or at
        ),
        at,
        None,
    )
    return restored


def undo_user_changes(
    spark: SparkSession, data_dir: str, *, user_name: str, since: datetime
) -> DataFrame:
    """Build a plan to revert one user's changes to students, for example after a faulty import.

    Students later modified by another user are marked as 'conflict' for manual review.
    """
    changes = from_typed_log(read_table(spark, data_dir, STUDENTS_LOG), STUDENTS)
    plan = history.build_reversal_plan(changes, STUDENTS.key, user_name, since)
    return plan.selectExpr(
        "id", "first_id AS first_log_id", "action", "wanted.name", "wanted.group_id"
    )


def _undo(
    run: JobRun, at: datetime, user_name: str | None
) -> tuple[DataFrame, DataFrame]:
    """Publish the restored students, new log entries and groups (if present); return the changes and students."""
    students = run.read(STUDENTS)
    typed_log = run.read(STUDENTS_LOG)
    compensating_changes = history.compensating_changes(
        students, from_typed_log(typed_log, STUDENTS), STUDENTS, at
    )
    numbered_changes = number_rows(
        compensating_changes,
        [STUDENTS.key],
        "change_id",
        max_value(typed_log.select("log_id")),
    )
    changes = add_audit_metadata(numbered_changes, run.now, user_name)
    tables = {STUDENTS.stored_as: apply_changes(students, changes, STUDENTS)}
    if run.has(GROUPS):
        tables[GROUPS.stored_as] = ChildCounter(GROUPS, STUDENTS).adjust(
            run.read(GROUPS), changes
        )
    return (
        changes,
        run.publish(tables, {STUDENTS_LOG: to_typed_log(changes, STUDENTS)})[
            STUDENTS.stored_as
        ],
    )
