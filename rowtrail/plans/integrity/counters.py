"""Jobs for the denormalized member counts in the groups table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtrail.functions.times import time_literal
from rowtrail.operators.changes import from_typed_log
from rowtrail.operators.counters import ChildCounter, moves
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.runs import JobRun
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import GROUPS, STUDENTS, STUDENTS_LOG

_MEMBER_COUNTER = ChildCounter(GROUPS, STUDENTS)


def maintain_child_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll back the member counts to ``since`` using the change log, without reading the students table.

    Writes the groups. Returns each group's rolled-back count and how many students have joined and left since.
    """
    run = JobRun(spark, data_dir, output_dir, "maintain_child_counts", since)
    changes = from_typed_log(run.read(STUDENTS_LOG), STUDENTS)
    membership_changes = moves(
        changes.filter(col("change_time") >= time_literal(since)), _MEMBER_COUNTER.link
    )
    groups = materialize(
        _MEMBER_COUNTER.tally(run.read(GROUPS), membership_changes, undo=True)
    )
    run.publish({GROUPS.stored_as: groups.select(*GROUPS.columns)})
    return groups.select("id", "n_joined", "n_left", "c_val")


def repair_child_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recompute member counts, write the corrected groups and return those whose stored count had drifted."""
    group_counts = materialize(
        _MEMBER_COUNTER.recount(
            read_table(spark, data_dir, GROUPS), read_table(spark, data_dir, STUDENTS)
        )
    )
    OutputFolder(spark, output_dir).replace(
        GROUPS.stored_as, group_counts.selectExpr("id", "name", "actual AS c_val")
    )
    mismatches = group_counts.filter("c_val IS DISTINCT FROM actual")
    return mismatches.selectExpr(
        "id", "c_val AS stored", "actual", "c_val - actual AS drift"
    )


def group_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each group's end-of-day size for every day its membership changed."""
    changes = from_typed_log(read_table(spark, data_dir, STUDENTS_LOG), STUDENTS)
    return _MEMBER_COUNTER.daily_history(read_table(spark, data_dir, STUDENTS), changes)
