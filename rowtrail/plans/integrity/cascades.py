"""Cascading deletes from parent tables to child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators.audit import AUDIT_ORDER
from rowtrail.operators.cascade import delete_cascading
from rowtrail.operators.changes import assign_change_ids, to_audit_log, to_typed_log
from rowtrail.operators.frames import derive_columns, max_value, stack_tables, union_all
from rowtrail.operators.requests import get_deliveries
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.runs import RequestRun
from rowtrail.sources.tables import (
    GROUPS,
    SCHOOL_SPECS,
    SHOP_SPECS,
    STUDENTS,
    STUDENTS_LOG,
)


def cascade_delete(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested groups, cascade to their students, and log each deleted student.

    Writes the remaining groups and students and appends to the log. Returns the deleted rows, each with
    the earliest request for its group.
    """
    run = RequestRun(
        spark, data_dir, output_dir, [GROUPS], "cascade_delete", kinds=["DELETE"]
    )
    deletions = delete_cascading(
        run.read_all(SCHOOL_SPECS), {GROUPS: get_deliveries(run.feed, GROUPS, "D")}
    )
    changes = assign_change_ids(
        deletions[STUDENTS].changes,
        STUDENTS,
        max_value(run.read(STUDENTS_LOG).select("log_id")),
    )
    outputs = {
        spec.stored_as: deletion.survivors for spec, deletion in deletions.items()
    }
    run.publish(outputs, {STUDENTS_LOG: to_typed_log(changes, STUDENTS)})
    deleted_rows = stack_tables(
        {spec: deletion.deleted for spec, deletion in deletions.items()}
    )
    return deleted_rows.selectExpr(
        "table_name",
        "row_id AS id",
        "name",
        "nvl(group_id, row_id) AS group_id",
        "request_id",
    )


def cascade_delete_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    last_audit_id: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the requested customers, orders and items, cascading from customers to orders to items.

    Writes the remaining rows of all three tables and one audit entry per deleted row, numbered after
    ``last_audit_id`` with children before their parents. Returns the deleted rows and their cause.
    """
    run = RequestRun(
        spark,
        data_dir,
        output_dir,
        SHOP_SPECS,
        "cascade_delete_chain",
        last_audit_id,
        kinds=["DELETE"],
    )
    deletions = delete_cascading(
        run.read_all(SHOP_SPECS),
        {spec: get_deliveries(run.feed, spec, "D") for spec in SHOP_SPECS},
    )
    entries = union_all(
        derive_columns(to_audit_log(deletions[spec].changes, spec), height=str(height))
        for height, spec in enumerate(SHOP_SPECS[::-1])
    )
    numbered_entries = number_rows(
        entries, [*AUDIT_ORDER, "height", "pk_value"], "audit_id", last_audit_id
    )
    outputs = {
        spec.stored_as: deletion.survivors for spec, deletion in deletions.items()
    }
    run.publish({**outputs, "new_audit_entries": numbered_entries.drop("height")})
    deleted_rows = stack_tables(
        {spec: deletion.deleted for spec, deletion in deletions.items()}
    )
    return deleted_rows.selectExpr(
        "table_name", "row_id", "nvl(customer_id, order_id) AS parent_id", "cause"
    )
