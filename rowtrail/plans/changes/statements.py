"""Change jobs driven by predicates, single-row operations or scripts instead of a request feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtrail.model import Tables
from rowtrail.operators import edits
from rowtrail.operators.changes import (
    change_key_exprs,
    add_audit_metadata,
    to_audit_log,
    to_typed_log,
)
from rowtrail.operators.frames import derive_columns, max_value, union_all
from rowtrail.operators.scripts import StatementResult, ScriptRunner
from rowtrail.operators.sequence import number_rows
from rowtrail.operators.skew import flag_members
from rowtrail.session import run_concurrently
from rowtrail.sources.exports import by_stored_name, find_referenced_specs
from rowtrail.sources.runs import JobRun
from rowtrail.sources.scratch import materialize_and_count
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CUSTOMERS,
    LINE_ITEMS,
    ORDERS,
    SCHOOL_SPECS,
    SHOP_SPECS,
    STUDENTS,
    STUDENTS_LOG,
)


def update_where(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: Decimal,
    below: int,
    status_code: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Multiply order amounts under ``below`` by ``factor`` for customers with the given status, rounding to cents.

    Writes the orders and the before and after images of matched rows, and reports the match count.
    Returns the orders with a ``matched`` flag.
    """
    run = JobRun(
        spark, data_dir, output_dir, "update_where", factor, below, status_code
    )
    orders, n_matched = _match_orders(run, below, status_code)
    edit = edits.update(orders, {"amount": col("amount") * factor}, col("matched"))
    _publish(edit.without("matched"), run, matched_rows=n_matched)
    return edit.table


def delete_where(
    spark: SparkSession,
    data_dir: str,
    *,
    below: int,
    status_code: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete orders with an amount under ``below`` for customers with the given status.

    A null amount or status never matches. Writes the remaining orders and the before images of deleted
    rows, and reports the delete count. Returns the remaining orders.
    """
    run = JobRun(spark, data_dir, output_dir, "delete_where", below, status_code)
    orders, n_matched = _match_orders(run, below, status_code)
    edit = edits.delete(orders, col("matched")).without("matched")
    return _publish(edit, run, deleted_rows=n_matched)


def keyed_table_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    changes: Sequence[Mapping],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply inserts, updates and deletes by id to an (id, val) table with non-unique ids.

    Writes and returns the table. Reports each change's affected row count and whether its id was found.
    """
    run = JobRun(spark, data_dir, output_dir, "keyed_table_changes", changes)
    table = run.read(LINE_ITEMS).selectExpr(
        "l_orderkey AS id", "l_extendedprice AS val"
    )
    count_actions = []
    for change in changes:
        match change["query_type"].upper():
            case "INSERT":
                table, affected_rows = edits.insert_row(
                    table, id=change["id"], val=change["val"]
                )
            case "UPDATE":
                table, affected_rows = edits.update_by_id(
                    table, "id", change["id"], val=change["val"]
                )
            case "DELETE":
                table, affected_rows = edits.delete_by_id(table, "id", change["id"])
            case query_type:
                raise ValueError(f"Unsupported query type {query_type}")
        count_actions.append(affected_rows.count)
    written, *counts = run_concurrently(
        spark, lambda: run.publish({"id_values": table})["id_values"], *count_actions
    )
    run.output.report(
        changes=[
            {**change, "affected_rows": n, "found": n > 0}
            for change, n in zip(changes, counts)
        ]
    )
    return written


def run_request_script(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[Mapping],
    first_key: int | None = None,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run declarative requests sequentially on the shop or school tables, each seeing the preceding changes.

    Enforces key, not-null and length constraints, but not foreign keys. Writes the changed tables, appends
    to their logs and reports affected row counts only if every request succeeds. Returns the result of the
    last SELECT, or the report if there is none.
    """
    run = JobRun(
        spark, data_dir, output_dir, "run_request_script", requests, first_key, now=now
    )
    tables = run.read_all(
        find_referenced_specs(
            SHOP_SPECS + SCHOOL_SPECS, _extract_sql_fragments(requests)
        )
    )
    runner = ScriptRunner(spark, by_stored_name(tables), tables, run.now, first_key)
    results = runner.run(requests)
    _publish_script(run, runner, tables, results)
    select_results = [result.rows for result in results if result.rows is not None]
    report = [(result.query_type, result.n_affected) for result in results]
    return (
        select_results[-1]
        if select_results
        else spark.createDataFrame(report, "query_type STRING, affected_rows BIGINT")
    )


def audited_bulk_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    statements: Sequence[Mapping],
    first_key: int | None = None,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run bulk statements with all key and foreign key constraints enforced, and log every affected row.

    A statement that violates a constraint changes and logs nothing; later statements still run. Writes the
    tables, appends to their logs, and reports each statement's affected row count or rejection reason.
    Returns the new shared audit log entries, each with the ``step`` of its statement.
    """
    run = JobRun(
        spark,
        data_dir,
        output_dir,
        "audited_bulk_changes",
        statements,
        first_key,
        now=now,
    )
    spec_groups = (
        specs
        for specs in (SHOP_SPECS, SCHOOL_SPECS)
        if find_referenced_specs(specs, _extract_sql_fragments(statements))
    )
    tables = run.read_all(spec for specs in spec_groups for spec in specs)
    runner = ScriptRunner(
        spark, by_stored_name(tables), tables, run.now, first_key, keep_relations=True
    )
    entries = _publish_script(
        run, runner, {}, runner.run(statements, skip_violations=True)
    )
    return entries.select("audit_id", "step", *AUDIT_LOG.columns[1:])


def _extract_sql_fragments(requests: Sequence[Mapping]) -> list[object]:
    return [fragment for request in requests for fragment in request.values()]


def _publish_script(
    run: JobRun,
    runner: ScriptRunner,
    skip_if_unchanged: Tables,
    results: Sequence[StatementResult],
) -> DataFrame:
    """Write the script's tables and log entries, numbered by step and key, and return the new audit log entries."""
    spark, batches_by_log = run.output.spark, {}
    for step, result in enumerate(results, start=1):
        for spec, changes in result.changes.items():
            audited_changes = derive_columns(
                add_audit_metadata(changes, run.now),
                change_id=change_key_exprs(spec)[0],
            )
            if spec in SHOP_SPECS:
                batches_by_log.setdefault(AUDIT_LOG, []).append(
                    derive_columns(to_audit_log(audited_changes, spec), step=str(step))
                )
            elif spec == STUDENTS:
                batches_by_log.setdefault(STUDENTS_LOG, []).append(
                    derive_columns(to_typed_log(audited_changes, spec), step=str(step))
                )
    entries = {}
    for log_spec, batches in batches_by_log.items():
        id_column = log_spec.columns[0]
        max_id = (
            max_value(run.read(log_spec).select(id_column)) if run.has(log_spec) else 0
        )
        entries[log_spec] = number_rows(
            union_all(batches), ["step", id_column], id_column, max_id
        )
    original_tables = by_stored_name(skip_if_unchanged)
    run.publish(
        {
            name: df
            for name, df in runner.tables.items()
            if df is not original_tables.get(name)
        },
        entries,
    )
    run.output.report(
        requests=[
            {
                "query_type": r.query_type,
                "affected_rows": r.n_affected,
                "rejected": r.rejected,
            }
            for r in results
        ]
    )
    return (
        entries.get(AUDIT_LOG)
        or spark.read.schema(AUDIT_LOG.schema.add("step", "integer")).parquet()
    )


def _match_orders(run: JobRun, below: int, status_code: int) -> tuple[DataFrame, int]:
    customers = run.read(CUSTOMERS).filter(col("status_code") == status_code)
    flagged_orders = flag_members(
        run.read(ORDERS), customers.select(CUSTOMERS.key), "matched"
    )
    is_match = (col("matched") & (col("amount") < below)).eqNullSafe(True)
    return materialize_and_count(
        flagged_orders.withColumn("matched", is_match), "matched"
    )


def _publish(edit: edits.EditResult, run: JobRun, **metrics: int) -> DataFrame:
    written = run.publish({ORDERS.stored_as: edit.table, "changed_rows": edit.changes})
    run.output.report(**metrics)
    return written[ORDERS.stored_as]
