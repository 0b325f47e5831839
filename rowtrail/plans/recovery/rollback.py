"""Jobs that recover the shop tables from the shared audit log."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.times import time_literal
from rowtrail.model import Tables
from rowtrail.operators import audit, rollback
from rowtrail.operators.constraints import flag_orphans, find_recovery_violations
from rowtrail.operators.frames import aggregate, fill_missing_counts, stack_tables
from rowtrail.operators.skew import flag_members
from rowtrail.sources.exports import read_table, read_tables
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CUSTOMERS,
    DAILY_AUDIT_LOG,
    ORDERS,
    SHOP_SPECS,
    SHOP_TABLE_NAMES,
)


def rollback_tables(
    spark: SparkSession, data_dir: str, *, at: datetime, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the shop tables as of ``at`` from the audit log alone, for use when the tables are lost.

    Writes the violations, the entries with invalid keys, the three tables and the log up to ``at``.
    Returns the rebuilt rows of all tables; ``orphan`` flags those whose parent was not rebuilt.
    """
    rebuilt_tables = _roll_back(
        read_table(spark, data_dir, DAILY_AUDIT_LOG),
        at,
        OutputFolder(spark, output_dir),
    )
    combined_rows = stack_tables(
        {
            spec: flag_orphans(df, spec, rebuilt_tables)
            for spec, df in rebuilt_tables.items()
        }
    )
    return combined_rows.selectExpr("* EXCEPT (orphan)", "orphan")


def rollback_by_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    offset_ms: int,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll back the shop tables by ``offset_ms`` and summarize the impact on each table and the log.

    Writes the same outputs as `rollback_tables`. The target time is persisted in the output folder, so a rerun
    completes the same rollback instead of starting a later one. Reusing the folder with a different
    ``offset_ms`` or ``now`` raises ValueError.
    """
    output = OutputFolder(spark, output_dir)
    offset = timedelta(milliseconds=offset_ms)
    requested_params = {
        "offset_ms": offset_ms,
        "now": (now or datetime.now()).isoformat(),
    }
    saved_params = json.loads(output.pin("rollback.json", json.dumps(requested_params)))
    if saved_params["offset_ms"] != offset_ms or (
        now and saved_params != requested_params
    ):
        raise ValueError(
            f"{output.root} holds the rollback {saved_params}; use a new folder for another"
        )
    at = datetime.fromisoformat(saved_params["now"]) - offset
    log = read_table(spark, data_dir, DAILY_AUDIT_LOG)
    summary = rollback.summarize_rollback(
        read_tables(spark, data_dir, SHOP_SPECS), _roll_back(log, at, output)
    )
    trimmed_entries = audit.filter_after(audit.prune_partitions_before(log, at), at)
    trimmed_counts = aggregate(
        trimmed_entries, ["table_name"], entries_trimmed="count(DISTINCT audit_id)"
    )
    counts = fill_missing_counts(
        summary.join(trimmed_counts, "table_name", "full"), table_name=SHOP_TABLE_NAMES
    )
    return counts.select(
        "table_name", time_literal(at).alias("target_time"), *counts.columns[1:]
    )


def rollback_true_state(
    spark: SparkSession, data_dir: str, *, at: datetime, output_dir: str | None = None
) -> DataFrame:
    """Recover the actual state of the shop tables as of ``at`` from current rows and logged before images.

    Unlike `rollback_tables`, this returns no stale versions, and preserves commas in strings and rows that
    predate the log. Writes the violations and the three tables, quarantining rows with corrupt images.
    """
    log = audit.prune_partitions_before(
        read_table(spark, data_dir, DAILY_AUDIT_LOG), at
    )
    recovered_tables = rollback.reconstruct_tables_as_of(
        log, read_tables(spark, data_dir, SHOP_SPECS), at
    )
    combined_rows = stack_tables(recovered_tables)
    clean_tables = {
        spec: df.filter("origin != 'damaged'").drop("origin")
        for spec, df in recovered_tables.items()
    }
    corrupt_rows = combined_rows.filter("origin = 'damaged'").selectExpr(
        "table_name", "row_id", "'damaged_image' AS reason"
    )
    _publish(clean_tables, corrupt_rows, OutputFolder(spark, output_dir))
    return combined_rows


def recover_deleted_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Restore deleted orders from their logged row images, leaving all other rows unchanged.

    An order is ``restorable`` if its customer still exists. Writes the orders table with those rows added.
    """
    orders = read_table(spark, data_dir, ORDERS)
    deleted_orders = materialize(
        rollback.find_deleted_rows(
            read_table(spark, data_dir, AUDIT_LOG), orders, ORDERS
        )
    )
    flagged_orders = flag_members(
        deleted_orders,
        read_table(spark, data_dir, CUSTOMERS).select(CUSTOMERS.key),
        "restorable",
    )
    restored_table = orders.union(
        flagged_orders.filter("restorable").selectExpr(*ORDERS.columns)
    )
    OutputFolder(spark, output_dir).replace(ORDERS.stored_as, restored_table)
    return flagged_orders


def trim_log(
    spark: SparkSession, data_dir: str, *, at: datetime, output_dir: str | None = None
) -> DataFrame:
    """Truncate the audit log after ``at`` to match tables restored from a backup taken at that time.

    Writes and returns the retained entries. Later entries are written to ``trimmed_entries``.
    """
    log = read_table(spark, data_dir, AUDIT_LOG)
    outputs = {
        AUDIT_LOG.stored_as: audit.filter_up_to(log, at),
        "trimmed_entries": audit.filter_after(log, at),
    }
    return OutputFolder(spark, output_dir).replace_all(outputs)[AUDIT_LOG.stored_as]


def _roll_back(log: DataFrame, at: datetime, output: OutputFolder) -> Tables:
    retained_log = audit.filter_up_to(audit.prune_partitions_after(log, at), at)
    invalid_key_entries = audit.filter_by_tables(retained_log, SHOP_TABLE_NAMES).filter(
        audit.row_id().isNull()
    )
    quarantine = invalid_key_entries.selectExpr("*", "'unusable_key' AS reason")
    return _publish(
        rollback.rebuild_from_log(retained_log, SHOP_SPECS, at),
        quarantine,
        output,
        **{AUDIT_LOG.stored_as: retained_log},
    )


def _publish(
    tables: Tables,
    quarantine: DataFrame,
    output: OutputFolder,
    **extra_outputs: DataFrame,
) -> Tables:
    validation_outputs = {
        "violations": find_recovery_violations(tables),
        "quarantine": quarantine,
    }
    written = output.replace_all(
        {
            **validation_outputs,
            **{spec.stored_as: df for spec, df in tables.items()},
            **extra_outputs,
        }
    )
    return {spec: written[spec.stored_as] for spec in tables}
