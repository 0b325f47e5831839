"""Applying, logging and rolling back changes for a table with any schema and a single or composite key.

The change log for table ``name`` is ``<name>_log``. Each entry holds the full key and the before and after images.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rowtrail.model import TableSpec
from rowtrail.operators.changes import (
    CHANGE_ORDER,
    apply_changes,
    change_key_exprs,
    add_audit_metadata,
)
from rowtrail.operators.frames import max_value
from rowtrail.operators.history import compensating_changes
from rowtrail.operators.replay import Batch
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.runs import JobRun


def apply_and_log(
    table: DataFrame,
    requests: DataFrame,
    name: str,
    keys: Sequence[str],
    output: OutputFolder,
) -> None:
    """Apply requests with serial semantics, and publish the table, a new log and the ``quarantine``.

    A request has ``requested_at``, ``request_id``, ``user_name``, ``op`` (I, U or D) and the key columns, plus a value
    and a ``gives_<column>`` flag for each non-key column. An insert requires a complete key that does not exist yet.
    """
    spec = TableSpec.from_schema(name, table.schema, keys)
    result = Batch.of_requests(requests.distinct(), table, spec).apply()
    entries = _entries(result.numbered_changes(0), spec)
    output.replace_all(
        {name: result.table, f"{name}_log": entries, "quarantine": result.rejected}
    )


def undo_logged(
    source: OutputFolder,
    name: str,
    keys: Sequence[str],
    cutoff: datetime,
    output: OutputFolder,
    now: datetime | None = None,
    user_name: str | None = None,
) -> DataFrame:
    """Roll back the changes logged in ``source`` at or after ``cutoff``, then publish and return the restored table.

    The compensating changes are appended to the log, by default with the current time and user.
    """
    spec = TableSpec.from_schema(name, source.read(name).schema, keys)
    log_spec = TableSpec.from_schema(f"{name}_log", source.read(f"{name}_log").schema)
    run = JobRun(
        source.spark, source.root, output.root, "undo_logged", name, cutoff, now=now
    )
    table, log = run.read(spec), run.read(log_spec)
    rollback = compensating_changes(table, log, spec, cutoff)
    changes = add_audit_metadata(
        number_rows(rollback, keys, "change_id", max_value(log.select("change_id"))),
        run.now,
        user_name,
    )
    return run.publish(
        {name: apply_changes(table, changes, spec)}, {log_spec: _entries(changes, spec)}
    )[name]


def _entries(changes: DataFrame, spec: TableSpec) -> DataFrame:
    key_exprs = (
        f"{expr} AS {column}"
        for expr, column in zip(change_key_exprs(spec), spec.key_columns)
    )
    return changes.selectExpr(
        *CHANGE_ORDER, "user_name", "op", *key_exprs, "before", "after"
    )
