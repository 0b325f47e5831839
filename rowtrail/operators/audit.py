"""Operators for the shared text audit log, in which several tables record one row image per change.

An insert logs the new row; an update or delete logs the old one. The log is delivered at least
once and out of order, and its keys and images may be malformed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, isnotnull, lit, when
from pyspark.sql.types import LongType

from rowtrail.functions.images import (
    extract_last_field_value,
    split_by_name,
    format_row_image,
    parse_image_fields,
)
from rowtrail.functions.times import time_literal
from rowtrail.functions.values import parse_value
from rowtrail.model import TableSpec
from rowtrail.operators.frames import (
    aggregate,
    derive_columns,
    last_per_key,
    pack_tables,
    union_all,
)
from rowtrail.operators.sequence import first_after, number_rows, scan
from rowtrail.operators.skew import HotKeys

AUDIT_ORDER = ("change_time", "audit_id")
# The id comes first because sorts are fastest when the leading key has high cardinality.
ROW_KEY = ("row_id", "table_name")
IS_ROW_CHANGE = "operation_type IN ('I', 'U', 'D')"


def row_id() -> Column:
    """Parse the entry's primary key as a long, returning null if it is invalid."""
    return parse_value(col("pk_value"), LongType())


def filter_by_tables(log: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Return the entries whose table name exactly matches one of ``table_names``."""
    return log.filter(col("table_name").isin(*table_names))


def get_keyed_entries(log: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the tables' entries that have a valid key, replacing ``pk_value`` with the parsed ``row_id``."""
    entries = filter_by_tables(log, (spec.name for spec in specs))
    return (
        entries.withColumn("row_id", row_id())
        .filter("row_id IS NOT NULL")
        .drop("pk_value")
    )


def filter_up_to(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the entries at or before ``cutoff``."""
    return log.filter(col("change_time") <= time_literal(cutoff))


def filter_after(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the entries strictly after ``cutoff``."""
    return log.filter(col("change_time") > time_literal(cutoff))


def prune_partitions_before(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Prune earlier days' partitions if the log has a ``change_day``. Callers must still filter by time."""
    return _filter_day_partitions(log, f">= DATE '{cutoff.date()}'")


def prune_partitions_after(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Prune later days' partitions. See `prune_partitions_before`."""
    return _filter_day_partitions(log, f"<= DATE '{cutoff.date()}'")


def _filter_day_partitions(log: DataFrame, comparison: str) -> DataFrame:
    if "change_day" not in log.columns:
        return log
    return log.filter(f"change_day IS NULL OR change_day {comparison}").drop(
        "change_day"
    )


def get_stored_images(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``row_id`` and text image (``stored_image``) of every stored row."""
    return union_all(
        table.withColumn("stored_image", format_row_image(spec)).selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.key} AS row_id", "stored_image"
        )
        for spec, table in tables.items()
    )


def build_initial_entries(
    tables: Mapping[TableSpec, DataFrame], now: datetime
) -> DataFrame:
    """Build one insert entry per stored row, to backfill a new log with the existing rows."""
    table_position = array_position(
        lit([spec.name for spec in tables]), col("table_name")
    )
    image = coalesce(
        *(
            when(isnotnull(spec.name), format_row_image(spec, f"{spec.name}."))
            for spec in tables
        )
    )
    numbered = number_rows(pack_tables(tables), [table_position, "row_id"], "audit_id")
    return numbered.withColumns(
        {"changed_data": image, "change_time": time_literal(now)}
    ).selectExpr(
        "audit_id",
        "table_name",
        "CAST(row_id AS STRING) AS pk_value",
        "changed_data",
        "'I' AS operation_type",
        "change_time",
    )


def decode_entries(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate one table's entries and parse their keys and images into typed columns."""
    entries = (
        filter_by_tables(log, [spec.name])
        .distinct()
        .withColumn("texts", split_by_name("changed_data", spec))
    )
    key = row_id().alias(spec.key)
    return entries.select(
        "audit_id",
        "operation_type",
        "change_time",
        key,
        *parse_image_fields("texts", spec),
    )


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest entry and the entry count (``n_entries``) per key, comparing keys as strings.

    Duplicates only affect the count, so images are never shuffled just for deduplication.
    """
    key = ["pk_value", "table_name"]
    entries = log.filter("pk_value IS NOT NULL")
    counts = aggregate(entries, key, n_entries="count(DISTINCT audit_id)")
    return (
        last_per_key(entries, key, AUDIT_ORDER)
        .join(counts, key)
        .selectExpr("table_name", "* EXCEPT (table_name)")
    )


def compact(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact entries up to ``cutoff`` to one per live row, still allowing rollback to ``cutoff`` or later."""
    old_entries = (
        filter_up_to(log, cutoff)
        .withColumn("row_id", row_id())
        .filter("row_id IS NOT NULL")
    )
    live_entries = last_per_key(old_entries, ROW_KEY, AUDIT_ORDER).filter(
        "operation_type != 'D'"
    )
    return filter_after(log, cutoff).distinct().unionByName(live_entries.drop("row_id"))


def with_before_after_images(
    log: DataFrame, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add a ``before_image`` and an ``after_image`` to each entry.

    An update's after image is the before image of the row's next entry, or the stored row if there
    is no next entry. Stored rows are therefore appended as the last entry for each key.
    """
    entries = derive_columns(
        get_keyed_entries(log.filter(IS_ROW_CHANGE), tables), is_stored="false"
    )
    stored = get_stored_images(tables).selectExpr(
        *ROW_KEY, "stored_image AS changed_data", "true AS is_stored"
    )
    old_image_sql = "if(operation_type = 'I', NULL, changed_data)"
    lookahead = {"next": first_after(f"struct({old_image_sql} AS old_image)")}
    ordered = scan(
        union_all([entries, stored]),
        ROW_KEY,
        ["is_stored", *AUDIT_ORDER],
        lookahead,
        drop_copies=True,
    )
    return ordered.filter("NOT is_stored").selectExpr(
        "audit_id",
        "table_name",
        "row_id",
        "operation_type",
        "change_time",
        f"{old_image_sql} AS before_image",
        "CASE operation_type WHEN 'I' THEN changed_data WHEN 'U' THEN next.old_image END AS after_image",
    )


def find_log_mismatches(
    log: DataFrame, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return the rows whose latest entry is inconsistent with the stored table, each with a ``finding``."""
    latest_entries = last_per_key(
        get_keyed_entries(log.filter(IS_ROW_CHANGE), tables), ROW_KEY, AUDIT_ORDER
    )
    finding_sql = """
        CASE WHEN audit_id IS NULL THEN 'never_logged'
             WHEN stored_image IS NULL THEN if(operation_type = 'D', NULL, 'unlogged_delete')
             WHEN operation_type = 'D' THEN 'unlogged_insert'
             WHEN operation_type = 'I' AND changed_data IS DISTINCT FROM stored_image THEN 'image_differs'
        END
    """
    joined = latest_entries.join(get_stored_images(tables), list(ROW_KEY), "full")
    return joined.selectExpr(
        "table_name", "row_id", f"{finding_sql} AS finding", "audit_id"
    ).filter("finding IS NOT NULL")


def value_as_of(
    probes: DataFrame,
    time_column: str,
    log: DataFrame,
    table: DataFrame,
    spec: TableSpec,
    column: str,
) -> DataFrame:
    """Add to each probe row the point-in-time value of ``column`` for its key, as of its ``time_column``.

    The value comes from the before image of the row's first later entry (``origin`` 'log'), or else from
    the stored row ('table'). If the row did not exist yet or is unknown, ``origin`` is 'none'. Probes and
    entries are unioned into one sequence per key to avoid a many-to-many join.
    """
    field = next(field for field in spec.fields if field.name == column)
    entries = filter_by_tables(log, [spec.name]).filter(
        f"{IS_ROW_CHANGE} AND pk_value IS NOT NULL"
    )
    log_rows = entries.withColumn(
        column, extract_last_field_value("changed_data", field)
    ).selectExpr(
        "pk_value",
        "false AS is_stored",
        "change_time",
        "false AS is_probe",
        "audit_id",
        "if(operation_type = 'I', 'none', 'log') AS origin",
        f"if(operation_type = 'I', NULL, {column}) AS {column}",
    )
    pk_value_sql = f"CAST({spec.key} AS STRING) AS pk_value"
    stored_rows = table.selectExpr(
        pk_value_sql, "true AS is_stored", "'table' AS origin", column
    )
    # Use the row hash as a surrogate id, so probes with the same key and time can be split across partitions.
    probe_rows = probes.selectExpr(
        pk_value_sql,
        "false AS is_stored",
        f"{time_column} AS change_time",
        "true AS is_probe",
        "xxhash64(*) AS audit_id",
        "struct(*) AS probe",
    )
    resolved = scan(
        union_all([log_rows.distinct(), stored_rows, probe_rows]),
        ["pk_value"],
        ["is_stored", "change_time", "is_probe", "audit_id"],
        {"answer": first_after(f"if(origin IS NULL, NULL, struct(origin, {column}))")},
        hot=HotKeys.of(union_all([log_rows, probe_rows]), ["pk_value"]),
    )
    return derive_columns(
        resolved.filter("is_probe"), answer="if(change_time IS NULL, NULL, answer)"
    ).selectExpr("probe.*", f"answer.{column}", "nvl(answer.origin, 'none') AS origin")
