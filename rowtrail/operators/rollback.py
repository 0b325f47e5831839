"""Point-in-time recovery of related tables from the shared text audit log."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, struct, when

from rowtrail.functions.images import (
    is_well_formed_image,
    split_by_layout,
    split_by_name,
    parse_image_fields,
)
from rowtrail.model import Tables, TableSpec
from rowtrail.operators.audit import (
    AUDIT_ORDER,
    IS_ROW_CHANGE,
    ROW_KEY,
    get_keyed_entries,
    filter_after,
    filter_up_to,
)
from rowtrail.operators.frames import (
    aggregate,
    first_per_key,
    last_per_key,
    pack_tables,
    stack_tables,
    unpack_tables,
)
from rowtrail.sources.scratch import materialize


def rebuild_from_log(
    log: DataFrame, specs: Sequence[TableSpec], as_of: datetime
) -> Tables:
    """Rebuild the tables from the log alone, using each row's latest entry up to ``as_of``.

    Updates log the before image, so updated rows are one version behind; `reconstruct_tables_as_of`
    avoids this. All tables share one scan of the log, and only the entries in the result are decoded.
    """
    latest_entries = last_per_key(
        get_keyed_entries(filter_up_to(log, as_of), specs), ROW_KEY, AUDIT_ORDER
    )
    active_rows = _with_decoded_images(
        latest_entries.filter("operation_type != 'D'"), specs, split_by_name
    )
    packed = active_rows.selectExpr(
        *ROW_KEY, *(f"logged_{spec.name} AS {spec.name}" for spec in specs)
    )
    return unpack_tables(materialize(packed), specs)


def reconstruct_tables_as_of(
    log: DataFrame, tables: Mapping[TableSpec, DataFrame], as_of: datetime
) -> Tables:
    """Reconstruct the tables at ``as_of`` by working back from the current rows, adding an ``origin`` column.

    A row's first entry after ``as_of`` holds its state at that time ('log', or 'damaged' if the image is
    malformed). A row with no such entry has not changed since ('table').
    """
    later_entries = get_keyed_entries(
        filter_after(log, as_of).filter(IS_ROW_CHANGE), tables
    )
    is_well_formed = coalesce(
        *(
            when(_table_filter(spec), is_well_formed_image("changed_data", spec))
            for spec in tables
        )
    )
    first_entries = _with_decoded_images(
        first_per_key(later_entries, ROW_KEY, AUDIT_ORDER), tables, split_by_layout
    )
    joined = first_entries.withColumn("readable", is_well_formed).join(
        pack_tables(tables), list(ROW_KEY), "full"
    )
    packed = joined.filter("operation_type IS DISTINCT FROM 'I'").selectExpr(
        *ROW_KEY,
        "CASE WHEN operation_type IS NULL THEN 'table' WHEN readable THEN 'log' ELSE 'damaged' END AS origin",
        *(f"nvl(logged_{spec.name}, {spec.name}) AS {spec.name}" for spec in tables),
    )
    return unpack_tables(materialize(packed), tables, "origin")


def find_deleted_rows(log: DataFrame, table: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows missing from the table whose latest log entry is a delete, with a ``deleted_at`` timestamp."""
    latest_deletes = last_per_key(
        get_keyed_entries(log, [spec]), ROW_KEY, AUDIT_ORDER
    ).filter("operation_type = 'D'")
    deleted = latest_deletes.withColumnRenamed("row_id", spec.key).join(
        table, spec.key, "anti"
    )
    split_images = deleted.withColumn("texts", split_by_layout("changed_data", spec))
    return split_images.select(
        spec.key, *parse_image_fields("texts", spec), expr("change_time AS deleted_at")
    )


def summarize_rollback(
    current: Mapping[TableSpec, DataFrame], restored: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count each table's rows before and after a rollback, and the rows it removes and recovers."""
    current_keys = stack_tables(current).selectExpr(*ROW_KEY, "true AS is_stored")
    restored_keys = stack_tables(restored).selectExpr(*ROW_KEY, "true AS is_restored")
    return aggregate(
        current_keys.join(restored_keys, list(ROW_KEY), "full"),
        ["table_name"],
        rows_now="count(is_stored)",
        rows_restored="count(is_restored)",
        rows_lost="count_if(is_restored IS NULL)",
        rows_revived="count_if(is_stored IS NULL)",
    )


def _table_filter(spec: TableSpec) -> Column:
    return expr(f"table_name = '{spec.name}'")


def _with_decoded_images(
    entries: DataFrame,
    specs: Iterable[TableSpec],
    split_image: Callable[[str, TableSpec], Column],
) -> DataFrame:
    """Add a ``logged_<table>`` struct per table: the decoded image for that table's entries, otherwise null."""
    split_exprs, struct_exprs = {}, {}
    for spec in specs:
        name = f"logged_{spec.name}"
        split_exprs[name] = when(_table_filter(spec), split_image("changed_data", spec))
        struct_exprs[name] = when(
            _table_filter(spec), struct(*parse_image_fields(name, spec))
        )
    return entries.withColumns(split_exprs).withColumns(struct_exprs)
