"""Operators for the change request feed: one wide table of inserts, updates and deletes for many tables.

A request sets only the columns listed in its ``set_columns``, and may explicitly set them to null.
Delivery is at-least-once and out of order; `REQUEST_ORDER` defines the logical order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from rowtrail.functions.times import floor_time
from rowtrail.model import TableSpec
from rowtrail.operators.changes import ACTIONS
from rowtrail.operators.constraints import get_foreign_keys
from rowtrail.operators.frames import (
    aggregate,
    derive_columns,
    fill_missing_counts,
    max_value,
    stack_tables,
)
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.scratch import materialize

REQUEST_ORDER = ("requested_at", "request_id")
REQUEST_SORT_KEY = "struct(requested_at, request_id)"


def get_deliveries(feed: DataFrame, spec: TableSpec, ops: str = "IUD") -> DataFrame:
    """Return one table's requests for the given operations, including duplicate deliveries.

    Each row has the request's id, time and user, ``op``, the key, and for each settable column
    its value (null if omitted) and a ``gives_<column>`` flag.
    """
    actions = ", ".join(repr(ACTIONS[op]) for op in ops)
    value_exprs = []
    for field in spec.settable_fields:
        is_set = f"array_contains(set_columns, '{field.name}') IS TRUE"
        value_exprs += [
            f"if({is_set}, {field.name}, NULL) AS {field.name}",
            f"{is_set} AS gives_{field.name}",
        ]
    return feed.filter(
        f"upper(table_name) = '{spec.name}' AND upper(query_type) IN ({actions})"
    ).selectExpr(
        *REQUEST_ORDER,
        "user_name",
        "left(upper(query_type), 1) AS op",
        f"{_key_column(spec)} AS {spec.key}",
        *value_exprs,
    )


def get_deduplicated_requests(
    feed: DataFrame, spec: TableSpec, ops: str = "IUD"
) -> DataFrame:
    """Return the result of `get_deliveries` with duplicate deliveries removed."""
    return get_deliveries(feed, spec, ops).distinct()


def requested_keys(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys of all requests for the table, including those with unsupported query types."""
    return feed.filter(f"upper(table_name) = '{spec.name}'").selectExpr(
        f"{_key_column(spec)} AS {spec.key}"
    )


def get_referenced_keys(
    feed: DataFrame, tables: Mapping[TableSpec, DataFrame], spec: TableSpec
) -> list[DataFrame]:
    """Return the keys of ``spec`` that appear in the table, its child tables and the requests.

    Keys generated above these cannot collide or accidentally match an orphan row's foreign key.
    """
    key_dfs = [tables[spec].select(spec.key), requested_keys(feed, spec)]
    for child, foreign_key, parent in get_foreign_keys(tables):
        if parent == spec:
            key_dfs += [
                tables[child].select(foreign_key.name),
                get_deliveries(feed, child, "IU").select(foreign_key.name),
            ]
    return key_dfs


def last_used_key(*key_dfs: DataFrame, first_key: int | None = None) -> int:
    """Return the high-water mark for key generation: the largest key, or ``first_key - 1`` if that is higher."""
    return (
        max_value(*key_dfs)
        if first_key is None
        else max(max_value(*key_dfs), first_key - 1)
    )


def with_defaults(requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark every column of an insert as set, defaulting omitted ones to the request time, zero (counters) or null."""
    column_exprs = {}
    for field in spec.value_fields:
        is_set_col = f"gives_{field.name}"
        column_exprs[is_set_col] = expr(
            "op = 'I'" if field.counter else f"op = 'I' OR {is_set_col}"
        )
        if field.counter:
            column_exprs[field.name] = lit(0).cast(field.type)
        elif field.stamped:
            is_omitted = expr(f"op = 'I' AND NOT {is_set_col}")
            column_exprs[field.name] = when(
                is_omitted, floor_time("requested_at", 1)
            ).otherwise(col(field.name))
    return requests.withColumns(column_exprs)


def classify_requests(feed: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Uppercase table names and query types, deduplicate, and add ``n_deliveries`` and a validation ``verdict``."""

    def settable_columns_sql(spec: TableSpec) -> str:
        return f"array({', '.join(repr(field.name) for field in spec.settable_fields)})"

    validation_sql = f"""
        CASE WHEN (query_type IN ('INSERT', 'UPDATE', 'DELETE')) IS NOT TRUE THEN 'unsupported_type'
             WHEN (table_name IN ({_table_names_sql(specs)})) IS NOT TRUE THEN 'unknown_table'
             WHEN query_type != 'INSERT' AND {_case_by_table_sql(specs, _key_column)} IS NULL THEN 'missing_key'
             WHEN query_type = 'DELETE' THEN 'ok'
             WHEN nvl(array_size(set_columns), 0) = 0 THEN 'nothing_given'
             WHEN size(array_except(set_columns, {_case_by_table_sql(specs, settable_columns_sql)})) > 0 THEN 'unknown_column'
             ELSE 'ok' END
    """
    return derive_columns(
        aggregate(_normalize_names(feed), feed.columns, n_deliveries="count(*)"),
        verdict=validation_sql,
    )


def preview_affected_rows(
    feed: DataFrame, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count total requests, unmatched requests and affected rows for each table's updates and deletes."""
    query_types = ("UPDATE", "DELETE")
    key_counts = aggregate(
        _get_request_targets(feed, tables, query_types),
        ["table_name", "query_type", "row_id"],
        n="count(*)",
    )
    existing_keys = stack_tables(tables).selectExpr(
        "table_name", "row_id", "true AS found"
    )
    counts = aggregate(
        key_counts.join(existing_keys, ["table_name", "row_id"], "left"),
        ["table_name", "query_type"],
        n_requests="sum(n)",
        n_not_found="sum(n) FILTER (WHERE found IS NULL)",
        n_rows="count(found)",
    )
    return fill_missing_counts(
        counts, table_name=[spec.name for spec in tables], query_type=query_types
    )


def assign_keys(
    feed: DataFrame, tables: Mapping[TableSpec, DataFrame], first_key: int | None = None
) -> DataFrame:
    """Assign each insert a ``row_id``: its explicit key, or one ``generated`` above all known keys, at least ``first_key``."""
    inserts = materialize(_get_request_targets(feed, tables, ["INSERT"]))
    keys = (
        stack_tables(tables)
        .select("table_name", "row_id")
        .union(inserts.select("table_name", "row_id"))
    )
    key_stats = aggregate(
        keys,
        ["table_name"],
        last_key="nvl(max(row_id), 0)",
        n_new="count_if(row_id IS NULL)",
    )
    # Number all tables in a single sort, then offset each table's row numbers to start after its last key.
    offset_cases, n_preceding = [], 0
    for name, last_key, n_new in sorted(key_stats.collect()):
        start = last_key if first_key is None else max(last_key, first_key - 1)
        offset_cases.append(f"WHEN '{name}' THEN {start - n_preceding}L")
        n_preceding += n_new
    offset_sql = (
        f"CASE table_name {' '.join(offset_cases)} END" if offset_cases else "0"
    )
    numbered = number_rows(
        inserts.filter("row_id IS NULL"), ["table_name", *REQUEST_ORDER], "row_id"
    )
    generated_keys = numbered.selectExpr(
        "request_id",
        "table_name",
        f"row_id + {offset_sql} AS row_id",
        "true AS generated",
    )
    explicit_keys = inserts.filter("row_id IS NOT NULL").selectExpr(
        "request_id", "table_name", "row_id", "false AS generated"
    )
    return generated_keys.union(explicit_keys)


def _get_request_targets(
    feed: DataFrame, specs: Collection[TableSpec], query_types: Sequence[str]
) -> DataFrame:
    """Return deduplicated requests of the given query types with their target ``row_id``."""
    filtered = (
        _normalize_names(feed)
        .filter(f"table_name IN ({_table_names_sql(specs)})")
        .filter(col("query_type").isin(*query_types))
    )
    row_id_sql = f"{_case_by_table_sql(specs, _key_column)} AS row_id"
    return filtered.selectExpr(
        *REQUEST_ORDER, "table_name", "query_type", row_id_sql
    ).distinct()


def _normalize_names(feed: DataFrame) -> DataFrame:
    return derive_columns(
        feed, table_name="upper(table_name)", query_type="upper(query_type)"
    )


def _key_column(spec: TableSpec) -> str:
    return spec.request_key or spec.key


def _table_names_sql(specs: Iterable[TableSpec]) -> str:
    return ", ".join(repr(spec.name) for spec in specs)


def _case_by_table_sql(
    specs: Iterable[TableSpec], build_expr: Callable[[TableSpec], str]
) -> str:
    return f"CASE table_name {' '.join(f'WHEN {spec.name!r} THEN {build_expr(spec)}' for spec in specs)} END"
