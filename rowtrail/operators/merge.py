"""Merge requests into a table when none of them can be rejected.

Each column is then last-write-wins, which can be computed as an aggregation: no ordered scan is needed,
and partial aggregation reduces hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtrail.functions.times import floor_time
from rowtrail.model import Field, TableSpec
from rowtrail.operators.changes import row_struct
from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.requests import REQUEST_SORT_KEY
from rowtrail.operators.skew import skew_join


def patch_rows(table: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Set each column from the latest update that provides it, and add each row's ``n_updates``."""
    patches = aggregate(
        updates, [spec.key], n_updates="count(*)", **_last_provided_exprs(spec)
    )
    patched = table.join(patches, spec.key, "left")
    value_exprs = {
        field.name: _provided_value_or(field, field.name)
        for field in spec.settable_fields
    }
    return derive_columns(patched, **value_exprs).selectExpr(
        *table.columns, "nvl(n_updates, 0) AS n_updates"
    )


def requests_since_last_delete(requests: DataFrame, key: str) -> DataFrame:
    """Drop the requests that precede each key's last delete, since they cannot affect the final table."""
    last_deletes = aggregate(
        requests.filter("op = 'D'"), [key], deleted=f"max({REQUEST_SORT_KEY})"
    )
    joined = skew_join(requests, last_deletes, [key], "left")
    return joined.filter(
        f"deleted IS NULL OR {REQUEST_SORT_KEY} >= deleted"
    ).selectExpr(*requests.columns)


def upserted_states(
    table: DataFrame, requests: DataFrame, spec: TableSpec, how: str = "right"
) -> DataFrame:
    """Return the final row for each requested key as ``after``, or null if it ends up deleted.

    Inserts and updates are both upserts: they create the row with its defaults if it is absent, then
    set the provided columns. Duplicate deliveries do not change the result. With ``how="full"``, the
    table's other rows are included.
    """
    request_summary = aggregate(
        requests_since_last_delete(
            requests.filter(f"{spec.key} IS NOT NULL"), spec.key
        ),
        [spec.key],
        was_deleted="bool_or(op = 'D')",
        first_write="min(requested_at) FILTER (WHERE op != 'D')",
        **_last_provided_exprs(spec),
    )
    joined = table.selectExpr(spec.key, f"{row_struct(spec)} AS stored").join(
        request_summary, spec.key, how
    )
    base_rows = derive_columns(
        joined, stored="if(was_deleted, NULL, stored)"
    ).withColumn("stamp", floor_time("first_write", 1))

    def build_value_expr(field: Field) -> str:
        default = "stamp" if field.stamped else "0" if field.counter else "NULL"
        stored_or_default = f"if(stored IS NULL, {default}, stored.{field.name})"
        return (
            stored_or_default
            if field.counter
            else _provided_value_or(field, stored_or_default)
        )

    merged = derive_columns(
        base_rows,
        **{field.name: build_value_expr(field) for field in spec.value_fields},
    )
    is_absent = "stored IS NULL AND first_write IS NULL"
    return merged.selectExpr(
        spec.key, f"if({is_absent}, NULL, {row_struct(spec)}) AS after"
    )


def upsert(table: DataFrame, requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the full table after applying the requests; see `upserted_states`."""
    return (
        upserted_states(table, requests, spec, "full")
        .filter("after IS NOT NULL")
        .select("after.*")
    )


def find_unique_violations(
    table: DataFrame, requests: DataFrame, spec: TableSpec, column: str
) -> DataFrame:
    """Find duplicate values of ``column`` after applying the inserts and updates as one batch.

    ``n_rows`` counts the rows with each value, and ``n_written`` counts those written by the batch.
    Pre-existing duplicates that involve no written row are not reported.
    """
    column_writes = requests.filter(f"gives_{column}")
    patched = patch_rows(table, column_writes.filter("op = 'U'"), spec).selectExpr(
        column, "n_updates > 0 AS written"
    )
    rows = patched.union(
        column_writes.filter("op = 'I'").selectExpr(column, "true AS written")
    )
    counts = aggregate(
        rows.filter(f"{column} IS NOT NULL"),
        [column],
        n_rows="count(*)",
        n_written="count_if(written)",
    )
    return counts.filter("n_rows > 1 AND n_written > 0")


def _last_provided_exprs(spec: TableSpec) -> dict[str, str]:
    """Build SQL for each column's last provided value, wrapped in a struct to distinguish explicit nulls from omitted values."""
    return {f"last_{field.name}": f"""
            max_by(struct({field.name} AS value), {REQUEST_SORT_KEY}) FILTER (WHERE op != 'D' AND gives_{field.name})
        """ for field in spec.settable_fields}


def _provided_value_or(field: Field, fallback: str) -> str:
    return f"if(last_{field.name} IS NULL, {fallback}, last_{field.name}.value)"
