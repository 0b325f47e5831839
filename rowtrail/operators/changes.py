"""Change rows, the CDC format shared by all operators, and conversions to and from the log formats.

A change row has ``op`` (I, U or D) and full ``before`` and ``after`` row images as structs; a missing
image is null. A logged change also has ``change_id``, ``change_time`` and ``user_name``. Logs are
stored in arrival order, so always use `CHANGE_ORDER` for event order.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit, struct, to_json

from rowtrail.functions.images import LOSSLESS_JSON_OPTIONS, format_row_image
from rowtrail.functions.times import time_literal
from rowtrail.model import Field, TableSpec
from rowtrail.operators.frames import derive_columns, last_per_key
from rowtrail.operators.sequence import number_rows

CHANGE_ORDER = ("change_time", "change_id")
ACTIONS = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}
OP_TO_ACTION_SQL = (
    "CASE op WHEN 'I' THEN 'INSERT' WHEN 'U' THEN 'UPDATE' WHEN 'D' THEN 'DELETE' END"
)
_IMAGE_COLUMNS = ("before", "after")


def row_struct(spec: TableSpec, prefix: str = "") -> str:
    """Return SQL that packs the columns named ``prefix`` + field into a row image struct."""
    return f"struct({', '.join(f'{prefix}{column} AS {column}' for column in spec.columns)})"


def old_new_column_exprs(fields: Iterable[Field]) -> list[str]:
    """Return SQL expressions that flatten the images into pairs of ``old_`` and ``new_`` columns."""
    image_prefixes = (("before", "old"), ("after", "new"))
    return [
        f"{image}.{field.name} AS {prefix}_{field.name}"
        for field in fields
        for image, prefix in image_prefixes
    ]


def explode_changes_by_key(changes: DataFrame, *key: str) -> DataFrame:
    """Return one row per change and affected key, keeping only the images that belong to that key.

    A key update therefore becomes a delete of the old key and an insert of the new one.
    """
    key_unchanged = " AND ".join(f"before.{column} = after.{column}" for column in key)
    key_exprs = [
        *(f"before.{column}" for column in key),
        *(f"if({key_unchanged}, NULL, after.{column})" for column in key),
    ]
    exploded = changes.drop(*key, "op").selectExpr(
        "*", f"stack(2, {', '.join(key_exprs)}) AS ({', '.join(key)})"
    )
    matches_key = {
        side: " AND ".join(f"{side}.{column} = {column}" for column in key)
        for side in _IMAGE_COLUMNS
    }
    return derive_columns(
        exploded.filter(key_not_null_sql(key)),
        **{side: f"if({matches_key[side]}, {side}, NULL)" for side in _IMAGE_COLUMNS},
    )


def key_not_null_sql(key: Iterable[str]) -> str:
    """Return a SQL predicate that checks that every key column is non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in key)})"


def change_key_exprs(spec: TableSpec) -> list[str]:
    """Return SQL for each key column, taken from the before image or, for inserts, the after image."""
    return [f"nvl(before.{column}, after.{column})" for column in spec.key_columns]


def differences(image_pairs: DataFrame) -> DataFrame:
    """Keep the rows whose ``before`` and ``after`` images differ, and derive their ``op``."""
    op_sql = (
        "CASE WHEN before IS NULL THEN 'I' WHEN after IS NULL THEN 'D' ELSE 'U' END"
    )
    return derive_columns(
        image_pairs.filter("before IS DISTINCT FROM after"), op=op_sql
    )


def compare_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the changes from ``old_snapshot`` to ``new_snapshot``, one per changed key."""
    before = old_snapshot.selectExpr(*spec.key_columns, f"{row_struct(spec)} AS before")
    after = new_snapshot.selectExpr(*spec.key_columns, f"{row_struct(spec)} AS after")
    return differences(before.join(after, spec.key_columns, "full"))


def apply_changes(table: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge the logged ``changes`` into ``table``, upserting or deleting each key based on its latest change."""
    key = spec.key_columns
    keyed_changes = explode_changes_by_key(changes, *key).selectExpr(
        *key, *CHANGE_ORDER, "after"
    )
    upserts = (
        last_per_key(keyed_changes, key, CHANGE_ORDER)
        .filter("after IS NOT NULL")
        .select("after.*")
    )
    return (
        table.join(keyed_changes.select(*key).distinct(), key, "anti")
        .unionByName(upserts)
        .select(*spec.columns)
    )


def add_audit_metadata(
    changes: DataFrame, now: datetime | None = None, user_name: str | None = None
) -> DataFrame:
    """Add ``change_time`` and ``user_name``, defaulting to the current time and the Spark user."""
    user_name = user_name or changes.sparkSession.sparkContext.sparkUser()
    return changes.withColumns(
        {
            "change_time": time_literal(now or datetime.now()),
            "user_name": lit(user_name),
        }
    )


def assign_change_ids(changes: DataFrame, spec: TableSpec, last_id: int) -> DataFrame:
    """Replace provisional change ids with consecutive ids after ``last_id``, preserving order and breaking ties by key."""
    return number_rows(
        changes,
        [*CHANGE_ORDER, *map(expr, change_key_exprs(spec))],
        "change_id",
        last_id,
    )


def from_typed_log(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert a log with an ``old_`` and a ``new_`` column per field to change rows, dropping unknown actions."""
    return log.filter("action_type IN ('INSERT', 'UPDATE', 'DELETE')").selectExpr(
        "log_id AS change_id",
        "action_time AS change_time",
        "user_name",
        "left(action_type, 1) AS op",
        f"if(action_type = 'INSERT', NULL, {row_struct(spec, 'old_')}) AS before",
        f"if(action_type = 'DELETE', NULL, {row_struct(spec, 'new_')}) AS after",
    )


def to_typed_log(changes: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Convert change rows to a typed log (the inverse of `from_typed_log`), with ``extra_columns`` after the id."""
    return changes.selectExpr(
        "change_id AS log_id",
        *extra_columns,
        f"{OP_TO_ACTION_SQL} AS action_type",
        *old_new_column_exprs(spec.fields),
        "change_time AS action_time",
        "user_name",
    )


def with_logged_image(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the row image stored in the shared text log, as a struct (``logged``) and as text (``changed_data``).

    This is the after image for inserts and the before image otherwise.
    """
    logged = derive_columns(changes, logged="if(op = 'I', after, before)")
    return logged.withColumn("changed_data", format_row_image(spec, "logged."))


def to_audit_log(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert change rows to entries of the shared text log."""
    return with_logged_image(changes, spec).selectExpr(
        "change_id AS audit_id",
        f"'{spec.name}' AS table_name",
        f"CAST(logged.{spec.key} AS STRING) AS pk_value",
        "changed_data",
        "op AS operation_type",
        "change_time",
    )


def to_json_log(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Serialize each change's key and images as JSON, so that multiple tables can share one log losslessly."""
    key = struct(
        *(
            expr(f"if(op = 'I', after.{name}, before.{name}) AS {name}")
            for name in spec.key_columns
        )
    )
    return changes.select(
        "change_id",
        lit(spec.name).alias("table_name"),
        "op",
        to_json(key, LOSSLESS_JSON_OPTIONS).alias("key"),
        to_json("before", LOSSLESS_JSON_OPTIONS).alias("before"),
        to_json("after", LOSSLESS_JSON_OPTIONS).alias("after"),
        "change_time",
        "user_name",
    )


def from_json_log(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's change rows from a log written by `to_json_log`."""
    images = {
        side: from_json(side, spec.schema, LOSSLESS_JSON_OPTIONS)
        for side in ("before", "after")
    }
    return (
        log.filter(f"table_name = '{spec.name}'")
        .withColumns(images)
        .drop("table_name", "key")
    )
