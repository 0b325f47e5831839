"""Validate entire tables against their declared constraints.

Violations share one schema: ``table_name``, ``rule``, ``key_value`` and ``n_rows``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtrail.model import Field, TableSpec
from rowtrail.operators.frames import aggregate, derive_columns, union_all
from rowtrail.operators.skew import flag_members, skew_join


class ForeignKey(NamedTuple):
    """A foreign key: ``link`` is the column of ``child`` that references the key of ``parent``."""

    child: TableSpec
    link: Field
    parent: TableSpec


def get_foreign_keys(specs: Iterable[TableSpec]) -> Iterator[ForeignKey]:
    """Yield the foreign keys whose child and parent tables are both in ``specs``."""
    specs_by_name = {spec.name: spec for spec in specs}
    for child in specs_by_name.values():
        yield from (
            ForeignKey(child, field, specs_by_name[field.parent])
            for field in child.fields
            if field.parent in specs_by_name
        )


def too_long(spec: TableSpec) -> str:
    """Build a SQL predicate that is true if any string exceeds its declared length. It never evaluates to null."""
    length_checks = (
        f"length({field.name}) > {field.max_length}"
        for field in spec.fields
        if field.max_length
    )
    return f"({' OR '.join(length_checks) or 'false'}) IS TRUE"


def missing_required_sql(spec: TableSpec) -> str:
    """Build a SQL predicate that is true if any required column is null."""
    return (
        " OR ".join(f"{field.name} IS NULL" for field in spec.fields if field.required)
        or "false"
    )


def find_row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count 'not_null' and 'max_length' violations by row key. Only violating rows are shuffled."""
    checked_df = df.filter(
        f"{missing_required_sql(spec)} OR {too_long(spec)}"
    ).selectExpr(
        f"CAST({spec.key} AS STRING) AS key_value",
        f"stack(2, 'not_null', {missing_required_sql(spec)}, 'max_length', {too_long(spec)}) AS (rule, broken)",
    )
    counts_df = aggregate(
        checked_df.filter("broken"), ["rule", "key_value"], n_rows="count(*)"
    )
    return counts_df.selectExpr(f"'{spec.name}' AS table_name", "*")


def find_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report duplicate keys as 'primary_key' and 'composite_key' violations, ignoring keys that contain a null."""
    keys_by_rule = {
        "primary_key": [spec.key],
        "composite_key": list(spec.composite_key),
    }
    return union_all(
        aggregate(df.dropna(subset=columns), columns, n_rows="count(*)")
        .filter("n_rows > 1")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{rule}' AS rule",
            f"concat_ws('|', {', '.join(f'CAST({column} AS STRING)' for column in columns)}) AS key_value",
            "n_rows",
        )
        for rule, columns in keys_by_rule.items()
        if columns
    )


def find_missing_parents(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return ``n_children`` and ``first_child_id`` for each ``child_table`` and missing ``parent_id``.

    Children are aggregated to one row per parent before the join to avoid skew.
    """
    return union_all(
        aggregate(
            tables[child]
            .selectExpr(f"{fk_field.name} AS parent_id", child.key)
            .filter("parent_id IS NOT NULL"),
            ["parent_id"],
            n_children="count(*)",
            first_child_id=f"min({child.key})",
        )
        .join(
            tables[parent].selectExpr(f"{parent.key} AS parent_id"), "parent_id", "anti"
        )
        .selectExpr(f"'{child.name}' AS child_table", "*")
        for child, fk_field, parent in get_foreign_keys(tables)
    )


def find_recovery_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Check recovered tables for row-level violations and 'foreign_key' violations, keyed by the missing parent."""
    orphans_df = find_missing_parents(tables).selectExpr(
        "child_table AS table_name",
        "'foreign_key' AS rule",
        "CAST(parent_id AS STRING) AS key_value",
        "n_children AS n_rows",
    )
    return union_all(
        [*(find_row_violations(df, spec) for spec, df in tables.items()), orphans_df]
    )


def flag_orphans(
    df: DataFrame, spec: TableSpec, parent_tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add an ``orphan`` flag that is true if the row references a key missing from its parent table."""
    flagged_df, orphan_conditions = df, []
    for child, fk_field, parent in get_foreign_keys([*parent_tables, spec]):
        if child == spec:
            parent_keys_df = parent_tables[parent].selectExpr(
                f"{parent.key} AS {fk_field.name}"
            )
            flagged_df = flag_members(
                flagged_df, parent_keys_df, f"has_{fk_field.name}"
            )
            orphan_conditions.append(
                f"{fk_field.name} IS NOT NULL AND NOT has_{fk_field.name}"
            )
    return flagged_df.selectExpr(
        *df.columns, f"{' OR '.join(orphan_conditions) or 'false'} AS orphan"
    )


def validate_rows(
    df: DataFrame, spec: TableSpec, parent_tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add each row's load ``outcome``: 'too_long', 'not_null', 'no_parent' or 'loaded'."""
    outcome_expr = f"""
        CASE WHEN {too_long(spec)} THEN 'too_long'
             WHEN {missing_required_sql(spec)} THEN 'not_null'
             WHEN orphan THEN 'no_parent'
             ELSE 'loaded' END
    """
    return derive_columns(
        flag_orphans(df, spec, parent_tables), outcome=outcome_expr
    ).drop("orphan")


def get_missing_value_reason(field: Field) -> str:
    """Return the rejection reason for a null value or missing parent, such as 'no_customer'."""
    return f"no_{field.name.removesuffix('_id')}"


def find_violated_constraint(
    changes_df: DataFrame, spec: TableSpec, tables: Mapping[TableSpec, DataFrame]
) -> str | None:
    """Return the rejection reason for one statement's changes to one of the ``tables``, or None if they are valid.

    Only changed values are checked, so existing violations do not block the statement, and no table
    is scanned for a constraint whose columns are unchanged.
    """

    def any_changed_sql(*columns: str) -> str:
        return f"({' OR '.join(f'before.{column} IS DISTINCT FROM after.{column}' for column in columns)})"

    def get_changed_values(image: str, *columns: str) -> DataFrame:
        return (
            changes_df.filter(any_changed_sql(*columns))
            .select(*(f"{image}.{column}" for column in columns))
            .dropna()
        )

    violation_exprs = ["string(NULL)"]
    for field in spec.fields:
        is_written = f"(op = 'I' OR op = 'U' AND {any_changed_sql(field.name)})"
        if field.max_length:
            violation_exprs.append(
                f"if({is_written} AND length(after.{field.name}) > {field.max_length}, 'too_long', NULL)"
            )
        if field.required or field.name in spec.key_columns:
            violation_exprs.append(
                f"if({is_written} AND after.{field.name} IS NULL, '{get_missing_value_reason(field)}', NULL)"
            )
    changed_exprs = (f"bool_or({any_changed_sql(column)})" for column in spec.columns)
    violation, *changed_flags = changes_df.selectExpr(
        f"min(coalesce({', '.join(violation_exprs)}))", *changed_exprs
    ).collect()[0]
    if violation:
        return violation

    changed_columns = {
        column for column, is_changed in zip(spec.columns, changed_flags) if is_changed
    }
    unique_keys = {"key": spec.key_columns} | {
        field.name: [field.name] for field in spec.fields if field.unique
    }
    for name, columns in unique_keys.items():
        if changed_columns.intersection(columns):
            new_values_df = get_changed_values("after", *columns)
            existing_df = skew_join(
                tables[spec].select(*columns), new_values_df.distinct(), columns, "semi"
            )
            delta_dfs = [
                derive_columns(new_values_df, n="1"),
                derive_columns(existing_df, n="1"),
                derive_columns(get_changed_values("before", *columns), n="-1"),
            ]
            if (
                not aggregate(union_all(delta_dfs), columns, n="sum(n)")
                .filter("n > 1")
                .isEmpty()
            ):
                return f"duplicate_{name}"
    for child, fk_field, parent in (
        foreign_key
        for foreign_key in get_foreign_keys(tables)
        if not foreign_key.link.cascade
    ):
        if child == spec and fk_field.name in changed_columns:
            referenced_keys_df = (
                get_changed_values("after", fk_field.name).toDF(parent.key).distinct()
            )
            if not referenced_keys_df.join(
                tables[parent], parent.key, "anti"
            ).isEmpty():
                return get_missing_value_reason(fk_field)
        if parent == spec and spec.key in changed_columns:
            removed_keys_df = (
                get_changed_values("before", spec.key)
                .subtract(get_changed_values("after", spec.key))
                .toDF(fk_field.name)
            )
            if not skew_join(
                tables[child], removed_keys_df, [fk_field.name], "semi"
            ).isEmpty():
                return f"has_{child.noun}s"
    return None
