"""Generate DDL that migrates production to match development. The statements are never executed here."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import migration
from rowtrail.operators.frames import aggregate
from rowtrail.plans.schemas.snapshot import read_comparison
from rowtrail.session import run_concurrently
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.scratch import materialize

log = logging.getLogger(__name__)


def migration_plan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build an ordered migration plan for each schema pair: tables (parents first), then procedures, then drops.

    Writes and returns the plan. Also writes the plan as text to ``scripts``, pairs with an unknown schema to
    ``errors``, and pairs with cyclic foreign keys to ``cycle_warnings``.
    """
    comparison = read_comparison(spark, data_dir)
    columns = (
        "step",
        "action",
        "object_type",
        "object_name",
        "reason",
        "in_cycle",
        "ddl",
    )
    steps = comparison.for_pairs(migration.Migration(comparison).steps(), *columns)
    output = OutputFolder(spark, output_dir)
    plan = output.replace_all({"migration_plan": steps, "errors": comparison.errors})[
        "migration_plan"
    ]

    def write_cycle_warnings() -> None:
        cyclic_pairs = output.replace(
            "cycle_warnings",
            aggregate(plan.filter("in_cycle"), ["pair_id"], n_tables="count(*)"),
        )
        if n_pairs := cyclic_pairs.count():
            log.warning(
                "%d pairs have cyclic foreign keys; see %s/cycle_warnings",
                n_pairs,
                output.root,
            )

    run_concurrently(
        spark,
        write_cycle_warnings,
        lambda: output.write_lines("scripts", migration.render_script_lines(plan)),
    )
    return plan


def ddl_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate CREATE TABLE statements, with primary and foreign keys, for tables missing from production."""
    comparison = read_comparison(spark, data_dir)
    missing_tables = comparison.one_sided.filter(
        "object_type = 'TABLE' AND reason = 'missing'"
    )
    foreign_keys = comparison.catalog.foreign_keys(with_columns=True)
    statements = materialize(
        migration.table_statements(comparison, missing_tables, foreign_keys)
    )
    return comparison.for_pairs(statements, "object_name AS table_name", "ddl")


def ddl_alter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ALTER TABLE statements for columns that differ, avoiding the data loss of recreating the table.

    A NOT NULL column cannot be added to a non-empty table, so ``ddl`` adds it as nullable and ``after_backfill``
    applies the constraint. ``needs`` identifies any manual prerequisite.
    """
    comparison = read_comparison(spark, data_dir)
    statements = migration.column_statements(comparison)
    return comparison.for_pairs(
        statements, "table_name", "column_name", "ddl", "needs", "after_backfill"
    )


def ddl_procedure_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a CREATE statement from the source lines of each procedure missing from production."""
    comparison = read_comparison(spark, data_dir)
    statements = materialize(
        migration.procedure_statements(comparison, comparison.one_sided)
    )
    return comparison.for_pairs(statements, "object_name", "ddl")


def ddl_drop_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DROP statements for production-only objects, ordering child tables before their parents."""
    comparison = read_comparison(spark, data_dir)
    ordered_drops = migration.assign_positions(
        migration.Migration(comparison).objects_to_drop()
    )
    return comparison.for_pairs(
        ordered_drops, "object_type", "object_name", "position", "ddl"
    )


def drop_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foreign keys, in any schema, that would make one of a migration's DROP TABLE statements fail."""
    comparison = read_comparison(spark, data_dir)
    blockers = migration.find_blocking_foreign_keys(comparison)
    return comparison.for_pairs(
        blockers, "owner", "constraint_name", "table_name", "obsolete_table"
    )


def routines_broken_by_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production routines that reference a table to be dropped, with the matching line count and first line."""
    comparison = read_comparison(spark, data_dir)
    broken_routines = migration.find_broken_routines(comparison)
    return comparison.for_pairs(
        broken_routines,
        "object_type",
        "object_name",
        "table_name",
        "n_lines",
        "first_line",
    )
