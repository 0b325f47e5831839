"""Foreign key dependency analysis for migration ordering and impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators.migration import Migration, assign_positions
from rowtrail.plans.schemas.snapshot import read_catalog, read_comparison


def fk_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table dependency edges within each schema, with the number of foreign keys per edge."""
    return (
        read_catalog(spark, data_dir)
        .dependencies()
        .toDF("owner", "table_name", "depends_on", "n_keys")
    )


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each schema pair's missing and changed tables and their transitive dependencies, with hop counts."""
    comparison = read_comparison(spark, data_dir)
    return comparison.for_pairs(
        Migration(comparison).closure(),
        "object_name AS table_name",
        "reason",
        "distance",
    )


def dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each schema pair's tables for creation: parents before children, then cycles, then tables they block."""
    comparison = read_comparison(spark, data_dir)
    ordered_tables = assign_positions(Migration(comparison).tables_to_create())
    return comparison.for_pairs(
        ordered_tables, "object_name AS table_name", "state", "level", "position"
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dependency cycles in each migration; their foreign keys must be added after the tables are created."""
    comparison = read_comparison(spark, data_dir)
    cycle_members = Migration(comparison).cycles()
    return comparison.for_pairs(
        cycle_members, "object_name AS table_name", "cycle AS cycle_name", "cycle_size"
    )


def dependency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables, across all schemas, that a change or cascading delete on each table could affect."""
    return read_catalog(spark, data_dir).impact()


def dependency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each schema into connected components of tables that must be migrated or rolled back together."""
    return read_catalog(spark, data_dir).components()
