"""Differences between the development and production schemas of each requested pair.

Schema names are case-insensitive. Pairs that reference an unknown schema produce no rows, except in
`catalog_scan`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators.comparison import unpivot_schema_pairs
from rowtrail.operators.skew import skew_join
from rowtrail.plans.schemas.snapshot import read_catalog, read_comparison
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import SCHEMA_PAIRS


def catalog_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check that both schemas of each pair exist and count their tables and procedures.

    Writes unknown schemas to the ``errors`` table.
    """
    requested_schemas = unpivot_schema_pairs(read_table(spark, data_dir, SCHEMA_PAIRS))
    joined = skew_join(
        requested_schemas, read_catalog(spark, data_dir).contents(), ["owner"], "left"
    ).fillna(False, ["known"])
    schema_stats = materialize(
        joined.select("pair_id", "side", "owner", "known", "n_tables", "n_procedures")
    )
    errors = schema_stats.filter("NOT known").selectExpr(
        "pair_id", "side", "owner", "'unknown_schema' AS error"
    )
    OutputFolder(spark, output_dir).replace("errors", errors)
    return schema_stats


def schema_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and procedures that exist in only one schema of a pair, and which side is missing them."""
    comparison = read_comparison(spark, data_dir)
    missing_in_expr = "if(reason = 'missing', 'prod', 'dev') AS missing_in"
    return comparison.for_pairs(
        comparison.one_sided, "object_type", "object_name", missing_in_expr
    )


def schema_obsolete_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the production-only tables and procedures that a migration would drop."""
    comparison = read_comparison(spark, data_dir)
    obsolete_objects = comparison.one_sided.filter("reason = 'obsolete'")
    return comparison.for_pairs(
        obsolete_objects, "prod AS owner", "object_type", "object_name"
    )


def schema_changed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables whose column names or types differ, with both structures. Column size and order are ignored."""
    comparison = read_comparison(spark, data_dir)
    columns = (
        "table_name",
        "dev_columns",
        "prod_columns",
        "dev_structure",
        "prod_structure",
    )
    return comparison.for_pairs(comparison.changed_structures(), *columns)


def schema_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level drift for tables in both schemas, including size and nullability changes."""
    comparison = read_comparison(spark, data_dir)
    type_exprs = ("in_dev.data_type AS dev_type", "in_prod.data_type AS prod_type")
    return comparison.for_pairs(
        comparison.column_differences(),
        "table_name",
        "column_name",
        "difference",
        *type_exprs,
    )


def schema_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary, unique and foreign keys missing on one side of a common table, ignoring constraint names."""
    comparison = read_comparison(spark, data_dir)
    name_expr = "nvl(in_dev, in_prod).constraint_name AS constraint_name"
    missing_in_expr = "if(in_dev IS NULL, 'dev', 'prod')"
    differences = comparison.key_differences()
    return comparison.for_pairs(
        differences,
        "table_name",
        "constraint_type",
        name_expr,
        f"{missing_in_expr} AS missing_in",
    )


def schema_changed_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List procedures that exist in both schemas with different source code, which a name-only comparison misses."""
    comparison = read_comparison(spark, data_dir)
    length_exprs = ("in_dev.length AS dev_length", "in_prod.length AS prod_length")
    return comparison.for_pairs(
        comparison.changed_procedures(), "object_name", *length_exprs
    )


def schema_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, changed and obsolete objects per schema pair to identify the schemas that need migrating."""
    return read_comparison(spark, data_dir).drift()


def renamed_table_candidates(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.8
) -> DataFrame:
    """Flag tables a migration would drop while creating one with similar columns; a rename would avoid data loss."""
    comparison = read_comparison(spark, data_dir)
    return comparison.for_pairs(
        comparison.rename_candidates(min_similarity),
        "dev_table",
        "prod_table",
        "similarity",
    )
