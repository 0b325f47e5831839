"""Creating, populating, reloading and exporting whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.values import insert_statement
from rowtrail.model import TableSpec
from rowtrail.operators.constraints import validate_rows
from rowtrail.operators.edits import generate_random_rows
from rowtrail.operators.frames import stack_tables, union_all
from rowtrail.operators.named_tables import NamedTable
from rowtrail.operators.skew import skew_join
from rowtrail.sources.exports import by_stored_name, read_table, read_tables
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import (
    GROUPS,
    LINE_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    SHOP_SPECS,
    STUDENTS,
    get_table_spec,
)

MIN_GENERATED_ROWS = 10_000


def load_related_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    table_prefix: str = "loaded_",
    output_dir: str | None = None,
) -> DataFrame:
    """Run a full load of the shop tables from their exports, enforcing all declared constraints.

    Rejecting a parent row also rejects its children. Valid rows are written and registered in the Spark
    catalog under ``table_prefix``, replacing any previous load; invalid rows are quarantined. Returns
    every row's outcome. Fails before writing if an export has a missing or wrongly typed column.
    """
    validated, loaded = {}, {}
    for spec, rows in read_tables(spark, data_dir, SHOP_SPECS, verify=True).items():
        validated[spec] = materialize(validate_rows(rows, spec, loaded))
        loaded[spec] = validated[spec].filter("outcome = 'loaded'").drop("outcome")
    outcomes = stack_tables(validated)
    rejected = outcomes.filter("outcome != 'loaded'").withColumnRenamed(
        "outcome", "reason"
    )
    output = OutputFolder(spark, output_dir)
    output.replace_all({**by_stored_name(loaded), "quarantine": rejected})

    targets = [
        NamedTable(spark, spec, table_prefix + spec.stored_as) for spec in SHOP_SPECS
    ]
    for target in reversed(targets):
        target.drop(ignore_absent=True)
    for target in targets:
        target.create(output.current_parts(target.spec.stored_as)[-1])
    return outcomes.select("table_name", "row_id", "outcome")


def table_create_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "roster_names",
    output_dir: str | None = None,
) -> DataFrame:
    """Insert all student names, then all group names, into a staging table with an auto-increment key.

    The table is created, populated by two inserts and dropped; its contents are returned. Names that
    exceed the column length are quarantined and do not consume an id.
    """
    output = OutputFolder(spark, output_dir)
    staging_table = NamedTable(
        spark,
        TableSpec.from_field_list("names", "id BIGINT, name VARCHAR(50)", key="id"),
        table,
    )
    staging_table.create(output.new_part(table))
    try:
        rejected = []
        for source in (STUDENTS, GROUPS):
            rows = read_table(spark, data_dir, source).selectExpr(
                f"'{source.name}' AS source", "id AS row_id", "name"
            )
            rejected.append(staging_table.append_numbered(rows, ["row_id"]))
        output.replace(
            "quarantine", union_all(rejected).selectExpr("*", "'too_long' AS reason")
        )
        return materialize(staging_table.read())
    finally:
        staging_table.drop()


def truncate_reload(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the items table, keeping only the rows whose order still exists.

    ``data_dir`` may be the output folder itself: the old data stays readable until the write completes.
    """
    items = read_table(spark, data_dir, ORDER_ITEMS)
    orders = read_table(spark, data_dir, ORDERS)
    valid_items = skew_join(items, orders, [ORDERS.key], "semi").selectExpr(
        *ORDER_ITEMS.columns
    )
    return OutputFolder(spark, output_dir).replace(ORDER_ITEMS.stored_as, valid_items)


def generate_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    low: float = 1.0,
    high: float = 1_000_000.0,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Populate a new table with consecutive ids and reproducible random values, for load tests.

    ``n_rows`` defaults to the row count of the line items table, with a minimum of 10,000.
    """
    if n_rows is None:
        n_rows = max(
            MIN_GENERATED_ROWS, read_table(spark, data_dir, LINE_ITEMS).count()
        )
    return OutputFolder(spark, output_dir).replace(
        "random_values", generate_random_rows(spark, n_rows, low, high, seed)
    )


def export_insert_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ORDERS.stored_as,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a table as INSERT statements, in UTF-8 text files that a database client can run."""
    spec = get_table_spec(table)
    statement = insert_statement(spec.stored_as, spec.schema).alias("statement")
    statements = read_table(spark, data_dir, spec).select(spec.key, statement)
    OutputFolder(spark, output_dir).write_lines(
        "insert_statements", statements.select("statement")
    )
    return statements
