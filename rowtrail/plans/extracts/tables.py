"""Extracts that filter, aggregate or sort one table at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, lit

from rowtrail.functions.measures import parity_counts
from rowtrail.operators.frames import aggregate, union_all
from rowtrail.operators.fragments import combine_conditions
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.exports import read_table
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CATALOG_COLUMNS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    STUDENTS_LOG,
)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full students log after validating the export against its table spec."""
    return read_table(spark, data_dir, STUDENTS_LOG, verify=True)


def filter_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    shared_accounts: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Return orders with a null date or a null or out-of-range amount, excluding shared accounts."""
    invalid_condition = (
        "order_date IS NULL OR amount IS NULL OR NOT (amount > 0 AND amount < 1000000)"
    )
    return (
        read_table(spark, data_dir, ORDERS)
        .filter(invalid_condition)
        .filter(~col("customer_id").isin(*shared_accounts))
    )


def filter_compose(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Sequence[str] = (
        "qty <= 0 OR qty IS NULL",
        " ",
        "product_name IS NOT NULL",
    ),
) -> DataFrame:
    """Return the order items that match all non-blank SQL conditions.

    By default, matches items with a product name and a null or non-positive quantity.
    """
    return read_table(spark, data_dir, ORDER_ITEMS).filter(
        combine_conditions(*conditions)
    )


def count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the audit log in one scan, counting rows, non-null keys, non-null images and unknown operations."""
    return read_table(spark, data_dir, AUDIT_LOG).selectExpr(
        "count(*) AS n_rows",
        "count(pk_value) AS n_with_key",
        "count(changed_data) AS n_with_image",
        "count_if(operation_type NOT IN ('I', 'U', 'D')) AS n_other_operation",
    )


def parity_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether status codes, amounts and quantities are each mostly even ('TRUE') or odd ('FALSE')."""
    return union_all(
        read_table(spark, data_dir, spec).select(
            lit(column).alias("column_name"), *parity_counts(col(column))
        )
        for spec, column in (
            (CUSTOMERS, "status_code"),
            (ORDERS, "amount"),
            (ORDER_ITEMS, "qty"),
        )
    )


def ordered_listagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a SELECT or INSERT column list for each table and view from its visible columns, in schema order."""
    visible_columns = read_table(spark, data_dir, CATALOG_COLUMNS).filter(
        "column_id IS NOT NULL"
    )
    return aggregate(
        visible_columns.select(
            "owner", "table_name", "column_id", "column_name"
        ).distinct(),
        ["owner", "table_name"],
        column_list="listagg(column_name, ',') WITHIN GROUP (ORDER BY column_id, column_name)",
    )


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by amount descending, then date ascending, then id descending; nulls sort highest."""
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", "amount", "order_date"
    )
    sort_keys = [
        desc_nulls_first("amount"),
        asc_nulls_last("order_date"),
        desc("order_id"),
    ]
    return number_rows(orders, sort_keys, "position").select(
        "order_id", "position", "amount", "order_date"
    )


def limit_rows(spark: SparkSession, data_dir: str, *, n_rows: int = 100) -> DataFrame:
    """Return the latest ``n_rows`` deletes in the audit log, to help choose a rollback timestamp."""
    deletes = read_table(spark, data_dir, AUDIT_LOG).filter("operation_type = 'D'")
    distinct_deletes = deletes.select(
        "audit_id", "table_name", "pk_value", "change_time"
    ).distinct()
    latest_deletes = distinct_deletes.orderBy(
        desc("change_time"), desc("audit_id")
    ).limit(n_rows)
    return latest_deletes.selectExpr(
        "row_number() OVER (ORDER BY change_time DESC, audit_id DESC) AS position", "*"
    )
