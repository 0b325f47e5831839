"""Jobs for the audit log shared by the shop tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import audit
from rowtrail.sources.exports import read_table, read_tables
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDERS,
    SHOP_SPECS,
    get_table_spec,
)


def shared_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Bootstrap an audit log with an insert entry per existing row, so a later rollback preserves those rows."""
    entries = audit.build_initial_entries(
        read_tables(spark, data_dir, SHOP_SPECS), now or datetime.now()
    )
    return OutputFolder(spark, output_dir).replace(AUDIT_LOG.stored_as, entries)


def decode_audit_log(
    spark: SparkSession, data_dir: str, *, table: str = ORDERS.name
) -> DataFrame:
    """Parse one table's text audit entries into typed columns; unparseable values become null."""
    return audit.decode_entries(
        read_table(spark, data_dir, AUDIT_LOG), get_table_spec(table)
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest audit entry and the entry count for each table and primary key."""
    return audit.get_latest_entries(read_table(spark, data_dir, AUDIT_LOG))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with exact duplicates removed."""
    return read_table(spark, data_dir, AUDIT_LOG).distinct()


def compact_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a compacted audit log that preserves the result of any rollback to ``horizon`` or later."""
    compacted = audit.compact(read_table(spark, data_dir, AUDIT_LOG), horizon)
    return OutputFolder(spark, output_dir).replace(AUDIT_LOG.stored_as, compacted)


def convert_audit_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the audit log in CDC format, with the before and after image of each change."""
    converted = audit.with_before_after_images(
        read_table(spark, data_dir, AUDIT_LOG), read_tables(spark, data_dir, SHOP_SPECS)
    )
    return OutputFolder(spark, output_dir).replace("two_image_log", converted)


def reconcile_log_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the log and the tables that would make a rollback drop, reinsert or corrupt rows."""
    return audit.find_log_mismatches(
        read_table(spark, data_dir, AUDIT_LOG), read_tables(spark, data_dir, SHOP_SPECS)
    )


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's status as of the order date, and the source of that value."""
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", "customer_id", "order_date"
    )
    log = read_table(spark, data_dir, AUDIT_LOG)
    customers = read_table(spark, data_dir, CUSTOMERS)
    return audit.value_as_of(
        orders, "order_date", log, customers, CUSTOMERS, "status_code"
    ).drop("order_date")
