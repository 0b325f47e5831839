"""Extracts that derive columns row by row, without a shuffle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    expr,
    json_object_keys,
    lit,
    sort_array,
)

from rowtrail.functions.documents import is_json_object, extract_json_string_or_integer
from rowtrail.functions.measures import annual_compensation
from rowtrail.functions.times import floor_time, time_literal
from rowtrail.functions.values import format_value
from rowtrail.sources.exports import read_table
from rowtrail.sources.tables import (
    ACCOUNTS,
    CUSTOMERS,
    EVENTS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    STUDENTS_LOG,
    TIME,
)


def annual_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's annual compensation with bonus, or null if the salary or percentage is invalid.

    Uses the warehouse's account balance as the monthly salary and its nation key as the bonus percentage.
    """
    compensation = annual_compensation(col("c_acctbal"), col("c_nationkey"))
    return read_table(spark, data_dir, ACCOUNTS).select(
        col("c_custkey").alias("emp_id"), compensation.alias("reward")
    )


def project_alias(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Return the customers as a warehouse snapshot, with source table and export timestamp columns."""
    return read_table(spark, data_dir, CUSTOMERS).select(
        lit(CUSTOMERS.name).alias("source_table"),
        "*",
        time_literal(now or datetime.now()).alias("exported_at"),
    )


def scalar_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names and extract the part of each that a rebuild from the text log would preserve."""
    return read_table(spark, data_dir, CUSTOMERS).selectExpr(
        "customer_id",
        "nullif(trim(replace(full_name, char(10), ' ')), '') AS tidy_name",
        "upper(left(trim(full_name), 1)) AS initial",
        "nullif(regexp_extract(full_name, '^([^,]+)', 1), '') AS logged_name",
        "substring(full_name, -1) = ' ' AS ends_in_space",
        "concat_ws('', rtrim(full_name), ' (', status_code, ')') AS label",
    )


def scalar_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount in the log's text format, in whole cents, and with a 5% increase."""
    return read_table(spark, data_dir, ORDERS).select(
        "order_id",
        format_value(col("amount"), MONEY).alias("amount_text"),
        expr("bigint(amount * 100) AS cents"),
        expr("bigint(amount * 100) % 100 AS odd_cents"),
        expr("CAST(amount * 1.05 AS DECIMAL(20, 2)) AS raised_amount"),
    )


def scalar_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order item as sale, return, void or unknown, and fill missing values for display."""
    return read_table(spark, data_dir, ORDER_ITEMS).selectExpr(
        "order_item_id",
        "CASE WHEN qty > 0 THEN 'sale' WHEN qty < 0 THEN 'return' WHEN qty = 0 THEN 'void' ELSE 'unknown' END AS kind",
        "nvl(nullif(trim(product_name), ''), '(unnamed)') AS product",
        "nvl(qty, 0) AS qty",
    )


def scalar_datetime(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Return each student log entry's formatted timestamp, hour bucket and the rollback offset that would undo it."""
    age = time_literal(now or datetime.now()) - col("action_time")
    entries = read_table(spark, data_dir, STUDENTS_LOG).withColumn("age", age)
    return entries.select(
        "log_id",
        format_value(col("action_time"), TIME).alias("time_text"),
        floor_time("action_time", 3600).alias("hour_start"),
        expr("bigint(ceil(CAST(age AS DECIMAL(20, 6)) * 1000)) AS offset_ms"),
    )


def scalar_nested_json(
    spark: SparkSession, data_dir: str, *, json_key: str = "k"
) -> DataFrame:
    """Extract one field from each event's JSON properties and list the other keys, tolerating malformed JSON."""
    events = read_table(spark, data_dir, EVENTS).withColumn(
        "valid", is_json_object(col("props"))
    )
    cleaned_events = events.selectExpr(
        "event_id", "valid", "if(valid, props, NULL) AS props"
    )
    events_with_keys = cleaned_events.withColumn("names", json_object_keys("props"))
    return events_with_keys.select(
        "event_id",
        "valid",
        array_contains("names", json_key).eqNullSafe(True).alias(f"has_{json_key}"),
        extract_json_string_or_integer(col("props"), json_key).alias(json_key),
        array_join(sort_array(array_except("names", lit([json_key]))), ",").alias(
            "other_keys"
        ),
    )
