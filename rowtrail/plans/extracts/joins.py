"""Extracts that combine tables with joins and set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from rowtrail.operators.fragments import select
from rowtrail.operators.frames import aggregate, derive_columns, union_all
from rowtrail.operators.skew import HotKeys, skew_join
from rowtrail.sources.exports import (
    by_stored_name,
    find_referenced_specs,
    read_table,
    read_tables,
)
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CHANGE_REQUESTS,
    CUSTOMERS,
    GROUPS,
    ORDER_ITEMS,
    ORDERS,
    SCHOOL_SPECS,
    SHOP_SPECS,
    STUDENTS,
    STUDENTS_LOG,
)


def spec_select(
    spark: SparkSession,
    data_dir: str,
    *,
    select_columns: str,
    tables: str,
    join_conditions: str | None = None,
    where_conditions: str | None = None,
    subquery_conditions: str | None = None,
    group_by: str | None = None,
    allow_all_pairs: bool = False,
) -> DataFrame:
    """Run a query built from SQL fragments against the shop and school tables and their logs.

    Joins that require a Cartesian product are rejected unless ``allow_all_pairs`` is set.
    """
    fragments = (
        select_columns,
        tables,
        join_conditions,
        where_conditions,
        subquery_conditions,
        group_by,
    )
    sources = read_tables(
        spark,
        data_dir,
        find_referenced_specs(
            (*SHOP_SPECS, *SCHOOL_SPECS, AUDIT_LOG, STUDENTS_LOG), fragments
        ),
    )
    return select(by_stored_name(sources), *fragments, allow_all_pairs)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the order for each order id in the pending requests, and flag whether it was found."""
    keys = (
        read_table(spark, data_dir, CHANGE_REQUESTS)
        .select(ORDERS.key)
        .dropna()
        .distinct()
    )
    orders = read_table(spark, data_dir, ORDERS).selectExpr("true AS found", "*")
    return keys.join(orders, ORDERS.key, "left").fillna(False, ["found"])


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join students to groups to add the group name."""
    groups = read_table(spark, data_dir, GROUPS).selectExpr(
        "id AS group_id", "name AS group_name"
    )
    members = skew_join(read_table(spark, data_dir, STUDENTS), groups, ["group_id"])
    return members.selectExpr(
        "id AS student_id", "name AS student_name", "group_id", "group_name"
    )


def join_multiway_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged transfers between two existing groups, with both group names."""
    log = read_table(spark, data_dir, STUDENTS_LOG)
    groups = read_table(spark, data_dir, GROUPS)
    enriched = transfers = log.filter(
        "action_type = 'UPDATE' AND old_group_id != new_group_id"
    ).selectExpr(
        "log_id", "new_id AS student_id", "action_time", "old_group_id", "new_group_id"
    )
    for join_key, name_column in (
        ("old_group_id", "from_group"),
        ("new_group_id", "to_group"),
    ):
        group_names = groups.selectExpr(f"id AS {join_key}", f"name AS {name_column}")
        enriched = skew_join(
            enriched, group_names, [join_key], hot=HotKeys.of(transfers, [join_key])
        )
    return enriched.select(
        "log_id", "student_id", "from_group", "to_group", "action_time"
    )


def join_semi_in(
    spark: SparkSession, data_dir: str, *, above: int = 1000, below: int = 1800
) -> DataFrame:
    """Return the customers who have an order with an amount strictly between ``above`` and ``below``."""
    orders = read_table(spark, data_dir, ORDERS).filter(
        (col("amount") > above) & (col("amount") < below)
    )
    customers = read_table(spark, data_dir, CUSTOMERS).drop("created_at")
    return customers.join(
        orders.select(CUSTOMERS.key).distinct(), CUSTOMERS.key, "semi"
    )


def join_exists_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify groups with and without students under EXISTS, NOT EXISTS and NOT IN semantics.

    'not_in' matches no groups if any student has a null group id; 'not_in_known' ignores those nulls.
    """
    students = read_table(spark, data_dir, STUDENTS)
    referenced_ids = students.selectExpr("group_id AS id", "true AS used").distinct()
    has_no_null_keys = students.filter("group_id IS NULL").isEmpty()
    empty_group_predicates = [
        "not_exists",
        "not_in_known",
        *(["not_in"] if has_no_null_keys else []),
    ]
    matched_predicates = when(col("used"), lit(["exists"])).otherwise(
        lit(empty_group_predicates)
    )
    groups = read_table(spark, data_dir, GROUPS).join(referenced_ids, "id", "left")
    return groups.select(explode(matched_predicates).alias("test"), "id", "name")


def join_cross_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each audit log date, count and sum the orders on or after it, which a restore to that date could lose.

    Uses a reverse cumulative sum of daily totals to avoid a non-equi join between orders and dates.
    The unpartitioned window only processes rows already reduced to daily grain.
    """
    restore_days = read_table(spark, data_dir, AUDIT_LOG).selectExpr(
        "date(change_time) AS day", "true AS wanted"
    )
    dated_orders = derive_columns(
        read_table(spark, data_dir, ORDERS).filter("order_date IS NOT NULL"),
        day="date(order_date)",
    )
    daily_totals = aggregate(
        dated_orders, ["day"], n_orders="count(*)", amount="sum(amount)"
    )
    running_totals = derive_columns(
        union_all([restore_days.distinct(), daily_totals]),
        n_orders="nvl(sum(n_orders) OVER (ORDER BY day DESC), 0)",
        total_amount="sum(amount) OVER (ORDER BY day DESC)",
    )
    return running_totals.filter("wanted").selectExpr(
        "day AS restore_day", "n_orders", "total_amount"
    )


def set_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student ids that appear as ``new_id`` in the log but are no longer in the table."""
    logged_ids = (
        read_table(spark, data_dir, STUDENTS_LOG)
        .selectExpr("new_id AS id")
        .dropna()
        .distinct()
    )
    return logged_ids.subtract(read_table(spark, data_dir, STUDENTS).select("id"))


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group ids referenced by students or their log that are missing from the groups table."""
    current_ids = read_table(spark, data_dir, STUDENTS).select("group_id")
    logged_ids = read_table(spark, data_dir, STUDENTS_LOG).selectExpr(
        "explode(array(old_group_id, new_group_id))"
    )
    return (
        current_ids.union(logged_ids)
        .dropna()
        .distinct()
        .subtract(read_table(spark, data_dir, GROUPS).select("id"))
    )


def group_sum_avg(
    spark: SparkSession, data_dir: str, *, above: int = 1000
) -> DataFrame:
    """Sum and average item quantities by customer status and product, for orders with an amount over ``above``."""
    orders = (
        read_table(spark, data_dir, ORDERS)
        .filter(col("amount") > above)
        .select("order_id", "customer_id")
    )
    orders_with_status = skew_join(
        orders, read_table(spark, data_dir, CUSTOMERS), ["customer_id"]
    )
    items = read_table(spark, data_dir, ORDER_ITEMS).drop("created_at")
    return aggregate(
        skew_join(items, orders_with_status, ["order_id"]),
        ["status_code", "product_name"],
        n_items="count(*)",
        n_qty="count(qty)",
        total_qty="sum(qty)",
        avg_qty="avg(qty)",
    )
