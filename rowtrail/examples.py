"""Worked settings for the jobs that must be told a time or a change, fitting an export of 1 June 2025.

No job has a default target or statement, since a forgotten option must not rewrite a table. Each example
here is such a job with its options filled in and its clock fixed, so that its result is repeatable.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from rowtrail.plans import all_jobs
from rowtrail.plans.changes import shop, statements
from rowtrail.plans.extracts import columns, joins
from rowtrail.plans.integrity import cascades, counters
from rowtrail.plans.logs import shared, typed
from rowtrail.plans.recovery import rollback, undo
from rowtrail.plans.reports import activity, counts

EXPORT_TIME = datetime(2025, 6, 1)
RESTORE_TIME = datetime(2025, 5, 3, 9, 42, 17)
REPORT_START = datetime(2025, 5, 3, 9, 46, 30)
MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 1)
MAY = datetime(2025, 5, 1)

ID_CHANGES = (
    {"query_type": "INSERT", "id": 1, "val": 100},
    {"query_type": "INSERT", "id": 2, "val": 200},
    {"query_type": "UPDATE", "id": 1, "val": 150},
    {"query_type": "DELETE", "id": 10_000},
)

_CUSTOMER_STATUS_FILTER = (
    "customer_id IN (SELECT customer_id FROM shop_customers WHERE status_code = {})"
)
_RAISE_PRICES = {
    "query_type": "UPDATE",
    "table": "shop_orders",
    "set_clause": "amount = amount * 1.05",
    "where_conditions": "amount < 1500",
    "subquery_conditions": _CUSTOMER_STATUS_FILTER.format(10),
}
_SMALL_ORDER_FILTER = f"amount < 1000 AND {_CUSTOMER_STATUS_FILTER.format(20)}"
_DELETE_SMALL_ORDERS = {
    "query_type": "DELETE",
    "table": "shop_orders",
    "where_conditions": _SMALL_ORDER_FILTER,
}

REPRICING_SCRIPT = (
    {
        "query_type": "INSERT",
        "table": "shop_orders",
        "columns": "customer_id, amount",
        "values": "1, 1300",
    },
    _RAISE_PRICES,
    _DELETE_SMALL_ORDERS,
    {
        "query_type": "SELECT",
        "select_columns": """
            c.customer_id, full_name, n_orders, total_amount, double(total_amount) / n_orders AS avg_amount
        """,
        # Grouping before the join keeps a customer with very many orders out of it.
        "tables": """
            shop_customers c,
            (SELECT customer_id, count(*) n_orders, CAST(sum(amount) AS DECIMAL(38, 2)) total_amount
             FROM shop_orders WHERE amount > 1000 GROUP BY customer_id) o
        """,
        "join_conditions": "o.customer_id = c.customer_id",
    },
)

# The first delete of orders is refused while they have items, and the last statement for repeating a key.
TAKEOVER_STATEMENTS = (
    {
        "query_type": "INSERT",
        "table": "shop_customers",
        "columns": "full_name, status_code",
        "values": "'Alice', 1",
    },
    _RAISE_PRICES,
    {
        "query_type": "UPDATE",
        "table": "shop_orders",
        "set_clause": "customer_id = (SELECT max(customer_id) FROM shop_customers)",
        "where_conditions": "customer_id = 1",
    },
    {
        "query_type": "DELETE",
        "table": "shop_customers",
        "where_conditions": "customer_id = 1",
    },
    _DELETE_SMALL_ORDERS,
    {
        "query_type": "DELETE",
        "table": "shop_order_items",
        "subquery_conditions": f"order_id IN (SELECT order_id FROM shop_orders WHERE {_SMALL_ORDER_FILTER})",
    },
    _DELETE_SMALL_ORDERS,
    {
        "query_type": "UPDATE",
        "table": "shop_order_items",
        "set_clause": "order_item_id = 1",
        "where_conditions": "qty > 1",
    },
)

LARGE_ORDERS = {
    "select_columns": "o.order_id, o.comment_text, c.full_name AS customer_name, o.amount",
    "tables": "shop_orders o, shop_customers c",
    "join_conditions": "o.customer_id = c.customer_id",
    "where_conditions": "o.amount > 1000 OR o.amount IS NULL",
    "subquery_conditions": "  ",
}

_example_jobs: dict[str, Callable[..., DataFrame]] = {}


def get_configured_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name, with its example's settings if it has one, so that a session and a folder suffice."""
    return all_jobs() | _example_jobs


def _register_example(
    job: Callable[..., DataFrame], **settings: object
) -> Callable[..., DataFrame]:
    @wraps(job)
    def with_settings(
        spark: SparkSession, data_dir: str, **options: object
    ) -> DataFrame:
        return job(spark, data_dir, **(settings | options))

    with_settings.__signature__ = inspect.signature(partial(job, **settings))
    return _example_jobs.setdefault(job.__name__, with_settings)


rollback_tables = _register_example(rollback.rollback_tables, at=RESTORE_TIME)
rollback_by_offset = _register_example(
    rollback.rollback_by_offset, offset_ms=10_000, now=EXPORT_TIME
)
rollback_true_state = _register_example(rollback.rollback_true_state, at=RESTORE_TIME)
trim_log = _register_example(rollback.trim_log, at=RESTORE_TIME)
undo_to_time = _register_example(undo.undo_to_time, at=RESTORE_TIME, now=EXPORT_TIME)
restore_by_offset = _register_example(
    undo.restore_by_offset, offset=timedelta(seconds=30), now=EXPORT_TIME
)
undo_script = _register_example(undo.undo_script, at=RESTORE_TIME)
apply_then_restore = _register_example(undo.apply_then_restore, at=datetime(2025, 6, 4))
undo_user_changes = _register_example(
    undo.undo_user_changes, user_name="ROSTER_SYNC", since=RESTORE_TIME
)

apply_order_changes = _register_example(shop.apply_order_changes, last_audit_id=0)
update_where = _register_example(
    statements.update_where, factor=Decimal("1.05"), below=1500, status_code=10
)
delete_where = _register_example(statements.delete_where, below=1000, status_code=20)
keyed_table_changes = _register_example(
    statements.keyed_table_changes, changes=ID_CHANGES
)
run_request_script = _register_example(
    statements.run_request_script, requests=REPRICING_SCRIPT, now=EXPORT_TIME
)
audited_bulk_changes = _register_example(
    statements.audited_bulk_changes,
    statements=TAKEOVER_STATEMENTS,
    first_key=2 * 10**12,
    now=EXPORT_TIME,
)
cascade_delete_chain = _register_example(cascades.cascade_delete_chain, last_audit_id=0)
maintain_child_counts = _register_example(
    counters.maintain_child_counts, since=RESTORE_TIME
)

shared_audit_log = _register_example(shared.shared_audit_log, now=EXPORT_TIME)
compact_audit_log = _register_example(shared.compact_audit_log, horizon=MAY)
snapshot_as_of = _register_example(typed.snapshot_as_of, at=RESTORE_TIME)
capture_changes = _register_example(typed.capture_changes, earlier=MAY, now=EXPORT_TIME)
net_changes_between = _register_example(typed.net_changes_between, start=APRIL, end=MAY)

change_report = _register_example(counts.change_report, start=REPORT_START)
report_html = _register_example(counts.report_html, start=REPORT_START, now=EXPORT_TIME)
incremental_report = _register_example(
    counts.incremental_report, run_times=(APRIL, MAY, EXPORT_TIME)
)
report_history = _register_example(
    counts.report_history, run_times=(REPORT_START, EXPORT_TIME)
)
change_volume_forecast = _register_example(
    activity.change_volume_forecast, train_from=MARCH, start=MAY, end=EXPORT_TIME
)

project_alias = _register_example(columns.project_alias, now=EXPORT_TIME)
scalar_datetime = _register_example(columns.scalar_datetime, now=EXPORT_TIME)
spec_select = _register_example(joins.spec_select, **LARGE_ORDERS)
