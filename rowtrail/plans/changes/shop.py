"""Applying request batches to customers, orders and items.

Rows inserted without a key are assigned consecutive keys above those in use, no lower than ``first_key``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import merge
from rowtrail.operators.audit import AUDIT_ORDER, get_keyed_entries
from rowtrail.operators.changes import to_audit_log, with_logged_image
from rowtrail.operators.frames import max_value, union_all
from rowtrail.operators.replay import IS_APPLIED, BatchResult, Batch
from rowtrail.operators.requests import (
    get_deliveries,
    get_referenced_keys,
    last_used_key,
    get_deduplicated_requests,
    with_defaults,
)
from rowtrail.operators.rules import replay_with_constraints
from rowtrail.operators.sequence import number_rows
from rowtrail.operators.skew import skew_join
from rowtrail.session import run_concurrently
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.runs import RequestRun
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CHANGE_REQUESTS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SHOP_SPECS,
)


def apply_order_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    last_audit_id: int,
    first_key: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the pending order requests in sequence, leaving customers and items unchanged.

    An order must reference an existing customer and cannot be deleted while it has items. Writes the orders,
    the new audit entries (numbered after ``last_audit_id``) and the rejected requests. Returns each
    request's outcome with its logged row image.
    """
    run = RequestRun(
        spark,
        data_dir,
        output_dir,
        [ORDERS],
        "apply_order_changes",
        last_audit_id,
        first_key,
    )
    tables = run.read_all(SHOP_SPECS)
    batch = Batch.of(run.feed, tables[ORDERS], ORDERS)
    keys = (
        rows.select(ORDERS.key)
        for rows in (tables[ORDERS], get_deliveries(run.feed, ORDERS))
    )
    result = batch.commit(
        replay_with_constraints([batch], tables)[ORDERS],
        last_used_key(*keys, first_key=first_key),
    )
    outputs = {
        ORDERS.stored_as: result.table,
        "new_audit_entries": to_audit_log(
            result.numbered_changes(last_audit_id), ORDERS
        ),
        "quarantine": result.rejected,
    }
    run.publish(outputs)
    return with_logged_image(result.outcomes, ORDERS).selectExpr(
        "request_id",
        "outcome",
        "order_id",
        f"if({IS_APPLIED}, changed_data, NULL) AS changed_data",
    )


def apply_shop_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_key: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the interleaved customer, order and item requests with the same result as serial execution.

    Primary key, length, NOT NULL and both foreign key constraints hold at every step: a child may reference
    a parent inserted earlier in the batch, and a parent can be deleted once it has no children. Writes the
    three tables and the rejected requests, and appends to the audit log. Returns each request's outcome.
    Generated keys never reuse a key that appears in the log.
    """
    run = RequestRun(
        spark, data_dir, output_dir, SHOP_SPECS, "apply_shop_changes", first_key
    )
    log = run.read(AUDIT_LOG)
    tables = run.read_all(SHOP_SPECS)
    batches = run_concurrently(
        spark,
        *(partial(Batch.of, run.feed, rows, spec) for spec, rows in tables.items()),
    )
    replayed = replay_with_constraints(batches)

    def commit_batch(batch: Batch) -> BatchResult:
        keys = *get_referenced_keys(run.feed, tables, batch.spec), get_keyed_entries(
            log, [batch.spec]
        ).select("row_id")
        return batch.commit(
            replayed[batch.spec], last_used_key(*keys, first_key=first_key)
        )

    results = run_concurrently(
        spark, *(partial(commit_batch, batch) for batch in batches)
    )
    combined_entries = union_all(
        to_audit_log(result.changes, result.spec) for result in results
    )
    entries = number_rows(
        combined_entries, AUDIT_ORDER, "audit_id", max_value(log.select("audit_id"))
    )
    outputs = {
        **{result.spec.stored_as: result.table for result in results},
        "quarantine": union_all(result.rejected for result in results),
    }
    run.publish(outputs, {AUDIT_LOG: entries})
    return union_all(result.receipts() for result in results)


def insert_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append all requested items without validation; omitted columns take their defaults.

    Writes and returns the items, with ``request_id`` set on new rows, and reports the inserted row count.
    """
    run = RequestRun(
        spark, data_dir, output_dir, [ORDER_ITEMS], "insert_rows", kinds=["INSERT"]
    )
    inserts = with_defaults(
        get_deduplicated_requests(run.feed, ORDER_ITEMS, "I"), ORDER_ITEMS
    )
    combined_items = union_all(
        [run.read(ORDER_ITEMS), inserts.selectExpr(*ORDER_ITEMS.columns, "request_id")]
    )
    (items,) = run.publish({ORDER_ITEMS.stored_as: combined_items}).values()
    run.output.report(inserted_rows=items.filter("request_id IS NOT NULL").count())
    return items


def update_by_key(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply all partial item updates in bulk, using last-write-wins per column.

    Writes the items and the requests with no matching key. Returns the items with their ``n_updates``.
    """
    items = read_table(spark, data_dir, ORDER_ITEMS)
    updates = get_deliveries(
        read_table(spark, data_dir, CHANGE_REQUESTS), ORDER_ITEMS, "U"
    )
    outputs = {
        ORDER_ITEMS.stored_as: merge.patch_rows(items, updates.distinct(), ORDER_ITEMS),
        "not_found": _find_unmatched_requests(updates, items),
    }
    return OutputFolder(spark, output_dir).replace_all(outputs)[ORDER_ITEMS.stored_as]


def delete_by_key(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Delete all items whose key matches a delete request.

    Writes the remaining items and the requests with no matching key. Returns the remaining items.
    """
    items = read_table(spark, data_dir, ORDER_ITEMS)
    deletes = get_deliveries(
        read_table(spark, data_dir, CHANGE_REQUESTS), ORDER_ITEMS, "D"
    )
    outputs = {
        ORDER_ITEMS.stored_as: items.join(
            deletes.select(ORDER_ITEMS.key).distinct(), ORDER_ITEMS.key, "anti"
        ),
        "not_found": _find_unmatched_requests(deletes, items),
    }
    return OutputFolder(spark, output_dir).replace_all(outputs)[ORDER_ITEMS.stored_as]


def upsert_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the request feed into customers: update existing rows, insert new ones and apply deletes.

    Replaces the table in the output folder and returns it. The merge is idempotent.
    """
    requests = get_deliveries(read_table(spark, data_dir, CHANGE_REQUESTS), CUSTOMERS)
    merged = merge.upsert(read_table(spark, data_dir, CUSTOMERS), requests, CUSTOMERS)
    return OutputFolder(spark, output_dir).replace(CUSTOMERS.stored_as, merged)


def _find_unmatched_requests(deliveries: DataFrame, items: DataFrame) -> DataFrame:
    requests = deliveries.select(
        "request_id", "requested_at", "user_name", ORDER_ITEMS.key
    )
    return skew_join(requests, items, [ORDER_ITEMS.key], "anti").distinct()
