"""Tests that recovery jobs restore past state and that their outputs are stable across reruns."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from rowtrail.model import TableSpec
from rowtrail.operators.changes import compare_snapshots
from rowtrail.plans.changes.any_table import apply_and_log, undo_logged
from rowtrail.plans.changes.shop import apply_shop_changes
from rowtrail.examples import EXPORT_TIME, MAY, RESTORE_TIME
from rowtrail.plans.logs import shared, typed
from rowtrail.plans.recovery import rollback, undo
from rowtrail.plans.reports.counts import change_report
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CHANGE_REQUESTS,
    CUSTOMERS,
    GROUPS,
    ORDERS,
    SHOP_SPECS,
    STUDENTS,
    STUDENTS_LOG,
)
from tests.support import at, to_multiset, read_rows, make_request, write_exports


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """Return a folder with the shop tables and audit log after nine changes, one second apart, to empty tables."""
    requests = [
        make_request(1, "INSERT", "CUSTOMERS", 1, full_name="First", status_code=1),
        make_request(2, "INSERT", "CUSTOMERS", 2, full_name="Second", status_code=2),
        make_request(
            3,
            "INSERT",
            "ORDERS",
            1,
            customer_id=1,
            comment_text="Заказ, срочно",
            amount=Decimal(150),
        ),
        make_request(4, "INSERT", "ORDERS", 2, customer_id=2, amount=Decimal(250)),
        make_request(5, "INSERT", "ORDER_ITEMS", 1, order_id=1, qty=2),
        make_request(6, "INSERT", "ORDER_ITEMS", 2, order_id=2, qty=5),
        make_request(7, "UPDATE", "CUSTOMERS", 1, full_name="Renamed"),
        make_request(8, "INSERT", "ORDERS", customer_id=1, amount=Decimal(300)),
        make_request(9, "DELETE", "ORDER_ITEMS", 1),
    ]
    folder = str(tmp_path_factory.mktemp("shop"))
    data_dir = write_exports(
        tmp_path_factory.mktemp("feed"), {CHANGE_REQUESTS: requests}
    )
    apply_shop_changes(spark, data_dir, output_dir=folder)
    return folder


def sizes(spark, folder):
    return [read_table(spark, folder, spec).count() for spec in SHOP_SPECS]


@pytest.mark.parametrize(
    ("second", "expected"),
    [(0, [0, 0, 0]), (4, [2, 2, 0]), (8, [2, 3, 2]), (9, [2, 3, 1])],
)
def test_rollback_keeps_change_at_exact_target_time(
    spark, shop_dir, output_dir, second, expected
):
    rollback.rollback_tables(spark, shop_dir, at=at(second), output_dir=output_dir)
    assert sizes(spark, output_dir) == expected
    assert read_table(spark, output_dir, AUDIT_LOG).count() == second
    assert sizes(spark, shop_dir) == [2, 3, 1]


def test_only_true_state_rollback_returns_latest_versions_and_untruncated_text(
    spark, shop_dir
):
    def collect_text_values(job):
        rows = job(spark, shop_dir, at=at(7)).filter("row_id = 1").collect()
        return {row.full_name or row.comment_text for row in rows} - {None}

    assert collect_text_values(rollback.rollback_tables) == {"First", "Заказ"}
    assert collect_text_values(rollback.rollback_true_state) == {
        "Renamed",
        "Заказ, срочно",
    }


def test_batch_log_reconciles_with_tables_and_report(spark, shop_dir):
    assert shared.reconcile_log_with_tables(spark, shop_dir).isEmpty()
    expected = [("CUSTOMERS", 2, 1, 0), ("ORDERS", 3, 0, 0), ("ORDER_ITEMS", 2, 0, 1)]
    assert to_multiset(change_report(spark, shop_dir, start=at(1))) == to_multiset(
        expected
    )


def test_offset_rollback_rerun_reuses_original_target_time(spark, shop_dir, output_dir):
    first_result = to_multiset(
        rollback.rollback_by_offset(
            spark, shop_dir, offset_ms=2500, now=at(10), output_dir=output_dir
        )
    )
    assert ("ORDER_ITEMS", at(7.5), 1, 2, 0, 1, 1) in first_result
    assert (
        to_multiset(
            rollback.rollback_by_offset(
                spark, shop_dir, offset_ms=2500, now=None, output_dir=output_dir
            )
        )
        == first_result
    )
    for conflicting_options in (
        {"offset_ms": 86_400_000},
        {"offset_ms": 2500, "now": at(11)},
    ):
        with pytest.raises(ValueError, match="new folder"):
            rollback.rollback_by_offset(
                spark, shop_dir, output_dir=output_dir, **conflicting_options
            )


def test_rollback_reports_violations_and_quarantines_invalid_entries(
    spark, exports, output_dir
):
    # The invalid keys and the truncated row image are synthetic test data.
    log = [
        (1, "CUSTOMERS", "1", "full_name=, status_code=1, created_at=", "I", at(1)),
        (2, "ORDERS", "5", "customer_id=8, order_date=2025-03", "I", at(2)),
        (3, "ORDERS", "tmp-1", "customer_id=1", "I", at(3)),
        (4, "ORDERS", "5", "customer_id=8, order_d", "U", at(20)),
    ]
    data_dir = exports({AUDIT_LOG: log, ORDERS: [(5, 8), (6, 9)]})
    output = OutputFolder(spark, output_dir)
    rollback.rollback_tables(spark, data_dir, at=at(10), output_dir=output_dir)
    assert to_multiset(output.read("violations")) == to_multiset(
        [("CUSTOMERS", "not_null", "1", 1), ("ORDERS", "foreign_key", "8", 1)]
    )
    assert to_multiset(
        output.read("quarantine").select("audit_id", "reason")
    ) == to_multiset([(3, "unusable_key")])

    rollback.rollback_true_state(spark, data_dir, at=at(10), output_dir=output_dir)
    assert to_multiset(output.read("violations")) == to_multiset(
        [("ORDERS", "foreign_key", "9", 1)]
    )
    assert to_multiset(output.read("quarantine")) == to_multiset(
        [("ORDERS", 5, "damaged_image")]
    )
    assert to_multiset(
        read_table(spark, output_dir, ORDERS).select("order_id")
    ) == to_multiset([(6,)])


def test_compaction_preserves_later_rollbacks_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    compacted_log = to_multiset(
        shared.compact_audit_log(spark, awkward_dir, horizon=MAY, output_dir=output_dir)
    )
    assert (
        to_multiset(shared.compact_audit_log(spark, output_dir, horizon=MAY))
        == compacted_log
    )
    for target_time in (MAY, RESTORE_TIME):
        from_full_df, from_compacted_df = (
            rollback.rollback_tables(spark, folder, at=target_time)
            for folder in (awkward_dir, output_dir)
        )
        assert to_multiset(from_compacted_df) == to_multiset(from_full_df)


def test_initial_log_covers_every_stored_row(spark, awkward_dir, output_dir):
    shared.shared_audit_log(spark, awkward_dir, output_dir=output_dir)
    assert shared.reconcile_log_with_tables(
        spark, f"{output_dir},{awkward_dir}"
    ).isEmpty()


def test_recovers_only_orders_with_existing_customer(spark, exports, output_dir):
    images = [
        f"customer_id={key}, order_date=, comment_text=a, amount=1, amount=.5"
        for key in (1, 2)
    ]
    log = [
        (key, "ORDERS", str(key), image, "D", at(key))
        for key, image in enumerate(images)
    ]
    rollback.recover_deleted_orders(
        spark, exports({AUDIT_LOG: log, CUSTOMERS: [(1, "x")]}), output_dir=output_dir
    )
    assert to_multiset(read_table(spark, output_dir, ORDERS)) == to_multiset(
        [(0, 1, None, "a, amount=1", Decimal("0.50"))]
    )


@pytest.fixture
def school_dir(exports):
    log = [
        (4, "INSERT", None, 1, None, "Ann", None, 1, at(0), "CLERK"),
        (2, "UPDATE", 1, 9, "Ann", "Ann", 1, None, at(10), "CLERK"),
        (3, "UPDATE", 9, 9, "Ann", "Anna", None, 2, at(10), "CLERK"),
        (1, "DELETE", 5, None, "Old", None, 2, None, at(20), "CLERK"),
    ]
    return exports(
        {
            STUDENTS_LOG: log,
            STUDENTS: [(9, "Anna", 2), (6, "Older", 2)],
            GROUPS: [(1, "A", 0), (2, "B", 2)],
        }
    )


def test_undo_reverts_change_at_exact_target_time(spark, school_dir, output_dir):
    for _ in range(2):
        restored_df = undo.undo_to_time(
            spark, school_dir, at=at(10), now=EXPORT_TIME, output_dir=output_dir
        )
    assert to_multiset(restored_df) == to_multiset(
        [(1, "Ann", 1), (5, "Old", 2), (6, "Older", 2)]
    )
    assert to_multiset(read_table(spark, output_dir, GROUPS)) == to_multiset(
        [(1, "A", 1), (2, "B", 2)]
    )
    log_df = read_table(spark, output_dir, STUDENTS_LOG)
    new_entries_df = log_df.filter("log_id > 4").select(
        "log_id", "action_type", "action_time"
    )
    assert to_multiset(new_entries_df) == to_multiset(
        [
            (5, "INSERT", EXPORT_TIME),
            (6, "INSERT", EXPORT_TIME),
            (7, "DELETE", EXPORT_TIME),
        ]
    )
    assert to_multiset(
        typed.snapshot_as_of(spark, school_dir, at=at(10))
    ) == to_multiset([(9, "Anna", 2, 3)])


def test_undo_is_reversible(spark, awkward_dir, output_dir):
    undo_time = EXPORT_TIME + timedelta(days=1)
    undo.undo_to_time(
        spark, awkward_dir, at=RESTORE_TIME, now=undo_time, output_dir=output_dir
    )
    redone_df = undo.undo_to_time(
        spark, output_dir, at=undo_time, output_dir=output_dir
    )
    assert to_multiset(redone_df) == to_multiset(read_rows(awkward_dir, STUDENTS))
    assert to_multiset(read_table(spark, output_dir, GROUPS)) == to_multiset(
        read_rows(awkward_dir, GROUPS)
    )


def test_undo_script_restores_live_database(spark, awkward_dir, output_dir):
    undo.undo_script(spark, awkward_dir, at=RESTORE_TIME, output_dir=output_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE students AS FROM '{awkward_dir}/students.parquet'"
        )
        for path in Path(output_dir).rglob("part-*.txt"):
            connection.execute(path.read_bytes().decode())
        restored_rows = connection.sql("FROM students").fetchall()
    assert to_multiset(restored_rows) == to_multiset(
        undo.undo_to_time(spark, awkward_dir, at=RESTORE_TIME)
    )


def test_target_time_takes_precedence_over_offset(spark, school_dir):
    changes_df = undo.restore_by_offset(
        spark, school_dir, at=at(15), offset=timedelta(days=365)
    )
    assert to_multiset(changes_df.select("id", "action_type")) == to_multiset(
        [(5, "INSERT")]
    )


@pytest.mark.parametrize(
    "options", [{}, {"at": datetime(2025, 5, 1, tzinfo=timezone.utc)}]
)
def test_missing_or_timezone_aware_target_raises_before_writing(
    spark, school_dir, tmp_path, options
):
    with pytest.raises(ValueError):
        undo.restore_by_offset(spark, school_dir, output_dir=str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_restore_by_offset_defaults_to_current_time_and_logs_spark_user(
    spark, exports, output_dir
):
    start_time = datetime.now()
    log = [
        (n, "INSERT", None, n, None, "x", None, None, start_time - timedelta(hours=n))
        for n in (1, 3)
    ]
    data_dir = exports({STUDENTS_LOG: log, STUDENTS: [(1, "x"), (3, "x")]})
    undo.restore_by_offset(
        spark, data_dir, offset=timedelta(hours=2), output_dir=output_dir
    )
    (entry,) = (
        read_table(spark, output_dir, STUDENTS_LOG).filter("log_id > 3").collect()
    )
    assert (entry.old_id, entry.user_name) == (1, spark.sparkContext.sparkUser())
    assert start_time <= entry.action_time <= datetime.now()


def test_apply_capture_and_undo_support_composite_keys(any_spark, tmp_path):
    key_columns, apply_output, undo_output = ["shop", "sku"], *(
        OutputFolder(any_spark, str(tmp_path / name)) for name in "ab"
    )
    stock_df = any_spark.sql(
        "FROM VALUES (1, 'a', 5), (1, 'b', 6), (2, 'a', 7) AS t(shop, sku, n)"
    )
    changes = [("I", 1, "a", 0), ("I", 2, "b", 8), ("U", 1, "b", 9), ("I", 3, None, 0)]
    changes += [("D", 2, "a", 0), ("U", 2, "a", 1)]
    schema = "requested_at TIMESTAMP_NTZ, request_id LONG, user_name STRING, op STRING, shop INT, sku STRING, n INT"
    requests_df = any_spark.createDataFrame(
        [(at(n), n, "CLERK", *change) for n, change in enumerate(changes)] * 2, schema
    )
    apply_and_log(
        stock_df,
        requests_df.selectExpr("*", "true AS gives_n"),
        "stock",
        key_columns,
        apply_output,
    )
    assert to_multiset(apply_output.read("stock")) == to_multiset(
        [(1, "a", 5), (1, "b", 9), (2, "b", 8)]
    )
    expected_rejections = [
        (0, "duplicate_key"),
        (3, "incomplete_key"),
        (5, "not_found"),
    ]
    assert to_multiset(
        apply_output.read("quarantine").select("request_id", "reason")
    ) == to_multiset(expected_rejections)

    captured_df = compare_snapshots(
        stock_df,
        apply_output.read("stock"),
        TableSpec.from_schema("stock", stock_df.schema, key_columns),
    )
    assert to_multiset(captured_df) == to_multiset(
        apply_output.read("stock_log").select(captured_df.columns)
    )
    assert to_multiset(
        undo_logged(apply_output, "stock", key_columns, at(2), undo_output)
    ) == to_multiset(stock_df) + to_multiset([(2, "b", 8)])
    compensations_df = (
        undo_output.read("stock_log")
        .filter("change_id > 3")
        .select("change_id", "op", *key_columns)
    )
    assert to_multiset(compensations_df) == to_multiset(
        [(4, "U", 1, "b"), (5, "I", 2, "a")]
    )
