"""Tests that streaming consumers match batch results regardless of micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rowtrail.examples import change_report, rollback_true_state, run_request_script
from rowtrail.operators.frames import aggregate
from rowtrail.plans.expected import expected_sql
from rowtrail.plans.streams import backfills
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CHANGE_REQUESTS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLE_NAMES,
    STUDENTS_LOG,
)
from rowtrail.streaming import audit, changes
from rowtrail.streaming.backfill import backfill
from rowtrail.streaming.consumer import (
    KEYS_PER_BUCKET,
    MergedTable,
    key_buckets,
    read_feed,
)
from tests.support import at, to_multiset, read_rows, make_request, run_sql, write_rows

CONSUMERS = [
    (backfills.stream_child_counts, changes.ChildCountConsumer),
    (backfills.stream_students_replica, changes.ReplicaConsumer),
    (backfills.stream_upsert_customers, changes.UpsertConsumer),
    (backfills.stream_change_report, audit.ChangeReportConsumer),
    (backfills.stream_hourly_changes, audit.HourlyChangeConsumer),
    (backfills.stream_ingest_audit_log, audit.CleanLogConsumer),
    (backfills.stream_orphan_inserts, audit.OrphanInsertConsumer),
]


def deliver_and_consume(consumer, inbox, spec, rows):
    """Write the rows to a new inbox file, process all available input and return the consumer's result."""
    write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", spec, rows)
    consumer.catch_up(read_feed(consumer.output.spark, str(inbox), spec))
    return to_multiset(consumer.result())


def test_text_log_processes_files_arriving_after_backfill(
    spark, awkward_dir, exports, output_dir
):
    entries = read_rows(awkward_dir, STUDENTS_LOG)
    backfill_dir = exports({STUDENTS_LOG: entries[:90]})
    backfills.stream_audit_log(spark, backfill_dir, output_dir=output_dir)
    write_rows(
        Path(output_dir, "students_log_inbox", "later.parquet"),
        STUDENTS_LOG,
        entries[90:],
    )
    result_df = backfills.stream_audit_log(spark, backfill_dir, output_dir=output_dir)
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward_dir, expected_sql("stream_audit_log"))[1]
    )


def test_each_run_reports_only_new_entries(spark, tmp_path, output_dir):
    consumer = audit.ChangeReportConsumer(OutputFolder(spark, output_dir), ["ORDERS"])
    inbox = tmp_path / "inbox"
    first_entry = (1, "ORDERS", "1", None, "I", at(0))
    late_entry = (2, "ORDERS", None, None, "D", at(-10_000_000))
    deliver_and_consume(consumer, inbox, AUDIT_LOG, [first_entry])
    assert deliver_and_consume(
        consumer, inbox, AUDIT_LOG, [first_entry, late_entry, late_entry]
    ) == to_multiset([("ORDERS", 1, 0, 1)])
    assert to_multiset(consumer.history().drop("report_date")) == to_multiset(
        [(1, "ORDERS", 1, 0, 0), (2, "ORDERS", 0, 0, 1)]
    )


def test_invalid_entries_are_quarantined_once(spark, tmp_path, output_dir):
    output = OutputFolder(spark, output_dir)
    # These invalid entries are synthetic test data.
    invalid_entries = [
        ("orders", "1", "", "I"),
        ("ORDERS", "1", "", "M"),
        ("ORDERS", "x", "", "I"),
        ("ORDERS", "1", None, "I"),
    ]
    feed = [
        (n, *entry, at(n))
        for n, entry in enumerate([*invalid_entries, ("ORDERS", "1", "", "I")])
    ]
    consumer = audit.CleanLogConsumer(output, SHOP_TABLE_NAMES)
    for _ in range(2):
        deliver_and_consume(consumer, tmp_path / "inbox", AUDIT_LOG, feed)
    reasons = ["unknown_table", "unknown_operation", "unusable_key", "no_image"]
    assert to_multiset(
        output.read("quarantine").select("audit_id", "reason")
    ) == to_multiset(enumerate(reasons))
    (path,) = consumer.result().inputFiles()
    assert "/table_name=ORDERS/change_day=2025-05-03/" in path


def test_reports_and_recovery_prune_date_partitions(spark, awkward_dir, output_dir):
    backfills.stream_ingest_audit_log(spark, awkward_dir, output_dir=output_dir)
    jobs = (change_report, rollback_true_state)
    data_dirs = f"{output_dir},{awkward_dir}"
    expected = [to_multiset(job(spark, data_dirs)) for job in jobs]
    old_files = list(
        Path(output_dir).glob("audit_log/*/*/change_day=2025-03-*/*.parquet")
    )
    # Deliberately corrupt these files so that any job that reads them fails.
    for path in old_files:
        path.write_text("deliberately not Parquet")
    assert old_files
    assert [to_multiset(job(spark, data_dirs)) for job in jobs] == expected


def test_date_partitioned_log_rejects_append_with_different_layout(
    spark, exports, tmp_path, output_dir
):
    consumer = audit.CleanLogConsumer(OutputFolder(spark, output_dir), SHOP_TABLE_NAMES)
    entries = deliver_and_consume(
        consumer, tmp_path / "inbox", AUDIT_LOG, [(1, "ORDERS", "1", "", "I", at(0))]
    )
    data_dirs = f"{output_dir},{exports({ORDERS: [(1, 1)]})}"
    script = [{"query_type": "DELETE", "table": "shop_orders"}]
    with pytest.raises(ValueError, match="another layout"):
        run_request_script(spark, data_dirs, requests=script, output_dir=output_dir)
    assert to_multiset(consumer.result()) == entries


def test_late_arriving_parent_permanently_resolves_orphans(spark, tmp_path, output_dir):
    consumer = audit.OrphanInsertConsumer(
        OutputFolder(spark, output_dir), ORDER_ITEMS, ORDERS
    )
    item = (1, "ORDER_ITEMS", "9", "order_id=5, qty=1", "I", at(1))
    order = (2, "ORDERS", "5", None, "I", at(99))
    assert deliver_and_consume(
        consumer, tmp_path / "inbox", AUDIT_LOG, [item]
    ) == to_multiset([(1, "9", 5, at(1))])
    assert not deliver_and_consume(consumer, tmp_path / "inbox", AUDIT_LOG, [order])
    assert not deliver_and_consume(consumer, tmp_path / "inbox", AUDIT_LOG, [item])


def test_late_arriving_delete_clears_older_values(spark, tmp_path, output_dir):
    existing_df = spark.createDataFrame([(1, "Stored", 10, at(-50))], CUSTOMERS.schema)
    consumer = changes.UpsertConsumer(
        OutputFolder(spark, output_dir), existing_df, CUSTOMERS
    )
    inbox = tmp_path / "inbox"
    updates = [
        make_request(1, "UPDATE", "CUSTOMERS", 1, full_name="Early"),
        make_request(3, "UPDATE", "CUSTOMERS", 1, status_code=20),
    ]
    assert deliver_and_consume(
        consumer, inbox, CHANGE_REQUESTS, updates
    ) == to_multiset([(1, "Early", 20, at(-50))])
    late_delete = make_request(2, "DELETE", "CUSTOMERS", 1)
    assert deliver_and_consume(
        consumer, inbox, CHANGE_REQUESTS, [late_delete]
    ) == to_multiset([(1, None, 20, at(3))])


def test_merged_table_compacts_parts_and_ignores_replayed_batches(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    schema = StructType.fromDDL("id BIGINT, n BIGINT")
    table = MergedTable(
        output,
        "sums",
        schema,
        lambda df: aggregate(df, ["id"], n="sum(n)"),
        max_parts=2,
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.add(spark.range(2).selectExpr("id", "1L AS n"), batch_id)
        assert len(output.current_parts("sums")) <= 2
    assert to_multiset(table.read()) == to_multiset([(0, 5), (1, 5)])


def test_files_scanned_per_batch_stay_bounded_as_history_grows(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    schema = StructType.fromDDL("audit_id BIGINT")
    table = MergedTable(
        output, "seen", schema, layout=key_buckets("audit_id"), max_parts=2
    )

    def append_batch(batch_id, *ids):
        entries_df = spark.sql(
            f"SELECT bigint(id) AS audit_id FROM explode(array({', '.join(map(str, ids))})) t(id)"
        )
        added_ids = [
            row.audit_id
            for row in audit.append_new_entries(table, entries_df, batch_id).collect()
        ]
        return added_ids, table.near(entries_df).inputFiles()

    append_batch(0, 5)
    for batch_id in range(1, 10):
        added_ids, scanned_files = append_batch(batch_id, KEYS_PER_BUCKET + batch_id)
        assert len(added_ids) == 1 and len(scanned_files) <= 3
        if batch_id == 2:
            (old_bucket,) = (
                part
                for part in output.current_parts("seen")
                if part.endswith("bucket=0")
            )
    assert old_bucket in output.current_parts("seen")
    assert append_batch(10, 5, 6, KEYS_PER_BUCKET + 1)[0] == [6]


def test_backfill_streams_growing_folder_in_place_in_fixed_size_batches(
    spark, tmp_path, output_dir
):
    consumer = audit.ChangeReportConsumer(OutputFolder(spark, output_dir), ["ORDERS"])
    for new_file_ids in ((1, 2), (3, 4)):
        for n in new_file_ids:
            write_rows(
                tmp_path / "audit_log.parquet" / f"{n}.parquet",
                AUDIT_LOG,
                [(n, "ORDERS", "1", "", "I", at(n))],
            )
        backfill(consumer, str(tmp_path), AUDIT_LOG, batch_bytes=1)
    assert to_multiset(
        consumer.history().select("report_id", "n_insert")
    ) == to_multiset((n, 1) for n in (1, 2, 3, 4))
    assert not list(Path(output_dir, "audit_log_inbox").iterdir())


def test_backfill_rejects_rewritten_export(spark, tmp_path, output_dir):
    entries = [(n, "INSERT", None, n, None, "x", None, None, at(n)) for n in range(12)]
    write_rows(tmp_path / "students_log.parquet", STUDENTS_LOG, entries[:6])
    backfills.stream_audit_log(spark, str(tmp_path), output_dir=output_dir)
    write_rows(tmp_path / "students_log.parquet", STUDENTS_LOG, entries)
    with pytest.raises(ValueError, match="differs from what was streamed"):
        backfills.stream_audit_log(spark, str(tmp_path), output_dir=output_dir)
