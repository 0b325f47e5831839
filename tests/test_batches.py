"""Test that applying change requests in a batch matches applying them sequentially."""

import json
from datetime import datetime
from functools import partial

import pytest

from rowtrail.operators.replay import Batch
from rowtrail.plans.changes import school, shop
from rowtrail.plans.integrity import cascades, checks, counters
from rowtrail.session import run_concurrently
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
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
from tests.one_by_one import ReferenceDatabase
from tests.support import at, to_multiset, read_rows, make_request


def build_reference_database(data_dir, specs):
    input_specs = *specs, CHANGE_REQUESTS, AUDIT_LOG, STUDENTS_LOG
    return ReferenceDatabase(
        {spec: read_rows(data_dir, spec) for spec in input_specs}, specs
    )


def max_log_id(data_dir, log_spec):
    return max(
        (row[log_spec.columns[0]] for row in read_rows(data_dir, log_spec)), default=0
    )


def outcomes(receipts_df):
    return [
        row.outcome for row in receipts_df.orderBy("request_id", "outcome").collect()
    ]


def check_school(spark, data_dir, output_dir):
    receipts_df = school.apply_school_changes(spark, data_dir, output_dir=output_dir)
    expected = build_reference_database(data_dir, SCHOOL_SPECS)
    assert to_multiset(receipts_df) == to_multiset(expected.receipts)
    for spec in SCHOOL_SPECS:
        assert to_multiset(read_table(spark, output_dir, spec)) == to_multiset(
            expected.rows[spec].values()
        )
    student_changes = [change for change in expected.log if change[0] == STUDENTS]
    expected_entries = [
        (
            log_id,
            action,
            *(row and row[column] for column in STUDENTS.columns for row in (old, new)),
            time,
        )
        for log_id, (_, action, old, new, time) in enumerate(
            student_changes, start=max_log_id(data_dir, STUDENTS_LOG) + 1
        )
    ]
    new_entries_df = read_table(spark, output_dir, STUDENTS_LOG).exceptAll(
        read_table(spark, data_dir, STUDENTS_LOG)
    )
    assert to_multiset(new_entries_df.drop("user_name")) == to_multiset(
        expected_entries
    )
    return receipts_df


def check_shop(spark, data_dir, output_dir):
    receipts_df = shop.apply_shop_changes(spark, data_dir, output_dir=output_dir)
    expected = build_reference_database(data_dir, SHOP_SPECS)
    assert to_multiset(receipts_df) == to_multiset(expected.receipts)
    for spec in SHOP_SPECS:
        assert to_multiset(read_table(spark, output_dir, spec)) == to_multiset(
            expected.rows[spec].values()
        )
    last_audit_id = max_log_id(data_dir, AUDIT_LOG)
    expected_entries = [
        (audit_id, spec.name, str((old or new)[spec.key]), action[0], time)
        for audit_id, (spec, action, old, new, time) in enumerate(
            expected.log, start=last_audit_id + 1
        )
    ]
    new_entries_df = read_table(spark, output_dir, AUDIT_LOG).filter(
        f"audit_id > {last_audit_id}"
    )
    assert to_multiset(new_entries_df.drop("changed_data")) == to_multiset(
        expected_entries
    )
    rejected = [
        (receipt[0], receipt[-1])
        for receipt in expected.receipts
        if receipt[-1] != "applied"
    ]
    assert to_multiset(
        OutputFolder(spark, output_dir)
        .read("quarantine")
        .select("request_id", "reason")
    ) == to_multiset(rejected)
    return receipts_df


@pytest.mark.parametrize("check", [check_school, check_shop])
def test_interleaved_batch_matches_sequential_reference(
    spark, check, sample_dir, awkward_dir, empty_dir, output_dir
):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    run_concurrently(
        spark,
        *(
            partial(check, spark, data_dir, f"{output_dir}/{name}")
            for name, data_dir in data_dirs.items()
        ),
    )


def test_school_requests_see_earlier_changes_in_batch(any_spark, exports, output_dir):
    requests = [
        make_request(1, "INSERT", "GROUPS", 3, name="Maths"),
        make_request(2, "UPDATE", "GROUPS", 1, name="Algebra"),
        make_request(3, "INSERT", "GROUPS", 3, name="Maths"),
        make_request(4, "UPDATE", "GROUPS", 3, name="Maths"),
        make_request(5, "UPDATE", "STUDENTS", 10, group_id=3),
        make_request(6, "DELETE", "GROUPS", 1),
        make_request(7, "UPDATE", "STUDENTS", 11, group_id=3),
        make_request(8, "INSERT", "STUDENTS", 11, name="Back", group_id=1),
        make_request(9, "UPDATE", "STUDENTS", 11, group_id=2),
        make_request(10, "UPDATE", "STUDENTS", 11, name=None),
        make_request(11, "DELETE", "GROUPS", 3),
    ]
    tables = {
        GROUPS: [(1, "Maths", 2), (2, "Art", 0)],
        STUDENTS: [(10, "Moves", 1), (11, "Stays", 1)],
    }
    receipts_df = check_school(
        any_spark, exports({**tables, CHANGE_REQUESTS: requests}), output_dir
    )
    assert to_multiset(
        receipts_df.filter("outcome != 'applied'").select(
            "request_id", "row_id", "outcome"
        )
    ) == to_multiset(
        [
            (1, 3, "duplicate_name"),
            (6, 11, "cascaded"),
            (7, 11, "not_found"),
            (11, 10, "cascaded"),
        ]
    )
    assert to_multiset(read_table(any_spark, output_dir, GROUPS)) == to_multiset(
        [(2, "Art", 1)]
    )


def test_shop_requests_see_earlier_changes_in_batch(any_spark, exports, output_dir):
    requests = [
        make_request(1, "INSERT", "ORDERS", 5, customer_id=1),
        make_request(2, "INSERT", "CUSTOMERS", 1, full_name="New, Customer"),
        make_request(3, "INSERT", "ORDERS", 5, customer_id=1),
        make_request(4, "INSERT", "ORDER_ITEMS", 9, order_id=5),
        make_request(5, "DELETE", "ORDERS", 5),
        make_request(6, "DELETE", "CUSTOMERS", 1),
        make_request(7, "DELETE", "ORDER_ITEMS", 9),
        make_request(8, "DELETE", "ORDERS", 5),
        make_request(9, "DELETE", "CUSTOMERS", 1),
    ]
    receipts_df = check_shop(
        any_spark, exports({CHANGE_REQUESTS: requests}), output_dir
    )
    assert outcomes(receipts_df) == [
        "no_customer",
        *["applied"] * 3,
        "has_items",
        "has_orders",
        *["applied"] * 3,
    ]
    last_entry_df = read_table(any_spark, output_dir, AUDIT_LOG).filter("audit_id = 6")
    assert (
        last_entry_df.first().changed_data
        == f"full_name=New, Customer, status_code=, created_at={at(2)}"
    )


def test_student_inserts_write_keys_log_entries_and_counters_idempotently(
    spark, exports, output_dir
):
    groups = [(1, "Group A", 0), (2, "Group B", 0), (3, "Group C", 0)]
    requests = [
        make_request(n, "INSERT", "STUDENTS", group_id=group_id)
        for n, group_id in enumerate([5, 5, 2, 2, 4, 4], start=1)
    ]
    data_dir = exports(
        {
            GROUPS: groups,
            CHANGE_REQUESTS: [*requests, make_request(7, "DELETE", "STUDENTS")],
        }
    )
    for _ in range(2):
        students_df = school.apply_student_changes(
            spark, data_dir, output_dir=output_dir
        )
    assert to_multiset(students_df.select("id", "group_id")) == to_multiset(
        [(1, 5), (2, 5), (3, 2), (4, 2), (5, 4), (6, 4)]
    )
    assert to_multiset(
        read_table(spark, output_dir, GROUPS).select("id", "c_val")
    ) == to_multiset([(1, 0), (2, 2), (3, 0)])
    assert sorted(
        row.log_id for row in read_table(spark, output_dir, STUDENTS_LOG).collect()
    ) == [1, 2, 3, 4, 5, 6]
    quarantine_df = OutputFolder(spark, output_dir).read("quarantine")
    assert to_multiset(quarantine_df.select("request_id", "reason")) == to_multiset(
        [(7, "not_found")]
    )


def test_rerun_does_not_duplicate_log_entries(spark, sample_dir, output_dir):
    for _ in range(2):
        entries_df = school.log_student_changes(
            spark, sample_dir, output_dir=output_dir
        )
    expected = to_multiset(read_rows(sample_dir, STUDENTS_LOG)) + to_multiset(
        entries_df.drop("request_id")
    )
    assert to_multiset(read_table(spark, output_dir, STUDENTS_LOG)) == expected


def test_rejected_group_insert_does_not_reserve_id_or_name(spark, exports, output_dir):
    new_groups = [
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
        (None, "c"),
        (None, None),
        (None, None),
        (2, "taken"),
    ]
    requests = [
        make_request(n, "INSERT", "GROUPS", key, name=name)
        for n, (key, name) in enumerate(new_groups)
    ]
    data_dir = exports({GROUPS: [(7, "taken", 4)], CHANGE_REQUESTS: requests})
    rejections = [
        o
        for o in outcomes(school.insert_groups(spark, data_dir, output_dir=output_dir))
        if o != "inserted"
    ]
    assert rejections == [
        "duplicate_id",
        "duplicate_name",
        "duplicate_name",
        "duplicate_id",
    ]
    assert to_multiset(read_table(spark, output_dir, GROUPS)) == to_multiset(
        [
            (7, "taken", 4),
            (1, "a", 0),
            (2, "b", 0),
            (3, "c", 0),
            (8, None, 0),
            (9, None, 0),
        ]
    )


def test_order_changes_write_one_audit_entry_per_applied_request(
    spark, sample_dir, output_dir
):
    result_df = shop.apply_order_changes(
        spark, sample_dir, last_audit_id=100, output_dir=output_dir
    )
    output = OutputFolder(spark, output_dir)
    applied_df = result_df.filter("outcome = 'applied'")
    entries_df = output.read("new_audit_entries")
    row_images_df = entries_df.selectExpr("bigint(pk_value)", "changed_data")
    assert to_multiset(row_images_df) == to_multiset(
        applied_df.select("order_id", "changed_data")
    )
    assert sorted(row.audit_id for row in entries_df.collect()) == list(
        range(101, 101 + applied_df.count())
    )
    assert output.read("quarantine").count() == result_df.count() - applied_df.count()
    row_count_delta = entries_df.selectExpr(
        "count_if(operation_type = 'I') - count_if(operation_type = 'D')"
    ).first()[0]
    assert (
        read_table(spark, output_dir, ORDERS).count()
        == len(read_rows(sample_dir, ORDERS)) + row_count_delta
    )


def test_cascade_delete_preserves_existing_orphans_and_unrelated_counters(
    spark, exports, output_dir
):
    students = [(1, "orphan", 5), (3, "x", 2), (4, "y", 2), (7, "z", None)]
    tables = {GROUPS: [(1, "A", 9), (2, "B", 2)], STUDENTS: students}
    requests = [
        make_request(1, "DELETE", "GROUPS", 5),
        make_request(2, "DELETE", "GROUPS", 2),
        make_request(3, "DELETE", "GROUPS"),
    ]
    cascades.cascade_delete(
        spark, exports({**tables, CHANGE_REQUESTS: requests}), output_dir=output_dir
    )
    assert to_multiset(read_table(spark, output_dir, GROUPS)) == to_multiset(
        [(1, "A", 9)]
    )
    assert to_multiset(
        read_table(spark, output_dir, STUDENTS).select("id")
    ) == to_multiset([(1,), (7,)])
    log_df = read_table(spark, output_dir, STUDENTS_LOG)
    entries_df = log_df.select(
        "log_id", "action_type", "old_name", "new_id", "action_time"
    )
    assert to_multiset(entries_df) == to_multiset(
        [(1, "DELETE", "x", None, at(2)), (2, "DELETE", "y", None, at(2))]
    )


def test_multilevel_cascade_delete_creates_no_orphans(spark, sample_dir, output_dir):
    deleted_df = cascades.cascade_delete_chain(
        spark, sample_dir, last_audit_id=0, output_dir=output_dir
    )
    after_df, before_df = (
        checks.check_foreign_keys(spark, data_dir)
        for data_dir in (f"{output_dir},{sample_dir}", sample_dir)
    )
    assert (
        after_df.select("child_table", "parent_id")
        .subtract(before_df.select("child_table", "parent_id"))
        .isEmpty()
    )
    entries_df = (
        OutputFolder(spark, output_dir)
        .read("new_audit_entries")
        .filter("operation_type = 'D'")
    )
    assert to_multiset(
        entries_df.selectExpr("table_name", "bigint(pk_value)")
    ) == to_multiset(deleted_df.select("table_name", "row_id"))
    remaining_count = sum(
        read_table(spark, output_dir, spec).count() for spec in SHOP_SPECS
    )
    assert remaining_count + deleted_df.count() == sum(
        len(read_rows(sample_dir, spec)) for spec in SHOP_SPECS
    )


@pytest.mark.parametrize(
    ("job", "spec"),
    [(shop.upsert_customers, CUSTOMERS), (shop.update_by_key, ORDER_ITEMS)],
)
def test_merge_is_idempotent(spark, awkward_dir, output_dir, job, spec):
    first_result = to_multiset(
        job(spark, awkward_dir, output_dir=output_dir).select(*spec.columns)
    )
    job(spark, f"{output_dir},{awkward_dir}", output_dir=output_dir)
    assert to_multiset(read_table(spark, output_dir, spec)) == first_result


def test_insert_defaults_omitted_timestamp_and_preserves_explicit_null(
    spark, exports, output_dir
):
    requests = [
        {
            **make_request(1, "INSERT", "ORDER_ITEMS", qty=1),
            "requested_at": datetime(2025, 6, 2, 8, 0, 5, 900_000),
        },
        make_request(2, "INSERT", "ORDER_ITEMS", qty=2, created_at=None),
    ]
    items_df = shop.insert_rows(
        spark, exports({CHANGE_REQUESTS: requests * 2}), output_dir=output_dir
    )
    assert to_multiset(items_df.select("qty", "created_at")) == to_multiset(
        [(1, datetime(2025, 6, 2, 8, 0, 5)), (2, None)]
    )
    assert json.loads(
        OutputFolder(spark, output_dir).read_document("summary.json")
    ) == {"inserted_rows": 2}


@pytest.mark.parametrize(
    ("job", "query_type"),
    [(shop.update_by_key, "UPDATE"), (shop.delete_by_key, "DELETE")],
)
def test_unknown_keys_are_reported(spark, exports, output_dir, job, query_type):
    requests = [
        make_request(n, query_type, "ORDER_ITEMS", key, qty=3)
        for n, key in enumerate([1, 2, None])
    ]
    job(
        spark,
        exports({ORDER_ITEMS: [(1, 1)], CHANGE_REQUESTS: requests * 2}),
        output_dir=output_dir,
    )
    assert to_multiset(
        OutputFolder(spark, output_dir).read("not_found").select("request_id")
    ) == to_multiset([(1,), (2,)])


def test_valid_requests_are_partitioned_by_table_and_pass_revalidation(
    spark, awkward_dir, output_dir
):
    validation_df = checks.validate_requests(spark, awkward_dir, output_dir=output_dir)
    partition_dirs = {
        path.split("/")[-2]
        for path in read_table(spark, output_dir, CHANGE_REQUESTS).inputFiles()
    }
    assert partition_dirs == {
        f"table_name={spec.name}" for spec in SHOP_SPECS + SCHOOL_SPECS
    }
    revalidation_df = checks.validate_requests(spark, output_dir).drop("n_deliveries")
    assert to_multiset(revalidation_df) == to_multiset(
        validation_df.filter("verdict = 'ok'").drop("n_deliveries")
    )
    quarantine_df = (
        OutputFolder(spark, output_dir)
        .read("quarantine")
        .select(*validation_df.columns)
    )
    assert to_multiset(quarantine_df) == to_multiset(
        validation_df.filter("verdict != 'ok'")
    )


def test_counter_repair_is_idempotent(spark, awkward_dir, output_dir):
    assert not counters.repair_child_counts(
        spark, awkward_dir, output_dir=output_dir
    ).isEmpty()
    assert counters.repair_child_counts(spark, f"{output_dir},{awkward_dir}").isEmpty()


def test_later_passes_replay_only_dependent_rows(
    spark, exports, output_dir, monkeypatch
):
    rename_chain = [
        make_request(n, "UPDATE", "GROUPS", n, name=f"name {n - 1}")
        for n in range(1, 7)
    ]
    unrelated = [
        make_request(n, "INSERT", "GROUPS", name=f"other {n}") for n in range(10, 510)
    ]
    unrelated += [
        make_request(n, "INSERT", "STUDENTS", n, group_id=n) for n in range(600, 900)
    ]
    cascade = [
        make_request(1000, "DELETE", "GROUPS", 1),
        make_request(1001, "UPDATE", "STUDENTS", 1, name="gone"),
    ]
    tables = {
        GROUPS: [(n, f"name {n}", 0) for n in range(1, 7)],
        STUDENTS: [(1, "member", 1)],
    }
    original_replay = Batch.replay
    batch_sizes = {GROUPS: [], STUDENTS: []}

    def replay_spy(batch):
        batch_sizes[batch.spec].append(batch.requests.count())
        return original_replay(batch)

    monkeypatch.setattr(Batch, "replay", replay_spy)
    check_school(
        spark,
        exports({**tables, CHANGE_REQUESTS: rename_chain + unrelated + cascade}),
        output_dir,
    )
    assert batch_sizes == {GROUPS: [507, 1, 1, 1, 1, 1], STUDENTS: [301, 2]}


def test_in_place_runs_apply_requests_once_and_append_only_new_log_entries(
    spark, exports, tmp_path
):
    requests = [make_request(n, "INSERT", "STUDENTS", name=f"new {n}") for n in (1, 2)]
    initial_dir = exports(
        {
            STUDENTS: [(1, "old")],
            STUDENTS_LOG: [(7, "INSERT", None, 1)],
            CHANGE_REQUESTS: requests[:1],
        }
    )
    cumulative_dir = exports({CHANGE_REQUESTS: requests})
    output = OutputFolder(spark, str(tmp_path))

    def apply_changes(data_dir):
        students_df = school.apply_student_changes(
            spark, f"{tmp_path},{data_dir}", output_dir=output.root
        )
        return sorted(row.id for row in students_df.collect()), output.current_parts(
            STUDENTS_LOG.stored_as
        )

    student_ids, parts = apply_changes(initial_dir)
    assert (student_ids, parts) == apply_changes(initial_dir) == ([1, 2], parts)
    student_ids, (*existing_parts, new_part) = apply_changes(cumulative_dir)
    assert (student_ids, existing_parts) == ([1, 2, 3], parts)
    assert to_multiset(
        spark.read.parquet(new_part).select("log_id", "new_name")
    ) == to_multiset([(9, "new 2")])


def test_surrogate_keys_exceed_logged_keys_and_respect_first_key(spark, exports):
    delete_entry = (1, "CUSTOMERS", "40", None, "D", at(0))
    data_dir = exports(
        {
            AUDIT_LOG: [delete_entry],
            CHANGE_REQUESTS: [make_request(1, "INSERT", "CUSTOMERS", full_name="New")],
        }
    )
    assert shop.apply_shop_changes(spark, data_dir, first_key=5).first().row_id == 41
    assert (
        checks.assign_surrogate_keys(spark, data_dir, first_key=100).first().row_id
        == 100
    )
