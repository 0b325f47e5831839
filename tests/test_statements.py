"""Tests for single-statement edits, declarative scripts and named tables."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from rowtrail import examples
from rowtrail.model import TableSpec
from rowtrail.operators import edits, fragments
from rowtrail.operators.fragments import RequestError, select
from rowtrail.operators.named_tables import NamedTable
from rowtrail.operators.scripts import ScriptRunner
from rowtrail.plans.changes import loading, statements
from rowtrail.plans.integrity.checks import check_foreign_keys
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CUSTOMERS,
    GROUPS,
    LINE_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    SHOP_SPECS,
    STUDENTS,
    STUDENTS_LOG,
)
from tests.support import at, to_multiset, read_rows

STAFF_QUERY = {
    "tables": "employees e, departments d",
    "join_conditions": "e.dept_id = d.dept_id",
    "where_conditions": "e.salary > 1000",
}


@pytest.fixture
def company(spark):
    employees_sql = "VALUES (1, 1500, 10), (2, 900, 20), (3, 2000, 30), (4, 1200, 10), (9, NULL, NULL) AS t(id, pay, dept)"
    return {
        "employees": spark.sql(
            f"SELECT id emp_id, CAST(pay AS DECIMAL(18, 2)) salary, dept dept_id FROM {employees_sql}"
        ),
        "departments": spark.sql(
            "FROM VALUES (10, 'Sales'), (20, 'HR'), (30, 'IT') AS t(dept_id, dept_name)"
        ),
    }


def make_change_request(query_type, table="employees", **members):
    return {"query_type": query_type, "table": table, **members}


def get_tables_after_script(spark, tables, requests):
    runner = ScriptRunner(spark, tables)
    runner.run(requests)
    return runner.tables


def employee_subquery_filter(condition):
    return f"emp_id IN (SELECT emp_id FROM employees WHERE {condition})"


def summary(spark, output_dir):
    return json.loads(OutputFolder(spark, output_dir).read_document("summary.json"))


def test_script_requests_see_earlier_changes(spark, company):
    salary_increase = {
        "set_clause": "salary = salary * 1.05",
        "where_conditions": "dept_id = 10",
    }
    script = [
        {"query_type": "select", "select_columns": "emp_id", **STAFF_QUERY},
        {
            "query_type": "Select",
            "select_columns": "emp_id",
            "subquery_conditions": employee_subquery_filter("salary < 1800"),
            **STAFF_QUERY,
        },
        make_change_request(
            "insert",
            "EMPLOYEES",
            columns="emp_id, Salary, dept_id",
            values="5, 1300, 10",
        ),
        make_change_request(
            "UPDATE",
            subquery_conditions=employee_subquery_filter("salary < 1500"),
            **salary_increase,
        ),
        make_change_request(
            "DELETE",
            where_conditions="salary < 1000",
            subquery_conditions=employee_subquery_filter("dept_id = 20"),
        ),
        {
            "query_type": "SELECT",
            "select_columns": "dept_name, sum(salary), avg(salary)",
            "group_by": "1",
            **STAFF_QUERY,
        },
    ]
    outcomes = ScriptRunner(spark, company).run(script)
    assert [outcome.n_affected for outcome in outcomes] == [0, 0, 1, 2, 1, 0]
    assert to_multiset(outcomes[0].rows) == to_multiset([(1,), (3,), (4,)])
    assert to_multiset(outcomes[1].rows) == to_multiset([(1,), (4,)])
    assert to_multiset(outcomes[5].rows) == to_multiset(
        [("Sales", 4125, 1375), ("IT", 2000, 2000)]
    )


def test_script_creates_populates_and_drops_tables(spark):
    create_options = {
        "ddl_command": "create table",
        "fields": "id NUMBER, name VARCHAR2(50), number NUMBER(5,1)",
    }
    script = [
        make_change_request("DDL", "gone", **create_options),
        make_change_request("DDL", "gone", ddl_command="DROP TABLE"),
        make_change_request("DDL", "kept", pk_field="id", **create_options),
        make_change_request(
            "INSERT", "kept", columns="name", values="'first, {record}'"
        ),
        make_change_request("INSERT", "kept", columns="id, number", values="7, 1.25"),
        make_change_request("INSERT", "kept", columns="id", values="NULL"),
    ]
    tables = get_tables_after_script(spark, {}, script)
    assert list(tables) == ["kept"]
    assert to_multiset(tables["kept"]) == to_multiset(
        [(1, "first, {record}", None), (7, None, Decimal("1.3")), (8, None, None)]
    )
    for invalid_insert in (
        {"columns": "id", "values": "7"},
        {"columns": "name", "values": "repeat('x', 51)"},
    ):
        with pytest.raises(RequestError, match="Request 3"):
            get_tables_after_script(
                spark,
                {},
                [
                    script[2],
                    script[4],
                    make_change_request("INSERT", "kept", **invalid_insert),
                ],
            )


def test_assignments_use_pre_update_values_and_may_contain_commas(spark, company):
    swap_request = make_change_request(
        "UPDATE",
        set_clause="emp_id = nvl(dept_id, length('a, b = c')), dept_id = emp_id",
    )
    swapped_df = get_tables_after_script(spark, company, [swap_request])["employees"]
    assert to_multiset(swapped_df.select("emp_id", "dept_id")) == to_multiset(
        [(10, 1), (20, 2), (30, 3), (10, 4), (8, 9)]
    )


def test_null_predicate_matches_no_rows_and_duplicates_are_preserved(spark, company):
    tables_with_duplicates = {
        **company,
        "departments": company["departments"].union(company["departments"]),
    }
    script = [
        make_change_request(
            "DELETE",
            "departments",
            subquery_conditions="dept_id NOT IN (SELECT dept_id + 10 FROM employees)",
        ),
        make_change_request("DELETE", where_conditions="salary > 0"),
    ]
    tables = get_tables_after_script(spark, tables_with_duplicates, script)
    assert to_multiset(tables["departments"]) == to_multiset(
        tables_with_duplicates["departments"]
    )
    assert to_multiset(tables["employees"]) == to_multiset([(9, None, None)])


def test_or_operator_is_scoped_to_its_own_condition(company):
    result_df = select(
        company,
        "emp_id, dept_name",
        **{**STAFF_QUERY, "where_conditions": "salary < 1000 OR salary > 1900"},
    )
    assert to_multiset(result_df) == to_multiset([(2, "HR"), (3, "IT")])
    assert select(company, "*", "employees", None, "", " \n").count() == 5


@pytest.mark.parametrize(
    "given",
    [("", "employees"), ("*", "nowhere"), ("pay", "employees"), ("1 +", "employees")],
)
def test_invalid_select_raises(company, given):
    with pytest.raises(RequestError):
        select(company, *given)


@pytest.mark.parametrize(
    "bad_request",
    [
        make_change_request("MERGE", "shop_orders"),
        make_change_request("DELETE", "nowhere"),
        make_change_request(
            "UPDATE", "shop_orders", set_clause="amount = 1 / (order_id - order_id)"
        ),
        make_change_request("UPDATE", "shop_orders", set_clause="customer_id = NULL"),
        make_change_request("UPDATE", "shop_orders", set_clause="order_id = 1"),
    ],
)
def test_failed_script_writes_nothing(spark, sample_dir, tmp_path, bad_request):
    script = [examples.REPRICING_SCRIPT[0], bad_request]
    with pytest.raises(RequestError, match="Request 2"):
        statements.run_request_script(
            spark, sample_dir, requests=script, output_dir=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_cartesian_product_requires_opt_in(company):
    for condition in (None, "e.dept_id < d.dept_id"):
        with pytest.raises(RequestError, match="all pairs"):
            select(company, "*", STAFF_QUERY["tables"], condition)
    assert (
        select(company, "*", STAFF_QUERY["tables"], allow_all_pairs=True).count() == 15
    )
    assert (
        select(
            company,
            "*",
            "employees, (SELECT max(salary) top FROM employees)",
            "salary < top",
        ).count()
        == 3
    )


def test_subquery_is_broadcast_only_within_size_limit(company, monkeypatch):
    monkeypatch.setattr(fragments, "MAX_BROADCAST_BYTES", 10)
    with pytest.raises(RequestError, match="EXISTS"):
        select(
            company,
            "*",
            "departments",
            "dept_id NOT IN (SELECT dept_id FROM employees)",
        )
    no_employees_filter = (
        "NOT EXISTS (SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id)"
    )
    assert select(company, "*", "departments d", no_employees_filter).isEmpty()


def test_script_on_any_table_is_logged_and_idempotent_in_place(
    spark, exports, output_dir
):
    items = [(1, 5, "a", 2), (2, 5, "b", 3)]
    data_dir = exports(
        {ORDER_ITEMS: items, AUDIT_LOG: [(9, "ORDERS", "5", None, "I", at(0))]}
    )
    script = [
        make_change_request(
            "UPDATE",
            "shop_order_items",
            set_clause="qty = qty + (SELECT max(qty) FROM shop_order_items)",
        )
    ]
    for _ in range(2):
        statements.run_request_script(
            spark, f"{output_dir},{data_dir}", requests=script, output_dir=output_dir
        )
    assert to_multiset(
        read_table(spark, output_dir, ORDER_ITEMS).select("qty")
    ) == to_multiset([(5,), (6,)])
    log_df = read_table(spark, output_dir, AUDIT_LOG).select(
        "audit_id", "pk_value", "changed_data"
    )
    images = [
        f"order_id=5, product_name={name}, qty={qty}, created_at="
        for name, qty in (("a", 2), ("b", 3))
    ]
    assert to_multiset(log_df) == to_multiset(
        [(9, "5", None), (10, "1", images[0]), (11, "2", images[1])]
    )


def test_bulk_statements_are_rejected_individually_and_ignore_existing_violations(
    spark, exports, output_dir
):
    tables = {
        CUSTOMERS: [(1, "A"), (2, "B")],
        ORDERS: [(10, 1), (9, 99, None, "x" * 201)],
        ORDER_ITEMS: [(1, 10)],
    }
    cases = [
        (make_change_request("DELETE", "shop_customers"), 0, "has_orders"),
        (
            make_change_request("UPDATE", "shop_orders", set_clause="customer_id = 3"),
            0,
            "no_customer",
        ),
        (
            make_change_request("UPDATE", "shop_orders", set_clause="amount = 1"),
            2,
            None,
        ),
        (
            make_change_request(
                "UPDATE", "shop_customers", set_clause="full_name = repeat('x', 101)"
            ),
            0,
            "too_long",
        ),
        (
            make_change_request("UPDATE", "shop_orders", set_clause="order_id = 10"),
            0,
            "duplicate_key",
        ),
        (
            make_change_request(
                "UPDATE", "shop_customers", set_clause="customer_id = 3 - customer_id"
            ),
            2,
            None,
        ),
        (
            make_change_request(
                "INSERT", "shop_customers", columns="full_name", values="'C'"
            ),
            1,
            None,
        ),
    ]
    options = {
        "statements": [case[0] for case in cases],
        "first_key": 50,
        "now": at(0),
        "output_dir": output_dir,
    }
    entries_df = statements.audited_bulk_changes(spark, exports(tables), **options)
    expected = [(1, 3, "9"), (2, 3, "10"), (3, 6, "1"), (4, 6, "2"), (5, 7, "50")]
    assert to_multiset(
        entries_df.select("audit_id", "step", "pk_value")
    ) == to_multiset(expected)
    assert to_multiset(read_table(spark, output_dir, AUDIT_LOG)) == to_multiset(
        entries_df.drop("step")
    )
    customers_df = read_table(spark, output_dir, CUSTOMERS).drop("status_code")
    assert to_multiset(customers_df) == to_multiset(
        [(2, "A", None), (1, "B", None), (50, "C", at(0))]
    )
    outcomes = [
        (outcome["affected_rows"], outcome["rejected"])
        for outcome in summary(spark, output_dir)["requests"]
    ]
    assert outcomes == [case[1:] for case in cases]


def test_bulk_statements_enforce_unique_names_cascade_deletes_and_update_counts(
    spark, exports, output_dir
):
    tables = {
        GROUPS: [(1, "A", 2), (2, "B", 0)],
        STUDENTS: [(1, "moves", 1), (2, "goes", 1)],
    }
    script = [
        make_change_request("UPDATE", "student_groups", set_clause="name = 'A'"),
        make_change_request(
            "UPDATE", "students", set_clause="group_id = 2", where_conditions="id = 1"
        ),
        make_change_request("DELETE", "student_groups", where_conditions="id = 1"),
    ]
    assert statements.audited_bulk_changes(
        spark, exports(tables), statements=script, output_dir=output_dir
    ).isEmpty()
    assert [to_multiset(read_table(spark, output_dir, spec)) for spec in tables] == [
        to_multiset([(2, "B", 1)]),
        to_multiset([(1, "moves", 2)]),
    ]
    log_df = read_table(spark, output_dir, STUDENTS_LOG).select(
        "log_id", "action_type", "old_id"
    )
    assert to_multiset(log_df) == to_multiset([(1, "UPDATE", 1), (2, "DELETE", 2)])


def test_changes_by_id_affect_all_matching_rows(spark, exports, output_dir):
    data_dir = exports({LINE_ITEMS: [(1, 5.0), (2, None), (3, 7.0), (3, 7.0)]})
    result_df = examples.keyed_table_changes(spark, data_dir, output_dir=output_dir)
    assert to_multiset(result_df) == to_multiset(
        [(1, 150.0), (1, 150.0), (2, None), (2, 200.0), (3, 7.0), (3, 7.0)]
    )
    outcomes = [
        (outcome["affected_rows"], outcome["found"])
        for outcome in summary(spark, output_dir)["changes"]
    ]
    assert outcomes == [(1, True), (1, True), (2, True), (0, False)]


def test_update_of_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="no column price"):
        edits.update(spark.range(1), {"price": lit(1)}, lit(True))


@pytest.mark.parametrize("job", [examples.update_where, examples.delete_where])
def test_before_and_after_images_reconcile_with_output_table(
    spark, sample_dir, output_dir, job
):
    job(spark, sample_dir, output_dir=output_dir)
    changes_df = OutputFolder(spark, output_dir).read("changed_rows")
    before, after = (
        to_multiset(
            changes_df.filter(f"{image_column} IS NOT NULL").select(f"{image_column}.*")
        )
        for image_column in ("before", "after")
    )
    assert (
        to_multiset(read_table(spark, output_dir, ORDERS))
        == to_multiset(read_rows(sample_dir, ORDERS)) - before + after
    )
    assert list(summary(spark, output_dir).values()) == [before.total()] != [0]


def test_named_table_rejects_repeated_create_and_drop(spark, tmp_path):
    table = NamedTable(
        spark,
        TableSpec.from_field_list(
            "created_once", "id BIGINT, name VARCHAR(3)", key="id"
        ),
    )
    table.create(str(tmp_path / "first"))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.create(str(tmp_path / "second"))
    names_df = spark.sql("FROM VALUES ('b'), ('long'), ('a') AS t(name)")
    assert [
        to_multiset(table.append_numbered(names_df, ["name"])) for _ in range(2)
    ] == [to_multiset([("long",)])] * 2
    assert to_multiset(table.read()) == to_multiset(enumerate("abab", start=1))
    table.drop()
    table.drop(ignore_absent=True)
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        table.drop()


def test_managed_table_is_never_dropped(spark):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        NamedTable(spark, ORDERS, "precious").drop()
    assert spark.table("precious").count() == 3


@pytest.mark.parametrize(
    ("fields", "key"), [("`unit price` INT", None), ("name STRING", "id")]
)
def test_invalid_table_definition_raises(spark, fields, key):
    with pytest.raises(ValueError):
        TableSpec.from_field_list("prices", fields, key)


def test_load_is_idempotent_and_preserves_referential_integrity(
    spark, sample_dir, output_dir
):
    for _ in range(2):
        outcomes_df = loading.load_related_tables(
            spark, sample_dir, table_prefix="again_", output_dir=output_dir
        )
    for spec in SHOP_SPECS:
        loaded_ids = {
            row.row_id
            for row in outcomes_df.filter(
                f"table_name = '{spec.name}' AND outcome = 'loaded'"
            ).collect()
        }
        expected = [
            row for row in read_rows(sample_dir, spec) if row[spec.key] in loaded_ids
        ]
        assert to_multiset(spark.table(f"again_{spec.stored_as}")) == to_multiset(
            expected
        )
    assert (
        check_foreign_keys(spark, f"{output_dir},{sample_dir}")
        .filter("child_table != 'STUDENTS'")
        .isEmpty()
    )
    quarantined_df = (
        OutputFolder(spark, output_dir)
        .read("quarantine")
        .select("table_name", "row_id", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        outcomes_df.filter("outcome != 'loaded'")
    )
