"""Check each job's result and output tables against hand-computed values for a small database."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from rowtrail.operators.reports import FIRST_REPORT_START, render_html
from rowtrail.plans import all_jobs
from rowtrail.sources import tables
from rowtrail.sources.output import OutputFolder
from tests.support import at, to_multiset, make_request, write_exports

SECONDS_PER_DAY = 86_400
MAY_3, MAY_4, MAY_5 = (date(2025, 5, day) for day in (3, 4, 5))

CUSTOMERS = [(1, " ann, b ", 10, at(0)), (7, "Bo", None, None)]
ORDERS = [
    (1, 1, at(5), "a", Decimal(1500)),
    (2, 7, None, None, Decimal("-0.5")),
    (3, 9, at(SECONDS_PER_DAY), "", None),
    (4, 1, at(30), None, Decimal(1500)),
]
ITEMS = [
    (1, 1, "tea", 2, None),
    (2, 1, "tea", None, None),
    (3, 4, " ", -3, None),
    (4, 8, None, 0, None),
]
WAS_45, WAS_20 = (
    f"full_name=x, status_code={status}, created_at=" for status in (45, 20)
)
STATUS_10_IMAGE = "full_name= ann, b , status_code=10, created_at=2025-05-03 12:00:00"
NEW_ORDER_IMAGE = (
    "customer_id=7, order_date=2025-05-03 12:00:00, comment_text=a, b, amount=.125"
)
AUDIT_ENTRIES = [
    (5, "orders", None, None, "M", at(0)),
    (1, "CUSTOMERS", "1", WAS_45, "U", at(10)),
    (2, "CUSTOMERS", "1", WAS_20, "U", at(10)),
    (3, "ORDERS", "5", NEW_ORDER_IMAGE, "I", at(20)),
    (4, "ORDERS", "5", None, "D", at(2 * SECONDS_PER_DAY)),
]
STUDENTS = [(9, "Anna", 2), (6, "Old", None)]
STUDENT_CHANGES = [
    (1, "INSERT", None, 1, None, "Ann", None, 1, at(0), "SYNC"),
    (2, "UPDATE", 1, 4, "Ann", "Ann", 1, 2, at(300), "SYNC"),
    (3, "UPDATE", 4, 9, "Anne", "Anna", 2, 2, at(400), None),
    (4, "DELETE", 5, None, "Gone", None, 8, None, at(SECONDS_PER_DAY), "SYNC"),
]
REQUESTS = [
    make_request(1, "insert", "ORDERS", 1, comment_text="x" * 201),
    make_request(2, "DELETE", "ORDERS", 5),
    make_request(3, "INSERT", "GROUPS", name="A"),
    make_request(4, "INSERT", "STUDENTS", name="New"),
    make_request(5, "DELETE", "STUDENTS", 9),
    make_request(6, "INSERT", "CUSTOMERS", full_name="C"),
]
# Tables in the dev and prod schemas, mapped to the parent tables their foreign keys reference.
SCHEMAS = {
    "D": {"BASE": [], "ALTERED": [], "LOOP": ["LOOP"], "NEW": ["BASE", "LOOP"]},
    "P": {"BASE": ["OLD"], "ALTERED": [], "LOOP": [], "OLD": [], "OLD_CHILD": ["OLD"]},
}
SCHEMA_TABLES = [
    (owner, table, parents)
    for owner, table_parents in SCHEMAS.items()
    for table, parents in table_parents.items()
]
PROCEDURES = [
    ("D", "FRESH", "BEGIN NULL; END"),
    ("D", "EDITED", "abc"),
    ("P", "EDITED", "ab"),
]
COLUMNS = [
    "D NEW X DATE",
    "P OLD X DATE",
    "D ALTERED B DATE",
    "D ALTERED A CLOB",
    "P ALTERED A DATE",
]

DATABASE = {
    tables.CUSTOMERS: CUSTOMERS,
    tables.ORDERS: ORDERS,
    tables.ORDER_ITEMS: ITEMS,
    tables.AUDIT_LOG: [*AUDIT_ENTRIES, AUDIT_ENTRIES[-1]],
    tables.GROUPS: [(1, "A", 1), (2, "B", None), (3, "B", 0)],
    tables.STUDENTS: STUDENTS,
    tables.STUDENTS_LOG: STUDENT_CHANGES,
    tables.CHANGE_REQUESTS: REQUESTS * 2,
    tables.ACCOUNTS: [(1, 10, 50_000.0), (2, 0, 0.0), (3, 5, -1.0)],
    tables.EVENTS: [
        (1, '{"z": 1, "k": "v", "a": {"k": 2}}'),
        (2, '{"k": 1.5}'),
        (3, "{"),
    ],
    tables.SCHEMA_PAIRS: [(1, "d", "p"), (2, "typo", None)],
    tables.CATALOG_OBJECTS: [
        *((owner, owner, "SCHEMA") for owner in SCHEMAS),
        *((owner, table, "TABLE") for owner, table, _ in SCHEMA_TABLES),
        *(
            (owner, name, "PROCEDURE", [{"line": 1, "text": text}])
            for owner, name, text in PROCEDURES
        ),
        ("P", "NEW", "VIEW"),
    ],
    tables.CATALOG_COLUMNS: [
        (*column_key, 1, data_type, 7)
        for *column_key, data_type in map(str.split, COLUMNS)
    ],
    tables.CATALOG_CONSTRAINTS: [
        *(
            (owner, f"PK_{table}", table, "P", None, None, ["ID"])
            for owner, table, _ in SCHEMA_TABLES
        ),
        *(
            (owner, f"{table}_{p}", table, "R", owner, f"PK_{p}", ["X"])
            for owner, table, parents in SCHEMA_TABLES
            for p in parents
        ),
    ],
}

JOB_OPTIONS = {
    "apply_then_restore": {"at": at(5)},
    "capture_changes": {"earlier": at(300), "now": at(SECONDS_PER_DAY)},
    "maintain_child_counts": {"since": at(300)},
    "net_changes_between": {"start": at(0), "end": at(SECONDS_PER_DAY)},
    "project_alias": {"now": at(SECONDS_PER_DAY)},
    "report_history": {"run_times": [at(20)], "tables": ["CUSTOMERS", "ORDERS"]},
    "scalar_datetime": {"now": at(SECONDS_PER_DAY)},
    "trim_log": {"at": at(10)},
    "undo_user_changes": {"user_name": "SYNC", "since": at(300)},
}

NEW_TABLE_DDL = """CREATE TABLE "P"."NEW" (
    "X" DATE,
    CONSTRAINT "NEW_BASE" FOREIGN KEY ("X") REFERENCES "P"."BASE" ("ID"),
    CONSTRAINT "NEW_LOOP" FOREIGN KEY ("X") REFERENCES "P"."LOOP" ("ID"),
    CONSTRAINT "PK_NEW" PRIMARY KEY ("ID")
);"""
EXPECTED_HITS = {("ORDERS", "DELETE"): (1, 1, 0), ("STUDENTS", "DELETE"): (1, 0, 1)}
EXPECTED_HTML = render_html(
    {"CUSTOMERS": [0, 2, 0], "ORDERS": [0, 0, 0]}, FIRST_REPORT_START
)

EXPECTED_RESULTS = {
    # Extracts
    "annual_reward": [(1, 660_000.0), (2, 0.0), (3, None)],
    "count_filtered": [(6, 5, 3, 1)],
    "filter_compare": ORDERS[1:3],
    "filter_compose": ITEMS[1:3],
    "group_sum_avg": [(10, "tea", 2, 1, 2, 2.0), (10, " ", 1, 1, -3, -3.0)],
    "join_cross_theta": [(MAY_3, 3, 3000), (MAY_5, 0, None)],
    "join_exists_anti": [
        ("exists", 2, "B"),
        *(
            (predicate, *group)
            for predicate in ("not_exists", "not_in_known")
            for group in [(1, "A"), (3, "B")]
        ),
    ],
    "join_inner": [(9, "Anna", 2, "B")],
    "join_multiway_self": [(2, 4, "A", "B", at(300))],
    "join_semi_in": [(1, " ann, b ", 10)],
    "key_lookup": [(1, True, 1, at(5), "a", 1500), (5, False, None, None, None, None)],
    "limit_rows": [(1, 4, "ORDERS", "5", at(2 * SECONDS_PER_DAY))],
    "ordered_listagg": [
        ("D", "NEW", "X"),
        ("P", "OLD", "X"),
        ("D", "ALTERED", "A,B"),
        ("P", "ALTERED", "A"),
    ],
    "parity_majority": [
        ("status_code", 1, 0, "TRUE"),
        ("amount", 2, 1, "TRUE"),
        ("qty", 2, 1, "TRUE"),
    ],
    "project_alias": [
        ("CUSTOMERS", *customer, at(SECONDS_PER_DAY)) for customer in CUSTOMERS
    ],
    "scalar_conditional": [
        (1, "sale", "tea", 2),
        (2, "unknown", "tea", 0),
        (3, "return", "(unnamed)", -3),
        (4, "void", "(unnamed)", 0),
    ],
    "scalar_datetime": [
        (1, "2025-05-03 12:00:00", at(0), 86_400_000),
        (2, "2025-05-03 12:05:00", at(0), 86_100_000),
        (3, "2025-05-03 12:06:40", at(0), 86_000_000),
        (4, "2025-05-04 12:00:00", at(SECONDS_PER_DAY), 0),
    ],
    "scalar_math": [
        (1, "1500", 150_000, 0, 1575),
        (2, "-.5", -50, -50, Decimal("-0.53")),
        (3, None, None, None, None),
        (4, "1500", 150_000, 0, 1575),
    ],
    "scalar_nested_json": [
        (1, True, True, "v", "a,z"),
        (2, True, True, None, ""),
        (3, False, False, None, None),
    ],
    "scalar_string": [
        (1, "ann, b", "A", " ann", True, " ann, b (10)"),
        (7, "Bo", "B", "Bo", False, "Bo ()"),
    ],
    "set_minus": [(1,), (4,)],
    "set_union": [(8,)],
    "sort_multi_key": [
        (3, 1, None, at(SECONDS_PER_DAY)),
        (1, 2, 1500, at(5)),
        (4, 3, 1500, at(30)),
        (2, 4, Decimal("-0.5"), None),
    ],
    "table_scan": STUDENT_CHANGES,
    # Loading and integrity
    "affected_rows": [
        (spec.name, operation, *EXPECTED_HITS.get((spec.name, operation), (0, 0, 0)))
        for spec in tables.SHOP_SPECS + tables.SCHOOL_SPECS
        for operation in ("UPDATE", "DELETE")
    ],
    "assign_surrogate_keys": [(1, "ORDERS", 1, False), (6, "CUSTOMERS", 8, True)],
    "check_constraints": [
        ("ORDERS", "primary_key", "1", 2),
        ("ORDERS", "not_null", "1", 1),
        ("ORDERS", "max_length", "1", 1),
        ("ORDER_ITEMS", "composite_key", "1|tea", 2),
    ],
    "check_foreign_keys": [("ORDERS", 9, 1, 3), ("ORDER_ITEMS", 8, 1, 4)],
    "check_unique": [("A", 2, 1)],
    "table_create_drop": [(1, "Old"), (2, "Anna"), (3, "A"), (4, "B"), (5, "B")],
    "truncate_reload": ITEMS[:3],
    "group_size_history": [
        (1, MAY_3, 1, 1, 0),
        (2, MAY_3, 1, 0, 1),
        (8, MAY_4, 0, 1, 0),
    ],
    "maintain_child_counts": [(1, 0, 1, 2), (2, 1, 0, None), (3, 0, 0, 0)],
    # Logs and recovery
    "apply_then_restore": [*STUDENTS, (10, "New", None)],
    "capture_changes": [
        (4, 1, "D", "Ann", None, 2, None, at(SECONDS_PER_DAY), "SNAPSHOT"),
        (6, 2, "I", None, "Old", None, None, at(SECONDS_PER_DAY), "SNAPSHOT"),
        (9, 3, "I", None, "Anna", None, 2, at(SECONDS_PER_DAY), "SNAPSHOT"),
    ],
    "convert_audit_log": [
        (1, "CUSTOMERS", 1, "U", at(10), WAS_45, WAS_20),
        (2, "CUSTOMERS", 1, "U", at(10), WAS_20, STATUS_10_IMAGE),
        (3, "ORDERS", 5, "I", at(20), None, NEW_ORDER_IMAGE),
        (4, "ORDERS", 5, "D", at(2 * SECONDS_PER_DAY), None, None),
    ],
    "decode_audit_log": [
        (3, "I", at(20), 5, 7, at(0), "a", Decimal("0.13")),
        (4, "D", at(2 * SECONDS_PER_DAY), 5, None, None, None, None),
    ],
    "distinct_rows": AUDIT_ENTRIES,
    "json_audit_log": [
        (log_id, action[0], *rest) for log_id, action, *rest in STUDENT_CHANGES
    ],
    "latest_per_key": [
        ("CUSTOMERS", "1", 2, WAS_20, "U", at(10), 2),
        ("ORDERS", "5", 4, None, "D", at(2 * SECONDS_PER_DAY), 2),
    ],
    "log_chain_gaps": [(4, 3, 2, "lost_update")],
    "net_changes_between": [(9, "I", None, "Anna", None, 2, 1)],
    "orders_with_customer_as_of": [
        (1, 1, 45, "log"),
        (2, 7, None, "none"),
        (3, 9, None, "none"),
        (4, 1, 10, "table"),
    ],
    "row_version_history": [
        (1, 1, 1, "Ann", 1, at(0), at(300)),
        (2, 4, 1, "Ann", 2, at(300), at(400)),
        (3, 9, 1, "Anna", 2, at(400), None),
    ],
    "student_key_lineage": [(2, 1, 9, 2, False), (3, 4, 9, 1, False)],
    "trim_log": AUDIT_ENTRIES[:3],
    "undo_user_changes": [
        (1, 2, "restore", "Ann", 1),
        (4, 2, "conflict", None, None),
        (5, 4, "restore", "Gone", 8),
    ],
    # Reports
    "approx_hot_rows": [("CUSTOMERS", "1", 2), ("ORDERS", "5", 3)],
    "change_sessions": [
        (1, "SYNC", at(0), at(300), 2, 0),
        (3, None, at(400), at(400), 1, 0),
        (4, "SYNC", at(SECONDS_PER_DAY), at(SECONDS_PER_DAY), 1, 1),
    ],
    "daily_change_report": [
        ("CUSTOMERS", MAY_3, 0, 2, 0, 0),
        *(("CUSTOMERS", day, 0, 0, 0, 0) for day in (MAY_4, MAY_5)),
        ("ORDERS", MAY_3, 1, 0, 0, 1),
        ("ORDERS", MAY_4, 0, 0, 0, 1),
        ("ORDERS", MAY_5, 0, 0, 1, 0),
        *(("ORDER_ITEMS", day, 0, 0, 0, 0) for day in (MAY_3, MAY_4, MAY_5)),
    ],
    "report_history": [(1, at(20), FIRST_REPORT_START, at(20), EXPECTED_HTML)],
    "user_activity_report": [
        ("SYNC", 1, 1, 1, 0, 1, 1, 0, 3, at(0), at(SECONDS_PER_DAY)),
        (None, 0, 1, 0, 1, 0, 1, 0, 2, at(400), at(400)),
    ],
    # Schemas
    "catalog_scan": [
        (1, "dev", "D", True, 4, 2),
        (1, "prod", "P", True, 5, 1),
        (2, "dev", "TYPO", False, None, None),
        (2, "prod", None, False, None, None),
    ],
    "ddl_create_table": [(1, "NEW", NEW_TABLE_DDL)],
    "ddl_drop_objects": [
        (1, "TABLE", "OLD_CHILD", 1, 'DROP TABLE "P"."OLD_CHILD";'),
        (1, "TABLE", "OLD", 2, 'DROP TABLE "P"."OLD";'),
    ],
    "ddl_procedure_source": [
        (1, "FRESH", 'CREATE OR REPLACE PROCEDURE "P"."FRESH" AS\nBEGIN NULL; END;')
    ],
    "dependency_closure": [
        (1, "NEW", "missing", 0),
        (1, "ALTERED", "changed", 0),
        (1, "BASE", "dependency", 1),
        (1, "LOOP", "dependency", 1),
    ],
    "dependency_components": [
        *(("D", table, "BASE", 3) for table in ("BASE", "LOOP", "NEW")),
        *(("P", table, "BASE", 3) for table in ("BASE", "OLD", "OLD_CHILD")),
        *(
            (owner, table, table, 1)
            for owner, table in [("D", "ALTERED"), ("P", "ALTERED"), ("P", "LOOP")]
        ),
    ],
    "dependency_cycles": [(1, "LOOP", "LOOP", 1)],
    "dependency_impact": [
        ("D", "BASE", 1, 1, 1, 1),
        ("D", "LOOP", 1, 1, 1, 1),
        ("P", "OLD", 2, 2, 1, 1),
    ],
    "dependency_order": [
        (1, "ALTERED", "ordered", 0, 1),
        (1, "BASE", "ordered", 0, 2),
        (1, "LOOP", "cyclic", None, 3),
        (1, "NEW", "blocked", None, 4),
    ],
    "drop_blockers": [(1, "P", "BASE_OLD", "BASE", "OLD")],
    "fk_dependency_edges": [
        (owner, table, parent, 1)
        for owner, table, parents in SCHEMA_TABLES
        for parent in parents
    ],
    "renamed_table_candidates": [(1, "NEW", "OLD", 1.0)],
    "schema_changed_procedures": [(1, "EDITED", 3, 2)],
    "schema_changed_tables": [(1, "ALTERED", 2, 1, "A:CLOB,B:DATE", "A:DATE")],
    "schema_column_diff": [
        (1, "ALTERED", "A", "type", "CLOB", "DATE"),
        (1, "ALTERED", "B", "only_in_dev", "DATE", None),
    ],
    "schema_drift_summary": [(1, 1, 1, 2, 1, 0, False)],
    "schema_key_diff": [
        (1, "LOOP", "R", "LOOP_LOOP", "prod"),
        (1, "BASE", "R", "BASE_OLD", "dev"),
    ],
    "schema_missing_objects": [
        (1, "TABLE", "NEW", "prod"),
        (1, "PROCEDURE", "FRESH", "prod"),
        (1, "TABLE", "OLD", "dev"),
        (1, "TABLE", "OLD_CHILD", "dev"),
    ],
    "schema_obsolete_objects": [
        (1, "P", "TABLE", "OLD"),
        (1, "P", "TABLE", "OLD_CHILD"),
    ],
}

EXPECTED_OUTPUTS = {
    "capture_changes": {"captured_changes": EXPECTED_RESULTS["capture_changes"]},
    "catalog_scan": {
        "errors": [
            (2, "dev", "TYPO", "unknown_schema"),
            (2, "prod", None, "unknown_schema"),
        ]
    },
    "check_constraints": {"violations": EXPECTED_RESULTS["check_constraints"]},
    "convert_audit_log": {"two_image_log": EXPECTED_RESULTS["convert_audit_log"]},
    "maintain_child_counts": {
        "student_groups": [(1, "A", 2), (2, "B", None), (3, "B", 0)]
    },
    "row_version_history": {
        "student_versions": EXPECTED_RESULTS["row_version_history"]
    },
    "table_create_drop": {"quarantine": []},
    "trim_log": {
        "audit_log": AUDIT_ENTRIES[:3],
        "trimmed_entries": [*AUDIT_ENTRIES[3:], AUDIT_ENTRIES[-1]],
    },
    "truncate_reload": {"shop_order_items": ITEMS[:3]},
}


@pytest.fixture(scope="module")
def runs(spark, request, tmp_path_factory):
    """Run the selected jobs concurrently and yield a future per job with its rows and output folder."""
    data_dir = write_exports(tmp_path_factory.mktemp("by_hand"), DATABASE)
    output_root = tmp_path_factory.mktemp("outputs")
    jobs = all_jobs()

    def run_job(name):
        output = OutputFolder(spark, str(output_root / name))
        options = JOB_OPTIONS.get(name, {}) | (
            {"output_dir": output.root} if name in EXPECTED_OUTPUTS else {}
        )
        return to_multiset(jobs[name](spark, data_dir, **options)), output

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_and_writes_expected_rows(runs, name):
    rows, output = runs[name].result()
    assert rows == to_multiset(EXPECTED_RESULTS[name])
    for table, expected in EXPECTED_OUTPUTS.get(name, {}).items():
        assert to_multiset(output.read(table)) == to_multiset(expected)
