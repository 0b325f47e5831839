"""Test schema migration planning on catalogs small enough to verify by hand."""

from pathlib import Path

import pytest

from rowtrail.plans.schemas import differences, scripts
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import (
    CATALOG_COLUMNS,
    CATALOG_CONSTRAINTS,
    CATALOG_OBJECTS,
    SCHEMA_PAIRS,
)
from tests.support import to_multiset, write_exports

PARENTS = {
    "DEV": {
        "BASE": [],
        "ALTERED": [],
        "A_NEW": ["BASE"],
        "EGG": ["HEN"],
        "HEN": ["EGG"],
        "COOP": ["HEN"],
    },
    "PROD": {"BASE": [], "ALTERED": [], "OLD": [], "OLD_CHILD": ["OLD", "OLD_CHILD"]},
}
NEW_TABLE_DDL = """CREATE TABLE "PROD"."A_NEW" (
    "ID" NUMBER(10,0) NOT NULL,
    "CODE" VARCHAR2(30),
    CONSTRAINT "FK_A_NEW_BASE" FOREIGN KEY ("CODE","ID") REFERENCES "PROD"."BASE" ("ID","CODE"),
    CONSTRAINT "PK_A_NEW" PRIMARY KEY ("ID","CODE")
);"""


@pytest.fixture(scope="module")
def planned(spark, tmp_path_factory):
    source = [
        {"line": 2, "text": "BEGIN NULL; END \n"},
        {"line": 1, "text": "procedure tidy(n NUMBER) IS\n"},
    ]
    objects = [("DEV", "TIDY", "PROCEDURE", source), ("PROD", "LEGACY", "PROCEDURE")]
    columns = []
    constraints = []
    for owner, tables in PARENTS.items():
        objects += [
            (owner, owner, "SCHEMA"),
            *((owner, table, "TABLE") for table in tables),
        ]
        for table, parents in tables.items():
            code_type = "CHAR" if (owner, table) == ("PROD", "ALTERED") else "VARCHAR2"
            columns.append(
                (
                    owner,
                    table,
                    "CODE",
                    2,
                    code_type,
                    30 if owner == "DEV" else 20,
                    None,
                    None,
                    "Y",
                )
            )
            columns.append((owner, table, "ID", 1, "NUMBER", 22, 10, None, "N"))
            constraints.append(
                (owner, f"PK_{table}", table, "P", None, None, ["ID", "CODE"])
            )
            constraints += [
                (owner, f"FK_{table}_{p}", table, "R", owner, f"PK_{p}", ["CODE", "ID"])
                for p in parents
            ]
    catalog = {
        CATALOG_OBJECTS: objects,
        CATALOG_COLUMNS: columns,
        CATALOG_CONSTRAINTS: constraints,
    }
    schema_pairs = [(1, "dev", "Prod"), (2, "DEV", "typo"), (3, "DEV", "DEV")]
    data_dir = write_exports(
        tmp_path_factory.mktemp("catalog"), {**catalog, SCHEMA_PAIRS: schema_pairs}
    )
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("migration")))
    return (
        scripts.migration_plan(spark, data_dir, output_dir=output.root)
        .orderBy("step")
        .collect(),
        output,
    )


def test_plan_creates_parents_first_and_cycles_last_and_drops_children_first(planned):
    assert [
        (step.step, step.object_name, step.reason, step.in_cycle) for step in planned[0]
    ] == [
        (1, "ALTERED", "changed", False),
        (2, "BASE", "dependency", False),
        (3, "A_NEW", "missing", False),
        (4, "EGG", "missing", True),
        (5, "HEN", "missing", True),
        (6, "COOP", "missing", False),
        (7, "TIDY", "missing", False),
        (8, "OLD_CHILD", "obsolete", False),
        (9, "OLD", "obsolete", False),
        (10, "LEGACY", "obsolete", False),
    ]


def test_ddl_targets_production_schema(planned):
    statements = {step.object_name: step.ddl for step in planned[0]}
    assert statements["A_NEW"] == NEW_TABLE_DDL
    assert (
        statements["TIDY"]
        == 'CREATE OR REPLACE PROCEDURE "PROD"."TIDY"(n NUMBER) IS\nBEGIN NULL; END;'
    )
    assert statements["LEGACY"] == 'DROP PROCEDURE "PROD"."LEGACY";'


def test_script_errors_and_warnings_are_written(planned):
    steps, output = planned
    script = "".join(
        path.read_text()
        for path in sorted(Path(output.root, "scripts").rglob("part-*.txt"))
    )
    offsets = [script.index(step.ddl) for step in steps]
    assert script.startswith("-- Pair 1\n") and offsets == sorted(offsets)
    assert to_multiset(output.read("errors")) == to_multiset(
        [(2, "prod", "TYPO", "unknown_schema")]
    )
    assert to_multiset(output.read("cycle_warnings")) == to_multiset([(1, 2)])


def test_alter_statements_support_populated_tables(spark, exports):
    def make_column(data_type, length, precision=None, scale=None, nullable="Y"):
        return data_type, length, precision, scale, nullable

    not_null_date = make_column("DATE", 7, nullable="N")
    # Column name -> (prod definition, dev definition, expected ALTER clause, prerequisite).
    cases = {
        "A": (None, make_column("NVARCHAR2", 80), 'ADD ("A" NVARCHAR2(40))', None),
        "B": (None, make_column("FLOAT", 22, 126), 'ADD ("B" FLOAT(126))', None),
        "C": (None, make_column("NUMBER", 22, None, 0), 'ADD ("C" NUMBER(*,0))', None),
        "D": (
            None,
            make_column("TIMESTAMP(6)", 11, None, 6),
            'ADD ("D" TIMESTAMP(6))',
            None,
        ),
        "E": (None, not_null_date, 'ADD ("E" DATE)', "backfill"),
        "F": (None, make_column(None, 0), None, "known_type"),
        "G": (
            make_column("NVARCHAR2", 80),
            make_column("NVARCHAR2", 200),
            'MODIFY ("G" NVARCHAR2(100))',
            None,
        ),
        "H": (
            make_column("VARCHAR2", 30),
            make_column("VARCHAR2", 10),
            'MODIFY ("H" VARCHAR2(10))',
            "fitting_values",
        ),
        "I": (
            make_column("NUMBER", 22, 9, 0),
            make_column("NUMBER", 22, 9, 2),
            'MODIFY ("I" NUMBER(9,2))',
            "fitting_values",
        ),
        "J": (
            make_column("NUMBER", 22, 5, -2, "N"),
            make_column("NUMBER", 22),
            'MODIFY ("J" NUMBER NULL)',
            None,
        ),
        "K": (
            make_column("CHAR", 1),
            make_column("CLOB", 4000),
            'MODIFY ("K" CLOB)',
            "conversion",
        ),
        "L": (not_null_date, make_column("DATE", 7), 'MODIFY ("L" NULL)', None),
        "M": (make_column("DATE", 7), not_null_date, None, "backfill"),
        "N": (
            make_column("CHAR", 1, nullable="N"),
            make_column("CHAR", 2, nullable="N"),
            'MODIFY ("N" CHAR(2))',
            None,
        ),
        "O": (make_column("RAW", 16), None, 'DROP COLUMN "O"', None),
    }
    columns = [
        (owner, "T", name, 1, *definition)
        for name, case in cases.items()
        for owner, definition in zip(("P", "D"), case)
        if definition
    ]
    objects = [
        (owner, name, object_type)
        for owner in "PD"
        for name, object_type in ((owner, "SCHEMA"), ("T", "TABLE"))
    ]
    data_dir = exports(
        {
            CATALOG_OBJECTS: objects,
            CATALOG_COLUMNS: columns,
            SCHEMA_PAIRS: [(1, "D", "P")],
        }
    )
    format_alter = 'ALTER TABLE "P"."T" {};'.format
    assert to_multiset(
        scripts.ddl_alter_table(spark, data_dir).drop("pair_id", "table_name")
    ) == to_multiset(
        (
            name,
            ddl and format_alter(ddl),
            prerequisite,
            (
                format_alter(f'MODIFY ("{name}" NOT NULL)')
                if prerequisite == "backfill"
                else None
            ),
        )
        for name, (_, _, ddl, prerequisite) in cases.items()
    )


def test_finds_routines_that_reference_dropped_tables(spark, exports):
    source_lines = [
        "select * From old join OLD using (id)",
        'for update from\t"Mixed Case"',
        "insert into old$2 select x_from old, old -- from old",
        "update Old set a = 'into \"old\"'",
        None,
    ]
    source = [
        {"line": line_number, "text": text}
        for line_number, text in zip([7, None, 1, 3, 2], source_lines)
    ]
    objects = [
        ("D", "D", "SCHEMA"),
        ("P", "P", "SCHEMA"),
        ("P", "OLD", "TABLE"),
        ("P", "Mixed Case", "TABLE"),
    ]
    objects += [("P", "KEPT", "TRIGGER", source)] * 2 + [
        ("P", "DROPPED", "PROCEDURE", source),
        ("P", "F", "FUNCTION"),
    ]
    broken_df = scripts.routines_broken_by_drops(
        spark, exports({CATALOG_OBJECTS: objects, SCHEMA_PAIRS: [(1, "d", "p")]})
    )
    assert to_multiset(broken_df) == to_multiset(
        [
            (1, "TRIGGER", "KEPT", "OLD", 2, 3),
            (1, "TRIGGER", "KEPT", "Mixed Case", 1, None),
        ]
    )


def test_column_diff_detects_all_changes_and_ignores_duplicate_rows(any_spark, exports):
    # The (precision, scale) of each table's only column, with one entry per catalog row.
    column_sizes = {
        "SAME": {"DEV": [(5, 2)], "PROD": [(5, 2)]},
        "REPEATED": {"DEV": [(5, 2)] * 2, "PROD": [(5, 2)]},
        "BOTH_REPEATED": {"DEV": [(5, 2)] * 2, "PROD": [(6, 2)] * 2},
        "SWAPPED": {"DEV": [(5, None)], "PROD": [(None, 5)]},
        "BARE": {"DEV": [(5, 2)], "PROD": []},
    }
    objects = [(owner, owner, "SCHEMA") for owner in ("DEV", "PROD")]
    columns = []
    for table, sizes_by_owner in column_sizes.items():
        for owner, rows in sizes_by_owner.items():
            objects.append((owner, table, "TABLE"))
            columns += [
                (owner, table, "N", 1, "NUMBER", 22, *size, "Y") for size in rows
            ]
    data_dir = exports(
        {
            CATALOG_OBJECTS: objects,
            CATALOG_COLUMNS: columns,
            SCHEMA_PAIRS: [(1, "DEV", "PROD")],
        }
    )
    diff_df = differences.schema_column_diff(any_spark, data_dir).select(
        "table_name", "difference"
    )
    assert to_multiset(diff_df) == to_multiset(
        [("BOTH_REPEATED", "size"), ("SWAPPED", "size"), ("BARE", "only_in_dev")]
    )
