"""Test that schema comparison shuffles little column metadata, even with edge-case catalog rows."""

import pytest
from pyspark.sql import DataFrameWriter

from rowtrail.operators.skew import fan_join
from rowtrail.plans.schemas import differences
from rowtrail.sources.tables import CATALOG_COLUMNS, CATALOG_OBJECTS, SCHEMA_PAIRS
from tests.support import to_multiset, write_exports

ID, NOTE = ("ID", "NUMBER"), ("NOTE", "CHAR")
WIDE = [(f"C{n:02}", "DATE") for n in range(20)]
DEV_AND_PROD = {
    **{f"EQUAL_{n}": ([ID, NOTE], [NOTE, ID]) for n in range(50)},
    "REPEATED": ([ID, ID, NOTE], [NOTE, ID, NOTE]),
    "UNTYPED": ([("ID", None)], [("ID", None)] * 2),
    "BARE_IN_DEV": ([], [ID]),
    "WIDE": (WIDE * 2, WIDE),
    "OFTEN_REPEATED": ([ID] * 20, [ID]),
    "EXTENDED": ([ID, NOTE, NOTE], [ID]),
    "RETYPED": ([("ID", None)], [ID] * 20),
    "BARE_IN_PROD": ([ID, ID], []),
    None: ([ID], [NOTE]),
}


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory):
    objects = [("DEV", "NEW", "TABLE"), ("PROD", "OLD", "PROCEDURE")]
    columns = [(None, "WIDE", None, 1, None)]
    for owner_index, owner in enumerate(("DEV", "PROD")):
        objects += [
            (owner, owner, "SCHEMA"),
            *((owner, table, "TABLE") for table in DEV_AND_PROD),
        ]
        columns += [
            (owner, table, name, 1, data_type)
            for table, schemas in DEV_AND_PROD.items()
            for name, data_type in schemas[owner_index]
        ]
    pairs = [(1, "dev", "prod"), (2, "dev", None), (3, "dev", "dev")]
    tables = {
        CATALOG_OBJECTS: objects * 2,
        CATALOG_COLUMNS: columns,
        SCHEMA_PAIRS: pairs,
    }
    return write_exports(tmp_path_factory.mktemp("catalog"), tables)


def test_changed_tables_deduplicates_rows_and_treats_null_types_as_equal(
    any_spark, catalog_dir
):
    assert to_multiset(
        differences.schema_changed_tables(any_spark, catalog_dir)
    ) == to_multiset(
        [
            (1, "EXTENDED", 2, 1, "ID:NUMBER,NOTE:CHAR", "ID:NUMBER"),
            (1, "RETYPED", 1, 1, "ID:", "ID:NUMBER"),
            (1, "BARE_IN_PROD", 1, 0, "ID:NUMBER", None),
        ]
    )


def test_columns_of_unchanged_tables_are_filtered_before_join(
    spark, catalog_dir, monkeypatch
):
    joined_tables = set()

    def fan_join_spy(df, other, on, *args, **kwargs):
        if "column_name" in df.columns:
            joined_tables.update(row.table_name for row in df.collect())
        return fan_join(df, other, on, *args, **kwargs)

    monkeypatch.setattr("rowtrail.operators.comparison.fan_join", fan_join_spy)
    differences.schema_changed_tables(spark, catalog_dir)
    assert joined_tables == {"EXTENDED", "RETYPED", "BARE_IN_PROD", None}


def test_table_bucket_collisions_do_not_change_results(spark, catalog_dir, monkeypatch):
    expected = to_multiset(differences.schema_changed_tables(spark, catalog_dir))
    monkeypatch.setattr("rowtrail.operators.comparison._N_TABLE_BUCKETS", 1)
    assert (
        to_multiset(differences.schema_changed_tables(spark, catalog_dir)) == expected
    )


def test_drift_summary_deduplicates_rows_and_treats_null_types_as_equal(
    any_spark, catalog_dir
):
    expected = [(1, 1, 4, 0, 0, 1, False), (3, 0, 0, 0, 0, 0, True)]
    assert to_multiset(
        differences.schema_drift_summary(any_spark, catalog_dir)
    ) == to_multiset(expected)


def test_drift_summary_shuffles_column_metadata_once(spark, catalog_dir, monkeypatch):
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    dfs.append(differences.schema_drift_summary(spark, catalog_dir))
    plans = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    table_shuffles = [
        line
        for line in plans.splitlines()
        if "Exchange hashpartitioning(owner#" in line and "_name#" in line
    ]
    assert len(table_shuffles) == 1
