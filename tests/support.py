"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowtrail.model import TableSpec
from rowtrail.sources import tables

ALL_SPECS = [
    spec
    for spec in vars(tables).values()
    if isinstance(spec, TableSpec) and spec != tables.DAILY_AUDIT_LOG
]
NOON = datetime(2025, 5, 3, 12)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def write_rows(path, spec, rows):
    """Write rows to Parquet from dicts or tuples in schema order, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_exports(folder, table_rows):
    for spec in ALL_SPECS:
        write_rows(
            Path(folder, f"{spec.stored_as}.parquet"), spec, table_rows.get(spec, [])
        )
    return str(folder)


def read_rows(folder, spec):
    return pq.read_table(Path(folder, f"{spec.stored_as}.parquet")).to_pylist()


def make_request(request_id, query_type, table_name, key=None, /, **values):
    """Build a change request that sets only ``values``, timestamped ``request_id`` seconds after ``NOON``."""
    spec = next(spec for spec in ALL_SPECS if spec.name == table_name)
    header = {
        "request_id": request_id,
        "requested_at": at(request_id),
        "user_name": "CLERK",
    }
    target = {
        "query_type": query_type,
        "table_name": table_name,
        spec.request_key or spec.key: key,
    }
    return {**header, **target, "set_columns": list(values), **values}


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    row_values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in row_values
    )


def run_sql(folder, sql):
    """Run a DuckDB query over the exports in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
