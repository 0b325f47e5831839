"""Per-table change counts from the audit log, HTML rendering and report history."""

from __future__ import annotations

import html
import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, lit
from pyspark.sql.types import StructType

from rowtrail.functions.times import time_literal
from rowtrail.operators.audit import (
    IS_ROW_CHANGE,
    filter_by_tables,
    prune_partitions_before,
)
from rowtrail.operators.frames import (
    aggregate,
    derive_columns,
    fill_missing_counts,
    single_row_df,
)
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.scratch import materialize

OPERATION_COUNTS = {
    "n_insert": "count_if(operation_type = 'I')",
    "n_update": "count_if(operation_type = 'U')",
    "n_delete": "count_if(operation_type = 'D')",
}
FIRST_REPORT_START = datetime(1900, 1, 1)

# HTML templates for the report page and a single table row.
_PAGE_TEMPLATE = (
    "<html><head><title>Change report</title></head><body><h1>Change report from {start}</h1>"
    '<table border="1" cellspacing="0" cellpadding="4">'
    "<tr><th>Table</th><th>INSERT</th><th>UPDATE</th><th>DELETE</th></tr>{rows}</table></body></html>"
)
_ROW_TEMPLATE = "<tr><td>{}</td><td>{}</td><td>{}</td><td>{}</td></tr>"


def countable_entries(log: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Select the columns needed to count the tables' inserts, updates and deletes, without deduplicating."""
    return (
        filter_by_tables(log, tables)
        .filter(IS_ROW_CHANGE)
        .select("audit_id", "table_name", "operation_type", "change_time")
    )


def change_counts(
    log: DataFrame, tables: Sequence[str], start: datetime, end: datetime | None = None
) -> DataFrame:
    """Count inserts, updates and deletes in [``start``, ``end``) for each listed table, including zero counts."""
    entries = countable_entries(prune_partitions_before(log, start), tables).filter(
        col("change_time") >= time_literal(start)
    )
    if end is not None:
        entries = entries.filter(col("change_time") < time_literal(end))
    counts = aggregate(
        entries.drop("change_time").distinct(), ["table_name"], **OPERATION_COUNTS
    )
    return fill_missing_counts(counts, table_name=tables)


def daily_counts(log: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Count changes per table for every day of the log, with the cumulative net row change as ``net_rows``."""
    entries = (
        derive_columns(countable_entries(log, tables), day="date(change_time)")
        .drop("change_time")
        .distinct()
    )
    counts = materialize(aggregate(entries, ["table_name", "day"], **OPERATION_COUNTS))
    days = counts.selectExpr("explode(sequence(min(day), max(day))) AS day")
    date_spine = days.select(explode(lit(list(tables))).alias("table_name"), "day")
    return derive_columns(
        date_spine.join(counts, ["table_name", "day"], "left").fillna(0),
        net_rows="sum(n_insert - n_delete) OVER (PARTITION BY table_name ORDER BY day)",
    )


def render_html(counts: Mapping[str, Sequence[int]], start: datetime) -> str:
    """Render the report as a single line of HTML, listing tables in the order of ``counts``."""
    rows_html = "".join(
        _ROW_TEMPLATE.format(html.escape(table), *op_counts)
        for table, op_counts in counts.items()
    )
    return _PAGE_TEMPLATE.format(start=start.isoformat(" ", "seconds"), rows=rows_html)


class ReportHistory:
    """History of generated reports, persisted as a table in an output folder to survive restarts."""

    TABLE = "report_history"
    COLUMNS = """
        report_id BIGINT, report_date TIMESTAMP_NTZ, period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ,
        counts ARRAY<STRUCT<table_name STRING, n_insert BIGINT, n_update BIGINT, n_delete BIGINT>>,
        report_content STRING
    """

    def __init__(self, output: OutputFolder):
        self.output = output

    def read(self) -> DataFrame:
        return self.output.read(self.TABLE, StructType.fromDDL(self.COLUMNS))

    def report_since(
        self, log: DataFrame, tables: Sequence[str], start: datetime, now: datetime
    ) -> str:
        """Save a report of all changes from ``start`` onward and return its HTML.

        The report has no ``period_end``, so it does not advance the watermark used by `report_next`.
        """
        return self._store(log, tables, self._position()[0] + 1, now, start, None)

    def report_next(
        self, log: DataFrame, tables: Sequence[str], now: datetime
    ) -> str | None:
        """Save a report from the last ``period_end`` to ``now`` and return its HTML, or None if the interval is empty."""
        last_report_id, start = self._position()
        if start >= now:
            return None
        return self._store(log, tables, last_report_id + 1, now, start, now)

    def _position(self) -> tuple[int, datetime]:
        last_report_id, last_period_end = (
            self.read().selectExpr("max(report_id)", "max(period_end)").collect()[0]
        )
        return last_report_id or 0, last_period_end or FIRST_REPORT_START

    def _store(
        self,
        log: DataFrame,
        tables: Sequence[str],
        report_id: int,
        now: datetime,
        start: datetime,
        end: datetime | None,
    ) -> str:
        counts_by_table = {
            row["table_name"]: row
            for row in change_counts(log, tables, start, end).collect()
        }
        report_html = render_html(
            {table: counts_by_table[table][1:] for table in tables}, start
        )
        record = {
            "report_id": report_id,
            "report_date": now.isoformat(),
            "period_start": start.isoformat(),
            "period_end": end and end.isoformat(),
            "counts": [counts_by_table[table].asDict() for table in tables],
            "report_content": report_html,
        }
        report = single_row_df(self.output.spark).withColumn(
            "report", from_json(lit(json.dumps(record)), self.COLUMNS)
        )
        self.output.append(self.TABLE, report.select("report.*"), label=report_id)
        return report_html
