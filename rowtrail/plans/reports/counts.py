"""Reports of insert, update and delete counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators.reports import ReportHistory, change_counts, daily_counts
from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import DAILY_AUDIT_LOG, SHOP_TABLE_NAMES


def change_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    tables: Sequence[str] = SHOP_TABLE_NAMES,
) -> DataFrame:
    """Count inserts, updates and deletes per table since ``start``. Duplicate log entries are counted once."""
    return change_counts(read_table(spark, data_dir, DAILY_AUDIT_LOG), tables, start)


def daily_change_report(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = SHOP_TABLE_NAMES
) -> DataFrame:
    """Report daily change counts and cumulative growth per table, including days with no changes."""
    return daily_counts(read_table(spark, data_dir, DAILY_AUDIT_LOG), tables)


def report_html(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    now: datetime | None = None,
    tables: Sequence[str] = SHOP_TABLE_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write change counts since ``start`` to ``report.html``, then update and return the report history."""
    output = OutputFolder(spark, output_dir)
    history = ReportHistory(output)
    html = history.report_since(
        read_table(spark, data_dir, DAILY_AUDIT_LOG),
        tables,
        start,
        now or datetime.now(),
    )
    output.write_document("report.html", html)
    return history.read().select("report_id", "report_date", "report_content")


def incremental_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = (),
    tables: Sequence[str] = SHOP_TABLE_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Report changes since the previous report in the output folder, at each of ``run_times`` (default: now).

    Periods are contiguous and non-overlapping, and run times that are already covered are skipped. Returns
    the counts from all stored reports.
    """
    audit_log = read_table(spark, data_dir, DAILY_AUDIT_LOG)
    reports = _run_pending_reports(
        audit_log, tables, run_times, OutputFolder(spark, output_dir)
    )
    return reports.selectExpr(
        "report_id", "period_start", "period_end", "inline(counts)"
    ).select(
        "report_id",
        "table_name",
        "period_start",
        "period_end",
        "n_insert",
        "n_update",
        "n_delete",
    )


def report_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = (),
    tables: Sequence[str] = SHOP_TABLE_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the report history as in `incremental_report`, and return the HTML reports with their periods."""
    audit_log = read_table(spark, data_dir, DAILY_AUDIT_LOG)
    return _run_pending_reports(
        audit_log, tables, run_times, OutputFolder(spark, output_dir)
    ).drop("counts")


def _run_pending_reports(
    audit_log: DataFrame,
    tables: Sequence[str],
    run_times: Sequence[datetime],
    output: OutputFolder,
) -> DataFrame:
    history = ReportHistory(output)
    for run_time in run_times or [datetime.now()]:
        history.report_next(audit_log, tables, run_time)
    return history.read()
