"""Approximate aggregations and sampling on the audit log, as low-cost alternatives to exact queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import sketches
from rowtrail.operators.audit import filter_by_tables
from rowtrail.sources.exports import read_table
from rowtrail.sources.tables import AUDIT_LOG, SHOP_TABLE_NAMES


def approx_changed_rows(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = SHOP_TABLE_NAMES
) -> DataFrame:
    """Estimate the number of rows changed on each day and since that day (the size of a rollback to it)."""
    return sketches.changed_rows_per_day(
        filter_by_tables(read_table(spark, data_dir, AUDIT_LOG), tables)
    )


def approx_hot_rows(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: rows whose changes account for at least ``share`` of the audit log."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, AUDIT_LOG), share)


def approx_change_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (50, 90, 99),
    tables: Sequence[str] = SHOP_TABLE_NAMES,
) -> DataFrame:
    """Estimate percentiles of the time between changes to a row, to help tune snapshot intervals and log retention."""
    return sketches.gap_percentiles(
        filter_by_tables(read_table(spark, data_dir, AUDIT_LOG), tables), percentiles
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of audited rows with their full change history, for audits or recovery tests."""
    return sketches.sample_histories(
        read_table(spark, data_dir, AUDIT_LOG), fraction, seed
    )
