"""User activity reports and anomaly detection on change logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import activity, anomalies
from rowtrail.sources.exports import read_table
from rowtrail.sources.tables import AUDIT_LOG, SHOP_TABLE_NAMES, STUDENTS, STUDENTS_LOG


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's operations on students, the columns updated, and the number of ids affected."""
    tracked_columns = {"n_renamed": "name", "n_moved": "group_id", "n_renumbered": "id"}
    totals = activity.aggregate_user_activity(
        read_table(spark, data_dir, STUDENTS_LOG), STUDENTS.key, tracked_columns
    )
    return totals.withColumnRenamed("n_keys", "n_students")


def change_sessions(
    spark: SparkSession, data_dir: str, *, pause: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize each user's changes with ``pause`` as the inactivity gap. Session starts are useful restore points."""
    return activity.sessionize(read_table(spark, data_dir, STUDENTS_LOG), pause)


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: datetime,
    start: datetime,
    end: datetime,
    tables: Sequence[str] = SHOP_TABLE_NAMES,
) -> DataFrame:
    """Compare each table's hourly change volume with a forecast from prior weeks to detect accidental bulk changes."""
    return anomalies.forecast_hourly_volume(
        read_table(spark, data_dir, AUDIT_LOG), tables, train_from, start, end
    )


def unusual_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all user-days by how far their volume, hours and action mix deviate from the user's baseline."""
    return anomalies.score_daily_anomalies(read_table(spark, data_dir, STUDENTS_LOG))
