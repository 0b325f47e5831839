"""Backfill jobs that stream an export through a consumer in micro-batches and return its output table.

The consumer's checkpoint and inbox persist in the output folder. Rerunning a job with the same output
folder processes files added to the inbox or the export folder since the last run. An export is rejected
if its previously processed files have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.sources.exports import read_table
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import (
    AUDIT_LOG,
    CHANGE_REQUESTS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLE_NAMES,
    STUDENTS,
    STUDENTS_LOG,
)
from rowtrail.streaming.audit import (
    ChangeReportConsumer,
    CleanLogConsumer,
    HourlyChangeConsumer,
    OrphanInsertConsumer,
)
from rowtrail.streaming.backfill import backfill
from rowtrail.streaming.changes import (
    ChildCountConsumer,
    ReplicaConsumer,
    TextLogConsumer,
    UpsertConsumer,
)


def stream_audit_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the students change stream to an audit log in the shared text format."""
    return backfill(
        TextLogConsumer(OutputFolder(spark, output_dir), STUDENTS),
        data_dir,
        STUDENTS_LOG,
    )


def stream_child_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running member count per group from the students change stream, starting at zero."""
    return backfill(
        ChildCountConsumer(OutputFolder(spark, output_dir), STUDENTS, "group_id"),
        data_dir,
        STUDENTS_LOG,
    )


def stream_students_replica(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a replica of students from its change stream; late-arriving entries never overwrite newer ones."""
    replica = backfill(
        ReplicaConsumer(OutputFolder(spark, output_dir), STUDENTS),
        data_dir,
        STUDENTS_LOG,
    )
    return replica.withColumnRenamed("change_id", "log_id")


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert change requests into a copy of customers, with the same result as if they had arrived in order."""
    consumer = UpsertConsumer(
        OutputFolder(spark, output_dir),
        read_table(spark, data_dir, CUSTOMERS),
        CUSTOMERS,
    )
    return backfill(consumer, data_dir, CHANGE_REQUESTS)


def stream_change_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report only new audit entries on each run, including late arrivals, and return the cumulative totals."""
    return backfill(
        ChangeReportConsumer(OutputFolder(spark, output_dir), SHOP_TABLE_NAMES),
        data_dir,
        AUDIT_LOG,
    )


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly change counts per shop table, updating past hours when entries arrive late."""
    return backfill(
        HourlyChangeConsumer(OutputFolder(spark, output_dir), SHOP_TABLE_NAMES),
        data_dir,
        AUDIT_LOG,
    )


def stream_ingest_audit_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the audit feed, deduplicated and partitioned by table and day, and quarantine invalid entries."""
    return backfill(
        CleanLogConsumer(OutputFolder(spark, output_dir), SHOP_TABLE_NAMES),
        data_dir,
        AUDIT_LOG,
    )


def stream_orphan_inserts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track order item inserts with no logged parent order insert; a late-arriving order resolves its orphans."""
    return backfill(
        OrphanInsertConsumer(OutputFolder(spark, output_dir), ORDER_ITEMS, ORDERS),
        data_dir,
        AUDIT_LOG,
    )
