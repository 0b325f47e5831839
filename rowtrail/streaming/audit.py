"""Consumers of the shared audit log, which has at-least-once delivery and no ordering guarantee."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, regexp_extract, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from rowtrail.functions.times import floor_time
from rowtrail.functions.values import parse_value
from rowtrail.model import TableSpec
from rowtrail.operators.audit import IS_ROW_CHANGE, get_keyed_entries, row_id
from rowtrail.operators.frames import aggregate, fill_missing_counts
from rowtrail.operators.reports import OPERATION_COUNTS, countable_entries
from rowtrail.operators.skew import skew_join
from rowtrail.session import run_concurrently
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import AUDIT_LOG, DAILY_AUDIT_LOG
from rowtrail.streaming.consumer import Consumer, MergedTable, key_buckets

_COUNT_COLUMNS = ", ".join(f"{name} BIGINT" for name in OPERATION_COUNTS)
_COUNT_SUMS = {name: f"sum({name})" for name in OPERATION_COUNTS}
_COUNTED_FIELDS = StructType(
    [
        field
        for field in AUDIT_LOG.schema
        if field.name not in ("pk_value", "changed_data")
    ]
)


def append_new_entries(
    table: MergedTable, entries_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append and return the entries not already in the table. Assumes duplicates fall in the same partition."""
    new_entries_df = entries_df.dropDuplicates(["audit_id"])
    if table.output.holds(table.name):
        new_entries_df = new_entries_df.join(table.near(entries_df), "audit_id", "anti")
    return table.add(new_entries_df, batch_id)


class CleanLogConsumer(Consumer):
    """Writes deduplicated valid entries, partitioned by table and day, and quarantines invalid ones."""

    def __init__(self, output: OutputFolder, tables: Sequence[str]):
        super().__init__(output)
        self.tables = tables
        daily_layout = {"table_name": "table_name", "change_day": "date(change_time)"}
        self._log = MergedTable(
            output, AUDIT_LOG.stored_as, DAILY_AUDIT_LOG.schema, layout=daily_layout
        )
        quarantine_schema = AUDIT_LOG.schema.add("reason", "string")
        self._quarantine = MergedTable(
            output, "quarantine", quarantine_schema, layout=key_buckets("audit_id")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reason = (
            when(~col("table_name").isin(*self.tables), "unknown_table")
            .when(~expr(IS_ROW_CHANGE), "unknown_operation")
            .when(row_id().isNull(), "unusable_key")
            .when(isnull("changed_data"), "no_image")
        )
        return stream_df.withColumn("reason", reason).writeStream.foreachBatch(
            self.consume
        )

    def consume(self, entries_df: DataFrame, batch_id: int) -> None:
        valid_df = entries_df.filter("reason IS NULL").drop("reason")
        run_concurrently(
            entries_df.sparkSession,
            lambda: append_new_entries(self._log, valid_df, batch_id),
            lambda: append_new_entries(
                self._quarantine, entries_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._log.read()


class ChangeReportConsumer(Consumer):
    """Appends one report per batch to a history table, counting only previously unreported entries."""

    def __init__(self, output: OutputFolder, tables: Sequence[str]):
        super().__init__(output)
        self.tables = tables
        self._reported = MergedTable(
            output, "reported_entries", _COUNTED_FIELDS, layout=key_buckets("audit_id")
        )
        schema_ddl = f"report_id BIGINT, report_date TIMESTAMP_NTZ, table_name STRING, {_COUNT_COLUMNS}"
        self._reports = MergedTable(
            output, "batch_reports", StructType.fromDDL(schema_ddl)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return countable_entries(stream_df, self.tables).writeStream.foreachBatch(
            self.consume
        )

    def consume(self, entries_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_entries(self._reported, entries_df, batch_id)
        counts_df = fill_missing_counts(
            aggregate(new_df, ["table_name"], **OPERATION_COUNTS),
            table_name=self.tables,
        )
        report_df = counts_df.selectExpr(
            f"{batch_id + 1}L AS report_id", "localtimestamp() AS report_date", "*"
        )
        self._reports.add(report_df, batch_id)

    def history(self) -> DataFrame:
        return self._reports.read()

    def result(self) -> DataFrame:
        """Return the total counts per table across all reports."""
        return fill_missing_counts(
            aggregate(self.history(), ["table_name"], **_COUNT_SUMS),
            table_name=self.tables,
        )


class HourlyChangeConsumer(Consumer):
    """Counts entries per table in hourly ``change_time`` windows. Late entries update the window they belong to."""

    def __init__(self, output: OutputFolder, tables: Sequence[str]):
        super().__init__(output)
        self.tables = tables
        self._counted = MergedTable(
            output, "counted_entries", _COUNTED_FIELDS, layout=key_buckets("audit_id")
        )
        self._hours = MergedTable(
            output,
            "hourly_changes",
            StructType.fromDDL(
                f"table_name STRING, hour_start TIMESTAMP_NTZ, {_COUNT_COLUMNS}"
            ),
            merge=lambda df: aggregate(df, ["table_name", "hour_start"], **_COUNT_SUMS),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return countable_entries(stream_df, self.tables).writeStream.foreachBatch(
            self.consume
        )

    def consume(self, entries_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_entries(self._counted, entries_df, batch_id)
        hourly_df = new_df.withColumn("hour_start", floor_time("change_time", 3600))
        self._hours.add(
            aggregate(hourly_df, ["table_name", "hour_start"], **OPERATION_COUNTS),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class OrphanInsertConsumer(Consumer):
    """Tracks inserts into ``child`` whose parent insert has not arrived yet.

    The foreign key to the parent must be the first field of the child's row image.
    """

    def __init__(self, output: OutputFolder, child: TableSpec, parent: TableSpec):
        super().__init__(output)
        self.child = child
        self.parent = parent
        self.link = child.value_fields[0].name
        if child.value_fields[0].parent != parent.name:
            raise ValueError(
                f"The images of {child.name} do not open with a key of {parent.name}"
            )
        key_schema = StructType().add(self.link, "long")
        layout = key_buckets(self.link)
        self._parents = MergedTable(
            output, "inserted_parents", key_schema, lambda df: df.distinct(), layout
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter("operation_type = 'I'").writeStream.foreachBatch(
            self.consume
        )

    def consume(self, inserts_df: DataFrame, batch_id: int) -> None:
        parent_keys_df = (
            get_keyed_entries(inserts_df, [self.parent])
            .selectExpr(f"row_id AS {self.link}")
            .distinct()
        )
        new_parents_df = self._parents.add(parent_keys_df, batch_id)
        parent_key = parse_value(
            regexp_extract("changed_data", f"^{self.link}=([^,]*),", 1), LongType()
        )
        children_df = inserts_df.filter(f"table_name = '{self.child.name}'").withColumn(
            self.link, parent_key
        )
        previous_orphans_df = self.result()
        candidates_df = children_df.filter(f"{self.link} IS NOT NULL").select(
            *previous_orphans_df.columns
        )
        new_orphans_df = skew_join(
            candidates_df, self._parents.near(candidates_df), [self.link], "anti"
        )
        unresolved_df = skew_join(
            previous_orphans_df, new_parents_df, [self.link], "anti"
        )
        self.output.replace(
            "open_violations", unresolved_df.unionByName(new_orphans_df).distinct()
        )

    def result(self) -> DataFrame:
        schema_ddl = f"audit_id BIGINT, pk_value STRING, {self.link} BIGINT, change_time TIMESTAMP_NTZ"
        return self.output.read("open_violations", StructType.fromDDL(schema_ddl))
