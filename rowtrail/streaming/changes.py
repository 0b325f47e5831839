"""Consumers of a typed change log and of the request feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowtrail.model import TableSpec
from rowtrail.operators.changes import CHANGE_ORDER, from_typed_log, to_audit_log
from rowtrail.operators.counters import compute_counter_deltas
from rowtrail.operators.frames import aggregate, derive_columns, last_per_key
from rowtrail.operators.history import latest_states
from rowtrail.operators.merge import requests_since_last_delete, upserted_states
from rowtrail.operators.requests import get_deliveries
from rowtrail.operators.skew import skew_join
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import AUDIT_LOG
from rowtrail.streaming.consumer import Consumer, MergedTable, key_buckets


class TextLogConsumer(Consumer):
    """Appends a table's typed changes to a log in the shared text format.

    Spark's file sink tracks the files committed by each batch, so entries are written exactly once.
    """

    def __init__(self, output: OutputFolder, spec: TableSpec):
        super().__init__(output)
        self.spec = spec
        self._path = f"{output.root}/{AUDIT_LOG.stored_as}.parquet"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        entries_df = to_audit_log(from_typed_log(stream_df, self.spec), self.spec)
        return entries_df.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.output.spark.read.schema(AUDIT_LOG.schema).parquet(self._path)


class ChildCountConsumer(Consumer):
    """Maintains a running count of child rows per value of the ``foreign_key`` column.

    Addition is commutative, so late changes need no special handling. Each batch writes the counters it updated.
    """

    def __init__(self, output: OutputFolder, spec: TableSpec, foreign_key: str):
        super().__init__(output)
        self.spec, self.link = spec, foreign_key
        self._counters = MergedTable(
            output,
            "child_counts",
            StructType.fromDDL(
                f"{foreign_key} BIGINT, members BIGINT, batch_id BIGINT"
            ),
            merge=lambda df: last_per_key(df, [foreign_key], ["batch_id"]),
            layout=key_buckets(foreign_key),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deltas_df = compute_counter_deltas(
            from_typed_log(stream_df, self.spec), self.link
        )
        totals_df = aggregate(deltas_df, [self.link], members="sum(delta)")
        return totals_df.writeStream.outputMode("update").foreachBatch(self.consume)

    def consume(self, totals_df: DataFrame, batch_id: int) -> None:
        # Spark commits the aggregation state only if the batch is evaluated, so a replayed batch must be
        # written again. This is safe because it produces the same totals.
        self._counters.add(
            derive_columns(totals_df, batch_id=f"{batch_id}L"), label=uuid.uuid4().hex
        )

    def result(self) -> DataFrame:
        return self._counters.read().drop("batch_id")


class ReplicaConsumer(Consumer):
    """Maintains a table replica from typed changes that may arrive out of order.

    Deleted keys are retained as tombstones, so an older change that arrives late cannot restore them.
    """

    def __init__(self, output: OutputFolder, spec: TableSpec):
        super().__init__(output)
        self.spec = spec
        base_schema = StructType.fromDDL(
            f"{spec.key} BIGINT, change_time TIMESTAMP_NTZ, change_id BIGINT"
        )
        self._states = MergedTable(
            output,
            f"{spec.stored_as}_replica",
            base_schema.add("after", spec.schema),
            merge=lambda df: last_per_key(df, [spec.key], CHANGE_ORDER),
            layout=key_buckets(spec.key),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return from_typed_log(stream_df, self.spec).writeStream.foreachBatch(
            self.consume
        )

    def consume(self, changes_df: DataFrame, batch_id: int) -> None:
        self._states.add(latest_states(changes_df, self.spec.key), batch_id)

    def result(self) -> DataFrame:
        """Return the replica's rows, each with the ``change_id`` that last modified it."""
        return (
            self._states.read()
            .filter("after IS NOT NULL")
            .select("after.*", "change_id")
        )


class UpsertConsumer(Consumer):
    """Merges partial upserts and deletes from the request feed into a copy of ``table``.

    A late request can fall anywhere in its key's history, so requests are retained in a journal.
    Each batch recomputes the affected keys from their partitions and writes the updated rows.
    """

    def __init__(self, output: OutputFolder, table: DataFrame, spec: TableSpec):
        super().__init__(output)
        self.spec = spec
        layout = key_buckets(spec.key)
        self._opening = MergedTable(
            output, f"{spec.stored_as}_opening", spec.schema, layout=layout
        )
        self._opening.add(table, label="opening")
        self._changed = MergedTable(
            output,
            f"{spec.stored_as}_changed",
            StructType.fromDDL(f"{spec.key} BIGINT, batch_id BIGINT").add(
                "after", spec.schema
            ),
            merge=lambda df: last_per_key(df, [spec.key], ["batch_id"]),
            layout=layout,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        keyed_df = get_deliveries(stream_df, self.spec).filter(
            f"{self.spec.key} IS NOT NULL"
        )
        return keyed_df.writeStream.foreachBatch(self.consume)

    def consume(self, requests_df: DataFrame, batch_id: int) -> None:
        key = self.spec.key
        journal = MergedTable(
            self.output,
            f"{self.spec.stored_as}_journal",
            requests_df.schema,
            merge=lambda df: requests_since_last_delete(df, key).distinct(),
            layout=key_buckets(key),
        )
        affected_keys_df = journal.add(requests_df.distinct(), batch_id).select(key)
        history_df = skew_join(
            journal.near(affected_keys_df), affected_keys_df.distinct(), [key], "semi"
        )
        states_df = upserted_states(
            self._opening.near(affected_keys_df), history_df, self.spec
        )
        self._changed.add(derive_columns(states_df, batch_id=f"{batch_id}L"), batch_id)

    def result(self) -> DataFrame:
        changed_df = self._changed.read()
        unchanged_df = self._opening.read().join(changed_df, self.spec.key, "anti")
        return (
            changed_df.filter("after IS NOT NULL")
            .select("after.*")
            .unionByName(unchanged_df)
        )
