"""Shared infrastructure for streaming consumers: checkpointing and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rowtrail.model import TableSpec
from rowtrail.operators.frames import derive_columns
from rowtrail.sources.output import OutputFolder

BATCH_BYTES = 8 << 30
KEYS_PER_BUCKET = 1 << 24
MAX_BUCKETS = 4096


def read_feed(
    spark: SparkSession, folder: str, spec: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder``. Each batch reads up to ``batch_bytes``, or a single larger file."""
    return spark.readStream.load(
        folder, "parquet", spec.schema, maxBytesPerTrigger=batch_bytes
    )


def key_buckets(key: str) -> dict[str, str]:
    """Return a `MergedTable` layout that buckets integer keys by range, so recent keys span few partitions."""
    return {"bucket": f"int(pmod({key} DIV {KEYS_PER_BUCKET}, {MAX_BUCKETS}))"}


class Consumer(ABC):
    """Base class for consumers that write a stream to tables in ``output`` and store their checkpoint there."""

    def __init__(self, output: OutputFolder):
        self.output = output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the transformation and sink. Writes must be idempotent, because a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the consumer's main table as of the last processed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without a trigger ``interval`` such as '1 minute', stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.output.root}/_checkpoints/{type(self).__name__}"
        return (
            self.writer(stream_df)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that appends one small part per batch.

    ``merge`` must give the same result even if its input is already partially merged. ``layout`` maps partition
    columns to SQL expressions; rows that merge together must share a partition. Once there are more than
    ``max_parts`` uncompacted parts, they are compacted into the affected partitions to limit the file count.
    """

    output: OutputFolder
    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    layout: Mapping[str, str] = field(default_factory=dict)
    max_parts: int = 16

    def add(self, df: DataFrame, label: object) -> DataFrame:
        """Append a part unless ``label`` (usually the batch ID) was already written, and return that part's rows."""
        keyed_df = self._placed(df)
        appended_df = self.output.append(self.name, keyed_df, label, list(self.layout))
        if len(self.output.loose_parts(self.name)) > self.max_parts:
            self.output.compact(
                self.name,
                keyed_df.schema,
                list(self.layout),
                lambda x: self._placed(self.merge(x)),
            )
        return appended_df.select(*self.schema.names)

    def near(self, df: DataFrame) -> DataFrame:
        """Read unmerged rows from the partitions matching ``df``, pruning on the last partition column."""
        column, partition_expr = list(self.layout.items())[-1]
        partitions_df = df.selectExpr(f"{partition_expr} AS {column}").distinct()
        values = [value for (value,) in partitions_df.collect()]
        uncompacted = self.output.loose_parts(self.name)
        suffixes = tuple(f"/{column}={value}" for value in values)
        parts = [
            p
            for p in self.output.current_parts(self.name)
            if p in uncompacted or p.endswith(suffixes)
        ]
        schema = (
            self.schema
            if column in self.schema.names
            else StructType([*self.schema, *partitions_df.schema])
        )
        return (
            self.output.scan(self.name, parts, schema)
            .filter(col(column).isin(values))
            .select(*self.schema.names)
        )

    def read(self) -> DataFrame:
        return self.merge(self.output.read(self.name, self.schema))

    def _placed(self, df: DataFrame) -> DataFrame:
        return derive_columns(df, **self.layout).select(
            *dict.fromkeys([*self.schema.names, *self.layout])
        )
