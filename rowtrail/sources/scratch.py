"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Results that are read more than once, or that feed the next iteration of a loop, are written there as
Parquet. This truncates lineage, tolerates executor loss, and gives the optimizer accurate size
statistics and column pruning for downstream reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rowtrail.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PIECES = 16


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/rowtrail-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup after each action in the block.

    A chain of intermediate tables then needs only as much local disk as its largest step.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by files that are retained until Spark exits."""
    return Intermediate(rows).rows


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count the rows matching ``condition`` during the write."""
    materialized = Intermediate(rows, n=f"count_if({condition})")
    return materialized.rows, materialized.totals["n"]


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], pending: str
) -> DataFrame:
    """Apply ``step`` to ``state`` until no row matches the ``pending`` predicate.

    There is no iteration limit. Each intermediate state is deleted once the next is written.
    """
    current = Intermediate(state, n=f"count_if({pending})")
    while current.totals["n"]:
        current = Intermediate(
            step(current.rows), replaces=current, n=f"count_if({pending})"
        )
    return current.rows


def iterate_pending_rows(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], pending: str
) -> DataFrame:
    """Like `iterate_until_converged`, but only ``pending`` rows are reprocessed; all other rows are final."""
    converged = Pile()
    while True:
        current = Intermediate(state, n=f"count_if({pending})")
        converged.add(current.rows.filter(f"({pending}) IS NOT TRUE"), current)
        if not current.totals["n"]:
            return converged.rows
        state = step(current.rows.filter(pending))


class Pile:
    """Accumulates per-iteration results, compacting them to keep the number of DataFrames bounded."""

    def __init__(self) -> None:
        self._pieces: list[tuple[DataFrame, tuple[Intermediate, ...]]] = []

    def add(self, rows: DataFrame, *sources: Intermediate) -> None:
        """Append ``rows``, which are read from ``sources``. Any later call may delete those sources."""
        if len(self._pieces) == _MAX_PIECES:
            # Most rows usually converge in the first iteration, so exclude its result from compaction.
            first, *rest = self._pieces
            compacted = Intermediate(
                reduce(DataFrame.unionByName, (df for df, _ in rest))
            )
            for source in (source for _, tables in rest for source in tables):
                source.discard()
            self._pieces = [first, (compacted.rows, (compacted,))]
        self._pieces.append((rows, sources))

    @property
    def rows(self) -> DataFrame:
        """The union of all results. Full tables share one scan, so the query plan is stable across iterations."""
        full_tables = [
            sources[0]
            for df, sources in self._pieces
            if sources and df is sources[0].rows
        ]
        dfs = [
            df
            for df, sources in self._pieces
            if not (sources and df is sources[0].rows)
        ]
        if full_tables:
            reader = full_tables[0].rows.sparkSession.read.schema(
                full_tables[0].rows.schema
            )
            dfs.append(reader.parquet(*(table.path for table in full_tables)))
        return reduce(DataFrame.unionByName, dfs)

    def finish(self, result_df: DataFrame) -> DataFrame:
        """Materialize a result derived from the accumulated rows, then delete their source tables."""
        materialized_df = materialize(result_df)
        for source in (source for _, sources in self._pieces for source in sources):
            source.discard()
        return materialized_df


class Intermediate:
    """A DataFrame materialized to a scratch directory that only this object may delete.

    ``totals`` holds the named SQL aggregates, computed during the write. The table passed as
    ``replaces`` is deleted after the write and must not be read again.
    """

    def __init__(
        self, rows: DataFrame, replaces: Intermediate | None = None, **totals: str
    ):
        spark = rows.sparkSession
        self.path = new_scratch_path(spark, "scratch")
        self._files = FileSystem(spark, self.path)
        observation = Observation()
        if totals:
            rows = rows.observe(
                observation,
                *(expr(f"{agg_expr} AS {name}") for name, agg_expr in totals.items()),
            )
        rows.write.parquet(self.path)
        self._files.remove_on_exit(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        self.totals = observation.get if totals else {}
        if replaces:
            replaces.discard()

    def discard(self) -> None:
        self._files.remove(self.path)
