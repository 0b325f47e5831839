"""Idempotent table updates, including for jobs that read from their own output folder."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from rowtrail.model import Tables, TableSpec
from rowtrail.session import run_concurrently
from rowtrail.sources.exports import (
    data_folders,
    locate_table,
    read_from_folders,
    read_table,
)
from rowtrail.sources.files import FileSystem
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.tables import CHANGE_REQUESTS, HANDLED_REQUESTS

log = logging.getLogger(__name__)


class JobRun:
    """A single job run, identified by ``settings`` such as the job's name and options.

    If the output folder is also an input and was last published by a run with the same ID, this is a rerun.
    A rerun uses the original run's snapshot of that folder and its timestamp, and publishes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        *settings: object,
        now: datetime | None = None,
    ):
        self.output = OutputFolder(spark, output_dir)
        folders = data_folders(spark, data_dir)
        output_root = _absolute_path(self.output)
        is_output = [_absolute_path(folder) == output_root for folder in folders]
        run_id = hashlib.sha256(
            json.dumps([*settings, now], default=str, sort_keys=True).encode()
        ).hexdigest()
        self._is_repeat = (
            any(is_output) and (self.output.note or {}).get("run") == run_id
        )
        metadata = {
            "run": run_id,
            "began_at_version": self.output.version,
            "now": (now or datetime.now()).isoformat(),
        }
        self._note = self.output.note if self._is_repeat else metadata
        self.now = datetime.fromisoformat(self._note["now"])
        self._earlier_output = OutputFolder(
            spark, self.output.root, as_of=self._note["began_at_version"]
        )
        self._folders = [
            self._earlier_output if matches else folder
            for folder, matches in zip(folders, is_output)
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table as of the start of this run."""
        return read_from_folders(self._folders, spec.stored_as, spec.schema)

    def read_all(self, specs: Iterable[TableSpec]) -> Tables:
        return {spec: self.read(spec) for spec in specs}

    def has(self, spec: TableSpec) -> bool:
        return locate_table(self._folders, spec.stored_as) is not None

    def publish(
        self, overwrites: Mapping[str, DataFrame], appends: Tables | None = None
    ) -> dict[str, DataFrame]:
        """Publish table overwrites and appends in a single commit, and return the overwritten tables.

        An append copies the table's existing rows into the output folder only if they were read from elsewhere.
        """
        if self._is_repeat:
            log.warning(
                "%s holds the result of this run already; nothing is changed",
                self.output.root,
            )
            return dict(overwrites)
        parts: dict[str, list[str]] = {}
        writes = list(overwrites.items())
        for spec, df in (appends or {}).items():
            source = locate_table(self._folders, spec.stored_as)
            if source is self._earlier_output:
                if source.read(spec.stored_as).columns != spec.columns:
                    raise ValueError(
                        f"{source.root} keeps {spec.stored_as} in another layout; write to a new folder"
                    )
                parts[spec.stored_as] = source.current_parts(spec.stored_as)
            elif source is not None:
                writes.append((spec.stored_as, self.read(spec)))
            writes.append((spec.stored_as, df.select(*spec.columns)))
        new_parts = run_concurrently(
            self.output.spark,
            *(partial(self.output.write_part, *write) for write in writes),
        )
        for (name, _), part in zip(writes, new_parts):
            parts.setdefault(name, []).append(part)
        self.output.publish(parts, self._note)
        return {
            name: self.output.read(name, df.schema) for name, df in overwrites.items()
        }


class RequestRun(JobRun):
    """A job run that processes the request feed for the given tables and request types.

    Processed request IDs are published with the changed tables. Later runs on these tables exclude them from
    ``feed``, so no request is applied twice when the feed is appended to or redelivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        specs: Iterable[TableSpec],
        *settings: object,
        kinds: Iterable[str] = ("INSERT", "UPDATE", "DELETE"),
    ):
        self._is_own = upper("table_name").isin(*(spec.name for spec in specs)) & upper(
            "query_type"
        ).isin(*kinds)
        self.feed = read_table(spark, data_dir, CHANGE_REQUESTS)
        digest = (
            self.feed.filter(self._is_own)
            .selectExpr("count(*)", "sum(hash(request_id))")
            .collect()[0]
        )
        super().__init__(spark, data_dir, output_dir, *digest, *settings)
        if self.has(HANDLED_REQUESTS):
            self.feed = self.feed.join(
                self.read(HANDLED_REQUESTS), "request_id", "anti"
            )

    def publish(
        self, overwrites: Mapping[str, DataFrame], appends: Tables | None = None
    ) -> dict[str, DataFrame]:
        handled_requests = (
            {HANDLED_REQUESTS: self.feed.filter(self._is_own)} if overwrites else {}
        )
        return super().publish(overwrites, (appends or {}) | handled_requests)


def _absolute_path(folder: OutputFolder) -> str:
    return FileSystem(folder.spark, folder.root).absolute(folder.root)
