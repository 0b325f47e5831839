"""Versioned job output with atomic commits: an interruption leaves either all old or all new tables.

Each write goes to a new folder ``<table>/part=...``. It becomes visible only when a numbered manifest in
``_versions`` lists it, and one manifest can commit multiple tables. Files are never overwritten or deleted,
so a job can replace a table that it is reading. Only one job may write to an output folder at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtrail.session import run_concurrently
from rowtrail.sources.files import FileSystem
from rowtrail.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"


class OutputFolder:
    """Versioned store for tables and small files under ``root``, by default a new path in the shared scratch folder.

    Pass ``as_of`` to read the snapshot at that version.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, as_of: int | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._files = FileSystem(spark, self.root)
        self._as_of = as_of
        self._lock = threading.RLock()
        self._seen: dict[str, Any] = {"version": 0, "tables": {}, "note": None}

    def replace(self, name: str, rows: DataFrame, **options: object) -> DataFrame:
        """Replace the table's contents with ``rows`` and read it back. ``options`` are passed to `write_part`."""
        self.publish({name: [self.write_part(name, rows, **options)]})
        return self.read(name, rows.schema)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Replace multiple tables, writing them concurrently and publishing them in one atomic commit."""
        writes = (
            partial(self.write_part, name, rows, (partition_by or {}).get(name))
            for name, rows in tables.items()
        )
        self.publish(
            {
                name: [part]
                for name, part in zip(tables, run_concurrently(self.spark, *writes))
            }
        )
        return {name: self.read(name, rows.schema) for name, rows in tables.items()}

    def append(
        self,
        name: str,
        rows: DataFrame,
        label: object,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Append ``rows`` using ``label`` as an idempotency key, and return the rows committed under that label."""
        marker_dir = f"{self.root}/_labels/{name}/{label}"
        # Each attempt writes a marker with its target version, so label lookups avoid scanning the version history.
        for marker in self._files.names(marker_dir):
            version, _, part = marker.partition("_")
            if int(version) <= self.version and part in self._load(int(version))[
                "tables"
            ].get(name, []):
                return self.scan(name, [f"{self.root}/{name}/{part}"], rows.schema)
        part = self.write_part(name, rows, partition_by)
        with self._lock:
            self._files.write_text(
                f"{marker_dir}/{self.version + 1}_{self._relative(name, part)}", ""
            )
            self.publish({name: [*self.current_parts(name), part]})
        return self.scan(name, [part], rows.schema)

    def compact(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact `loose_parts` into the rest of the table using ``merge``, rewriting only the affected partitions."""
        uncompacted_parts = self.loose_parts(name)
        depth = len(partition_by)
        affected_partitions = tuple(
            {
                partition
                for part in uncompacted_parts
                for partition in self._partitions(part, depth)
            }
        )
        unchanged_parts = [
            part
            for part in self.current_parts(name)
            if part not in uncompacted_parts and not part.endswith(affected_partitions)
        ]
        parts_to_rewrite = sorted(set(self.current_parts(name)) - set(unchanged_parts))
        part = self.write_part(
            name, merge(self.scan(name, parts_to_rewrite, schema)), partition_by
        )
        self.publish(
            {
                name: unchanged_parts
                + [part + partition for partition in self._partitions(part, depth)]
            }
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table. If it does not exist and ``schema`` is given, return an empty DataFrame."""
        if not self.holds(name) and schema is None:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        return self.scan(name, self.current_parts(name), schema)

    def scan(
        self, name: str, parts: Sequence[str], schema: StructType | None
    ) -> DataFrame:
        """Read the given parts of the table."""
        reader = self.spark.read
        if parts:
            reader = reader.option("basePath", f"{self.root}/{name}")
        if schema is None:
            return reader.parquet(*parts).drop("part")
        return (
            reader.schema(schema)
            .parquet(*parts)
            .selectExpr(*(f"`{column}`" for column in schema.names))
        )

    def holds(self, name: str) -> bool:
        return name in self._current()["tables"]

    def current_parts(self, name: str) -> list[str]:
        """Return the table's part paths in the current version, oldest first."""
        return [
            f"{self.root}/{name}/{part}"
            for part in self._current()["tables"].get(name, [])
        ]

    def loose_parts(self, name: str) -> list[str]:
        """Return the uncompacted `current_parts`: whole writes rather than single partitions from a compaction."""
        return [
            part
            for part in self.current_parts(name)
            if "/" not in self._relative(name, part)
        ]

    @property
    def version(self) -> int:
        """The current version number, incremented by each commit."""
        return self._current()["version"]

    @property
    def note(self) -> Any:
        """The commit metadata stored by the last `publish` call."""
        return self._current()["note"]

    def new_part(self, name: str) -> str:
        """Generate a unique path for a new part of the table."""
        return f"{self.root}/{name}/part={self.version + 1:09d}-{uuid.uuid4().hex[:12]}"

    def write_part(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] | None = None,
        **options: Any,
    ) -> str:
        """Write an uncommitted part and return its path. ``options`` are passed to the DataFrameWriter."""
        part = self.new_part(name)
        # Rebalance to limit the files per partition while still splitting large partitions across tasks.
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        output_df.write.options(**options).parquet(
            part, partitionBy=partition_by or None
        )
        return part

    def publish(
        self, parts_by_table: Mapping[str, Sequence[str]], note: Any = None
    ) -> None:
        """Atomically commit a new version in which each named table consists of the given parts."""
        with self._lock:
            updated_tables = {
                name: [self._relative(name, part) for part in parts]
                for name, parts in parts_by_table.items()
            }
            manifest = {
                "version": self.version + 1,
                "tables": self._current()["tables"] | updated_tables,
                "note": note,
            }
            temp_path = f"{self.root}/_versions/draft-{uuid.uuid4().hex}"
            self._files.write_text(temp_path, json.dumps(manifest))
            self._files.move(temp_path, self._version_file(manifest["version"]))
            self._seen = manifest
        log.info("Published %s in %s", ", ".join(parts_by_table), self.root)

    def write_lines(self, name: str, lines: DataFrame) -> str:
        """Write a single-column DataFrame as UTF-8 text files and return their folder."""
        part = self.new_part(name)
        lines.write.text(part)
        self.publish({name: [part]})
        return part

    def write_document(self, file_name: str, text: str) -> str:
        """Write ``text`` verbatim as a new version of a small file and return its path. Preserves `note`."""
        part = self.new_part(file_name)
        self._files.write_text(f"{part}/{file_name}", text)
        self.publish({file_name: [part]}, self.note)
        return f"{part}/{file_name}"

    def read_document(self, file_name: str) -> str | None:
        """Read the latest version of a small file, or return None if it does not exist."""
        parts = self.current_parts(file_name)
        return self._files.read_text(f"{parts[-1]}/{file_name}") if parts else None

    def pin(self, file_name: str, value: str) -> str:
        """Return the value stored under ``file_name``, writing ``value`` if absent, so reruns use the same value."""
        stored_value = self.read_document(file_name)
        if stored_value is not None:
            return stored_value
        self.write_document(file_name, value)
        return value

    def report(self, **metrics: object) -> None:
        """Log a job's figures and store them as ``summary.json``."""
        log.info("%s: %s", self.root, metrics)
        self.write_document(SUMMARY_FILE, json.dumps(metrics, default=str))

    def _current(self) -> dict[str, Any]:
        """Return the ``as_of`` or latest manifest. Once one is cached, probe for newer versions instead of listing."""
        with self._lock:
            version = self._as_of
            if version is None:
                file_names = (
                    ()
                    if self._seen["version"]
                    else self._files.names(f"{self.root}/_versions")
                )
                version = max(
                    map(int, filter(str.isdigit, file_names)),
                    default=self._seen["version"],
                )
                while self._files.exists(self._version_file(version + 1)):
                    version += 1
            if version != self._seen["version"]:
                self._seen = self._load(version)
            return self._seen

    def _load(self, version: int) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:09d}"

    def _relative(self, name: str, part: str) -> str:
        return part.removeprefix(f"{self.root}/{name}/")

    def _partitions(self, folder: str, depth: int) -> list[str]:
        """List the relative partition paths ``depth`` levels below ``folder``, each with a leading slash."""
        if not depth:
            return [""]
        partition_dirs = (name for name in self._files.names(folder) if "=" in name)
        return [
            f"/{name}{subpath}"
            for name in partition_dirs
            for subpath in self._partitions(f"{folder}/{name}", depth - 1)
        ]
