"""Declarative SELECT, DML and DDL statements for config-driven extracts and data fixes.

Each statement materializes only its affected rows. The updated table is the previous one minus their keys,
plus their after images, and is fully materialized only once every `MAX_PENDING_STATEMENTS` statements.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.times import time_literal
from rowtrail.model import Tables, TableSpec
from rowtrail.operators import edits
from rowtrail.operators.constraints import find_violated_constraint, get_foreign_keys
from rowtrail.operators.counters import ChildCounter
from rowtrail.operators.fragments import RequestError, select
from rowtrail.operators.frames import derive_columns
from rowtrail.operators.requests import last_used_key
from rowtrail.operators.skew import skew_join
from rowtrail.sources.scratch import materialize, materialize_and_count

MAX_PENDING_STATEMENTS = 8
_QUOTED_OR_PUNCTUATION = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[(),]""")
_SELECT_OPTIONS = (
    "join_conditions",
    "where_conditions",
    "subquery_conditions",
    "group_by",
    "allow_all_pairs",
)


class RuleViolation(RequestError):
    """Raised when a well-formed statement would violate the constraint identified by ``reason``."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"A change of {table} is refused for {reason}")
        self.reason = reason


@dataclass(frozen=True)
class StatementResult:
    """The result of one request: the selected ``rows``, the ``changes`` per declared table, or why it was ``rejected``."""

    query_type: str
    n_affected: int = 0
    rows: DataFrame | None = None
    changes: Tables = field(default_factory=dict)
    rejected: str | None = None


class ScriptRunner:
    """Runs requests sequentially against ``tables``, so each sees earlier changes. Names are case-insensitive.

    ``query_type`` (also case-insensitive) determines a request's other fields:

    - SELECT: the arguments of `select`.
    - INSERT: ``table``, ``columns`` and ``values``.
    - UPDATE: ``table``, ``set_clause`` and optionally ``where_conditions`` and ``subquery_conditions``.
    - DELETE: ``table`` and the same optional conditions.
    - DDL: ``ddl_command`` (CREATE TABLE or DROP TABLE) and ``table``; CREATE TABLE also takes ``fields`` and,
      for a generated key, ``pk_field``.

    Tables declared in ``specs`` get defaults and generated keys (at least ``first_key``), and their key, not-null
    and length constraints are enforced. ``keep_relations`` also enforces foreign keys, cascades and child counters.
    Results are not published.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        specs: Iterable[TableSpec] = (),
        now: datetime | None = None,
        first_key: int | None = None,
        keep_relations: bool = False,
    ):
        self.tables = {name.lower(): df for name, df in tables.items()}
        self._spark = spark
        self._first_key = first_key
        self._keep_relations = keep_relations
        self._specs = {spec.stored_as.lower(): spec for spec in specs}
        self._now = (now or datetime.now()).replace(microsecond=0)
        self._removed: dict[str, list[DataFrame]] = defaultdict(list)

    def run(
        self, requests: Iterable[Mapping[str, Any]], skip_violations: bool = False
    ) -> list[StatementResult]:
        """Run the requests, raising `RequestError` on failure. ``skip_violations`` records constraint violations instead."""
        results = []
        for position, request in enumerate(requests, start=1):
            query_type = str(request.get("query_type")).upper()
            try:
                results.append(self._run(query_type, request))
            except (PySparkException, KeyError, ValueError) as error:
                if not (skip_violations and isinstance(error, RuleViolation)):
                    raise RequestError(
                        f"Request {position} failed with {type(error).__name__}: {error}"
                    ) from error
                results.append(StatementResult(query_type, rejected=error.reason))
        return results

    def _run(self, query_type: str, request: Mapping[str, Any]) -> StatementResult:
        if query_type == "SELECT":
            rows = select(
                self.tables,
                request["select_columns"],
                request["tables"],
                *map(request.get, _SELECT_OPTIONS),
            )
            return StatementResult(query_type, rows=rows)
        if query_type == "DDL":
            self._define(request["table"].lower(), request)
            return StatementResult(query_type)
        handlers = {
            "INSERT": self._inserted,
            "UPDATE": self._updated,
            "DELETE": self._deleted,
        }
        if query_type not in handlers:
            raise RequestError(f"Unsupported query type {query_type}")
        name = request["table"].lower()
        changes, n_rows = materialize_and_count(handlers[query_type](name, request))
        return StatementResult(
            query_type, n_rows, changes=self._apply(name, changes) if n_rows else {}
        )

    def _inserted(self, name: str, request: Mapping[str, Any]) -> DataFrame:
        table = self.tables[name]
        spec = self._specs.get(name)
        columns = [
            self._column(name, column) for column in request["columns"].split(",")
        ]
        row = select(
            self.tables, request["values"], "range(1) AS single(`single row`)"
        ).toDF(*columns)
        if spec:
            omitted_timestamps = (
                f.name for f in spec.fields if f.stamped and f.name not in columns
            )
            row = row.withColumns(
                {column: time_literal(self._now) for column in omitted_timestamps}
            )
            row = derive_columns(
                row,
                **{
                    f.name: "0"
                    for f in spec.fields
                    if f.counter and f.name not in columns
                },
            )
        if spec and spec.generates_keys:
            used_keys = [df.select(spec.key) for df in (table, *self._removed[name])]
            next_key = f"{last_used_key(*used_keys, first_key=self._first_key) + 1}L"
            row = derive_columns(
                row,
                **{
                    spec.key: (
                        f"nvl({spec.key}, {next_key})"
                        if spec.key in columns
                        else next_key
                    )
                },
            )
        return edits.insert(table, row).changes

    def _updated(self, name: str, request: Mapping[str, Any]) -> DataFrame:
        assignments = {
            self._column(name, column): value
            for column, value in _parse_assignments(request["set_clause"])
        }
        after_exprs = (
            f"CAST({assignments.get(c, f'`{c}`')}\n AS {dtype}) AS `{c}`"
            for c, dtype in self.tables[name].dtypes
        )
        return self._hits(
            name,
            request,
            f"'U' AS op, struct(*) AS before, struct({', '.join(after_exprs)}) AS after",
        )

    def _deleted(self, name: str, request: Mapping[str, Any]) -> DataFrame:
        return self._hits(name, request, ", ".join(edits.DELETE_CHANGE_EXPRS))

    def _hits(self, name: str, request: Mapping[str, Any], columns: str) -> DataFrame:
        conditions = {
            option: request.get(option)
            for option in ("where_conditions", "subquery_conditions")
        }
        return select(self.tables, columns, name, **conditions)

    def _apply(self, name: str, changes: DataFrame) -> Tables:
        """Validate and apply one statement's changes, and return them along with any cascaded changes."""
        spec, changes_by_table = self._specs.get(name), {}
        if spec:
            related_tables = {
                s: self.tables[n]
                for n, s in self._specs.items()
                if self._keep_relations or s == spec
            }
            if reason := find_violated_constraint(changes, spec, related_tables):
                raise RuleViolation(name, reason)
            changes_by_table = {spec: changes} | self._follow_relations(
                spec, changes, related_tables
            )
        removed, added = (
            changes.filter(f"{image} IS NOT NULL").select(f"{image}.*")
            for image in ("before", "after")
        )
        if spec and spec.key:
            unchanged = self.tables[name].join(removed, spec.key_columns, "anti")
        else:
            # With no primary key, use the entire row as the join key. A condition matches all duplicates or none.
            rows, matched = (
                df.selectExpr("struct(*) AS whole")
                for df in (self.tables[name], removed.distinct())
            )
            unchanged = skew_join(rows, matched, ["whole"], "anti").select("whole.*")
        self._removed[name].append(removed)
        updated = added.unionByName(unchanged)
        self.tables[name] = (
            updated
            if len(self._removed[name]) % MAX_PENDING_STATEMENTS
            else materialize(updated)
        )
        return changes_by_table

    def _follow_relations(
        self, spec: TableSpec, changes: DataFrame, related_tables: Tables
    ) -> Tables:
        cascades = {}
        for child, foreign_key, parent in get_foreign_keys(related_tables):
            parent_name = parent.stored_as.lower()
            if child == spec and any(f.counter for f in parent.fields):
                self.tables[parent_name] = ChildCounter(parent, child).adjust(
                    self.tables[parent_name], changes
                )
            if parent == spec and foreign_key.cascade:
                deleted_keys = changes.filter("op = 'D'").selectExpr(
                    f"before.{spec.key} AS {foreign_key.name}"
                )
                children = skew_join(
                    related_tables[child], deleted_keys, [foreign_key.name], "semi"
                ).select(*child.columns)
                cascades |= self._apply(
                    child.stored_as.lower(),
                    materialize(children.selectExpr(*edits.DELETE_CHANGE_EXPRS)),
                )
        return cascades

    def _define(self, name: str, request: Mapping[str, Any]) -> None:
        command = request["ddl_command"].upper()
        if command == "CREATE TABLE":
            if name in self.tables:
                raise RequestError(f"The table {name} exists already")
            self._specs[name] = TableSpec.from_field_list(
                name, request["fields"], request.get("pk_field")
            )
            self.tables[name] = self._spark.read.schema(
                self._specs[name].schema
            ).parquet()
        elif command == "DROP TABLE":
            del self.tables[name]
            self._specs.pop(name, None)
            self._removed.pop(name, None)
        else:
            raise RequestError(f"Unsupported DDL command {command}")

    def _column(self, table: str, raw_name: str) -> str:
        return {column.lower(): column for column in self.tables[table].columns}[
            raw_name.strip().lower()
        ]


def _parse_assignments(set_clause: str) -> list[tuple[str, str]]:
    """Parse ``a = x, b = y`` into (column, value) pairs, ignoring commas inside quotes or parentheses."""
    starts, depth = [0], 0
    for token in _QUOTED_OR_PUNCTUATION.finditer(set_clause):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if token[0] == "," and depth == 0:
            starts.append(token.end())
    ends = [start - 1 for start in starts[1:]] + [len(set_clause)]
    parts = (set_clause[start:end].partition("=") for start, end in zip(starts, ends))
    return [(column, value) for column, _, value in parts]
