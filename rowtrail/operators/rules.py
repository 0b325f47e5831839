"""Replay requests while enforcing cross-row constraints: foreign keys and unique columns.

Whether a constraint rejects a request (its verdict) depends only on the effects of earlier requests.
This allows fixed-point iteration: all requests are validated at once against assumed outcomes,
replayed, and revalidated until no verdict changes. Each pass corrects the earliest wrong verdict,
and the only fixed point is the result of applying the requests sequentially. The number of passes is
the length of the longest dependency chain between requests. Only the first pass replays the full batch;
later passes replay the rows with a changed verdict and revalidate the values whose history changed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from rowtrail.model import Tables, TableSpec
from rowtrail.operators.constraints import get_missing_value_reason, get_foreign_keys
from rowtrail.operators.counters import moves
from rowtrail.operators.frames import aggregate, derive_columns, union_all
from rowtrail.operators.replay import IS_APPLIED, Batch, invalid_reason_sql
from rowtrail.operators.requests import REQUEST_ORDER
from rowtrail.operators.sequence import scan, sum_before
from rowtrail.operators.skew import HotKeys, skew_join
from rowtrail.session import run_concurrently
from rowtrail.sources.scratch import Intermediate

_RULE_VALUE_KEY = ["rule", "value"]


@dataclass(frozen=True)
class _Rule:
    """A constraint that looks up ``value`` in a column of ``counted`` for ``subject`` requests matching ``applies``.

    A request is rejected with ``reason`` if no row has the value (with ``needs_match``) or if any row does (without).
    """

    reason: str
    subject: TableSpec
    applies: str
    value: str
    counted: TableSpec
    column: str
    needs_match: bool
    own_rows: str = "0"

    @property
    def label(self) -> str:
        return f"'{self.subject.name}.{self.column}.{self.reason}'"

    @property
    def refuses(self) -> str:
        """SQL predicate for whether a request is currently marked as rejected by this rule."""
        return f"array_contains(refused_by, {self.label}) IS TRUE"

    def probes(self, replayed: DataFrame) -> DataFrame:
        return replayed.filter(
            f"{self.applies} AND {self.value} IS NOT NULL"
        ).selectExpr(
            *self._slot(self.value),
            *REQUEST_ORDER,
            f"'{self.subject.name}' AS table_name",
            "row_hash",
            f"{self.needs_match} AS needs_match",
            f"{self.own_rows} AS own_rows",
            f"{self.refuses} AS was_refused",
        )

    def stored_counts(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        lookup_values = (
            requests.filter(self.applies)
            .selectExpr(f"{self.value} AS {self.column}")
            .distinct()
        )
        counts = aggregate(table, [self.column], delta="count(*)").join(
            lookup_values, self.column, "semi"
        )
        return counts.selectExpr(*self._slot(self.column), "delta")

    def deltas(self, replayed: DataFrame) -> DataFrame:
        changes = replayed.filter(IS_APPLIED).selectExpr(
            *REQUEST_ORDER, "before", "after"
        )
        return moves(changes, self.column).selectExpr(
            *self._slot(self.column), *REQUEST_ORDER, "delta"
        )

    def _slot(self, value: str) -> list[str]:
        return [f"{self.label} AS rule", f"CAST({value} AS STRING) AS value"]


class _Replay:
    """A batch's replay state: one full replay, plus incremental replays of the rows whose verdicts changed."""

    def __init__(
        self, batch: Batch, rules: Sequence[_Rule], changed_verdicts: DataFrame
    ):
        self._batch = batch
        self._rules = [rule for rule in rules if rule.subject == batch.spec]
        self._hot_rows = (
            HotKeys.of(batch.requests, ["row_hash"]) if batch.hot else HotKeys()
        )
        self._whole = Intermediate(self._replay(batch.requests, changed_verdicts))
        self._patch: Intermediate | None = None

    @property
    def rows(self) -> DataFrame:
        if self._patch is None:
            return self._whole.rows
        patch = self._patch.rows.filter("age != 'outdated'").drop("age")
        return self._whole.rows.join(
            patch.select("request_id"), "request_id", "anti"
        ).unionByName(patch)

    def correct(self, changed_verdicts: DataFrame) -> DataFrame:
        """Replay the rows affected by ``changed_verdicts`` and return the old and new versions of their requests."""
        affected_rows = self._own(changed_verdicts).select("row_hash").distinct()
        stale = skew_join(
            self.rows, affected_rows, ["row_hash"], "semi", self._hot_rows
        )
        versions = [
            derive_columns(stale, age="'outdated'"),
            derive_columns(self._replay(stale, changed_verdicts), age="'new'"),
        ]
        if self._patch:
            previous_patch = derive_columns(
                self._patch.rows.filter("age != 'outdated'"), age="'earlier'"
            )
            versions.append(
                skew_join(
                    previous_patch, affected_rows, ["row_hash"], "anti", self._hot_rows
                )
            )
        self._patch = Intermediate(union_all(versions), replaces=self._patch)
        return self._patch.rows.filter("age != 'earlier'")

    def _replay(self, requests: DataFrame, changed_verdicts: DataFrame) -> DataFrame:
        changed_rules = aggregate(
            self._own(changed_verdicts), ["request_id"], flipped="collect_list(rule)"
        )
        joined = requests.select(*self._batch.requests.columns).join(
            changed_rules, "request_id", "left"
        )
        symmetric_diff = "array_union(array_except(refused_by, flipped), array_except(flipped, refused_by))"
        with_verdicts = derive_columns(
            joined, refused_by=f"nvl({symmetric_diff}, refused_by)"
        ).drop("flipped")
        invalid_reason = f"nvl({invalid_reason_sql(self._batch.spec)}, {self._reason(needs_match=True)})"
        validated = derive_columns(
            with_verdicts,
            invalid=invalid_reason,
            conflict=self._reason(needs_match=False),
        )
        return self._batch.with_requests(validated).replay()

    def _reason(self, needs_match: bool) -> str:
        reasons = [
            f"if({r.refuses}, '{r.reason}', NULL)"
            for r in self._rules
            if r.needs_match == needs_match
        ]
        return f"array_min(array({', '.join([*reasons, 'string(NULL)'])}))"

    def _own(self, changed_verdicts: DataFrame) -> DataFrame:
        return changed_verdicts.filter(f"table_name = '{self._batch.spec.name}'")


def replay_with_constraints(
    batches: Sequence[Batch],
    related_tables: Mapping[TableSpec, DataFrame] | None = None,
) -> Tables:
    """Replay interleaved requests for several tables, enforcing unique and foreign key constraints.

    ``related_tables`` are used for lookups but not modified. Returns each table's `Batch.replay` result,
    backed by materialized files.
    """
    spark = batches[0].table.sparkSession
    tables = {
        **(related_tables or {}),
        **{batch.spec: batch.table for batch in batches},
    }
    by_spec = {batch.spec: batch for batch in batches}

    def run_per_table(
        specs: Collection[TableSpec], func: Callable[[TableSpec], Any]
    ) -> dict[TableSpec, Any]:
        return dict(
            zip(
                specs, run_concurrently(spark, *(partial(func, spec) for spec in specs))
            )
        )

    rules = [rule for rule in _rules(tables) if rule.subject in by_spec]
    if not rules:
        return run_per_table(
            by_spec, lambda spec: Intermediate(by_spec[spec].replay()).rows
        )
    staged = run_per_table(
        by_spec, lambda spec: Intermediate(_init_verdicts(by_spec[spec]))
    )

    # Start by assuming that every request is a no-op.
    noop_exprs = {"outcome": "'open'", "before": "stored", "after": "stored"}
    initial = {
        spec: derive_columns(requests.rows, **noop_exprs)
        for spec, requests in staged.items()
    }
    base_counts = Intermediate(
        union_all(
            rule.stored_counts(tables[rule.counted], initial[rule.subject])
            for rule in rules
        )
    )
    events = _build_rule_events(rules, initial, base_counts.rows)
    changed = Intermediate(
        _find_changed_verdicts(events, HotKeys.of(events, _RULE_VALUE_KEY))
    )
    replays = run_per_table(
        by_spec,
        lambda spec: _Replay(
            by_spec[spec].with_requests(staged[spec].rows), rules, changed.rows
        ),
    )

    def build_current_events() -> DataFrame:
        return _build_rule_events(
            rules,
            {spec: replay.rows for spec, replay in replays.items()},
            base_counts.rows,
        )

    if any(rule.counted in by_spec for rule in rules):
        events = build_current_events()
        hot = HotKeys.of(events, _RULE_VALUE_KEY)
        count_exprs = {s.name: f"count_if(table_name = '{s.name}')" for s in by_spec}
        while any(
            (
                changed := Intermediate(
                    _find_changed_verdicts(events, hot), replaces=changed, **count_exprs
                )
            ).totals.values()
        ):
            pending_specs = [spec for spec in by_spec if changed.totals[spec.name]]
            versions = _build_rule_events(
                rules,
                run_per_table(
                    pending_specs, lambda spec: replays[spec].correct(changed.rows)
                ),
            )
            version_counts = aggregate(
                versions, versions.drop("was_refused").columns, n_versions="count(*)"
            )
            affected_values = (
                version_counts.filter("n_versions = 1")
                .select(*_RULE_VALUE_KEY)
                .distinct()
            )
            events = skew_join(
                build_current_events(), affected_values, _RULE_VALUE_KEY, "semi", hot
            )
    for intermediate in (changed, base_counts, *staged.values()):
        intermediate.discard()
    return {spec: replay.rows for spec, replay in replays.items()}


def _rules(specs: Collection[TableSpec]) -> Iterator[_Rule]:
    for child, fk, parent in get_foreign_keys(specs):
        if not fk.cascade:
            yield _Rule(
                get_missing_value_reason(fk),
                child,
                "op != 'D'",
                fk.name,
                parent,
                parent.key,
                needs_match=True,
            )
            yield _Rule(
                f"has_{child.noun}s",
                parent,
                "op = 'D'",
                parent.key,
                child,
                fk.name,
                needs_match=False,
            )
    for spec in specs:
        for name in (field.name for field in spec.fields if field.unique):
            self_match_sql = f"int(op = 'U' AND before.{name} <=> {name})"
            yield _Rule(
                f"duplicate_{name}",
                spec,
                "op != 'D'",
                name,
                spec,
                name,
                needs_match=False,
                own_rows=self_match_sql,
            )


def _init_verdicts(batch: Batch) -> DataFrame:
    """Add an empty ``refused_by`` and the target row's ``row_hash``. A hash collision only causes extra replay work."""
    key = batch.spec.key
    row_hash = f"xxhash64({key} IS NULL, nvl({key}, request_id))"
    return derive_columns(
        batch.requests, row_hash=row_hash, refused_by="CAST(array() AS array<string>)"
    )


def _build_rule_events(
    rules: Sequence[_Rule], replayed: Tables, *base_counts: DataFrame
) -> DataFrame:
    """Union the requests' constraint lookups (probes), their ``delta`` to each value's row count, and ``base_counts``."""
    probes = [
        rule.probes(replayed[rule.subject])
        for rule in rules
        if rule.subject in replayed
    ]
    deltas = [
        rule.deltas(replayed[rule.counted])
        for rule in rules
        if rule.counted in replayed
    ]
    return union_all([*probes, *deltas, *base_counts])


def _find_changed_verdicts(events: DataFrame, hot: HotKeys) -> DataFrame:
    """Re-evaluate probes against a running row count per value and return those whose verdict changed."""
    # Nulls sort first, so base counts (null time) precede all requests and a probe (null delta) precedes its own effect.
    running_counts = scan(
        events,
        _RULE_VALUE_KEY,
        [*REQUEST_ORDER, "delta"],
        {"n_rows": sum_before("delta")},
        hot=hot,
    )
    changed = running_counts.filter(
        "delta IS NULL AND ((n_rows > own_rows) != needs_match) != was_refused"
    )
    return changed.select("table_name", "row_hash", "request_id", "rule")
