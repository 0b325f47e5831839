"""Apply requests with sequential semantics, without iterating over them.

A key always exists after a valid insert and never exists after a valid delete, whether or not that
request succeeded. A first ordered scan per key can therefore determine every request's outcome,
and a second forward-fills column values across the applied requests.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowtrail.model import TableSpec
from rowtrail.operators.changes import (
    OP_TO_ACTION_SQL,
    apply_changes,
    key_not_null_sql,
    assign_change_ids,
    row_struct,
)
from rowtrail.operators.constraints import get_missing_value_reason, too_long
from rowtrail.operators.frames import derive_columns, union_all
from rowtrail.operators.requests import (
    REQUEST_ORDER,
    get_deduplicated_requests,
    with_defaults,
)
from rowtrail.operators.sequence import fill_missing_keys, last_before, scan
from rowtrail.operators.skew import HotKeys, skew_join
from rowtrail.sources.scratch import materialize

IS_APPLIED = "outcome = 'applied'"


@dataclass(frozen=True)
class Batch:
    """The requests for one table, each joined to the ``stored`` row with the same key.

    Two nullable columns hold rejection reasons. ``invalid`` takes precedence over a duplicate key;
    ``conflict`` applies only to a request that passes all other checks.
    """

    spec: TableSpec
    table: DataFrame
    requests: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, feed: DataFrame, table: DataFrame, spec: TableSpec) -> Batch:
        """Build a batch from the table's deduplicated requests in the feed."""
        return cls.of_requests(get_deduplicated_requests(feed, spec), table, spec)

    @classmethod
    def of_requests(
        cls, requests: DataFrame, table: DataFrame, spec: TableSpec
    ) -> Batch:
        """Build a batch from requests with the schema of `get_deduplicated_requests`, checking row-level constraints."""
        key_columns = spec.key_columns
        has_key = key_not_null_sql(spec.key_columns)
        materialized = materialize(requests)
        hot_keys = HotKeys.of(materialized.filter(has_key), key_columns)
        validated = derive_columns(
            with_defaults(materialized, spec),
            invalid=invalid_reason_sql(spec),
            conflict="string(NULL)",
        )
        stored = table.selectExpr(*key_columns, f"{row_struct(spec)} AS stored")
        keyed = skew_join(
            validated.filter(has_key), stored, key_columns, "left", hot_keys
        )
        return cls(
            spec,
            table,
            union_all([keyed, validated.filter(f"NOT {has_key}")]),
            hot_keys,
        )

    def with_requests(self, requests: DataFrame) -> Batch:
        return replace(self, requests=requests)

    def replay(self) -> DataFrame:
        """Return each request with its ``outcome`` and, if its key existed, the ``before`` image.

        ``after`` is the row produced by an applied insert or update. New rows have no key yet if
        the request did not provide one.
        """
        key_columns = self.spec.key_columns
        value_columns = [field.name for field in self.spec.value_fields]
        existence_exprs = {
            "was_inserted": last_before(
                "if(op != 'U' AND nvl(invalid, conflict) IS NULL, op = 'I', NULL)"
            )
        }
        key_exists = "nvl(was_inserted, stored IS NOT NULL)"
        writes_row = (
            f"nvl(invalid, conflict) IS NULL AND op = if({key_exists}, 'U', 'I')"
        )
        fill_exprs = {
            f"last_{name}": last_before(
                f"if({writes_row} AND gives_{name}, struct({name}), NULL)"
            )
            for name in value_columns
        }
        keyed = scan(
            self.requests.filter(key_not_null_sql(key_columns)),
            key_columns,
            REQUEST_ORDER,
            existence_exprs,
            fill_exprs,
            hot=self.hot,
        )

        before_exprs = {
            name: f"if(last_{name} IS NULL, stored.{name}, last_{name}.{name})"
            for name in value_columns
        }
        after_exprs = {
            name: f"if(gives_{name}, {name}, {before_exprs[name]})"
            for name in value_columns
        }
        outcome = f"""
            CASE WHEN op != 'I' AND NOT {key_exists} THEN 'not_found'
                 WHEN invalid IS NOT NULL THEN invalid
                 WHEN op = 'I' AND {key_exists} THEN 'duplicate_key'
                 ELSE nvl(conflict, 'applied') END
        """
        return union_all(
            [keyed, self.requests.filter(f"NOT {key_not_null_sql(key_columns)}")]
        ).selectExpr(
            *self.requests.columns,
            f"{outcome} AS outcome",
            f"if({key_exists}, {self._image(before_exprs)}, NULL) AS before",
            f"if({writes_row}, {self._image(after_exprs)}, NULL) AS after",
        )

    def commit(self, replayed: DataFrame, last_key: int) -> BatchResult:
        """Assign keys to new rows in request order. ``replayed`` is the materialized output of the final `replay`."""
        if not self.spec.generates_keys:
            return BatchResult(self.spec, self.table, replayed)
        key = self.spec.key
        keyed = fill_missing_keys(
            replayed.drop("stored"), key, REQUEST_ORDER, last_key, only=IS_APPLIED
        )
        return BatchResult(
            self.spec,
            self.table,
            keyed.withColumn("after", keyed["after"].withField(key, keyed[key])),
        )

    def apply(self, last_key: int = 0) -> BatchResult:
        """Run `replay` and `commit` for a table with no cross-row constraints."""
        return self.commit(materialize(self.replay()), last_key)

    def _image(self, value_exprs: dict[str, str]) -> str:
        return f"struct({', '.join(f'{value_exprs.get(column, column)} AS {column}' for column in self.spec.columns)})"


@dataclass(frozen=True)
class BatchResult:
    """The result of applying a batch to one table. ``outcomes`` has one row per request."""

    spec: TableSpec
    original: DataFrame
    outcomes: DataFrame

    @property
    def changes(self) -> DataFrame:
        """One change per applied request, including no-op updates. The request ID serves as the change ID."""
        audit_columns = (
            "request_id AS change_id",
            "requested_at AS change_time",
            "user_name",
        )
        return self.outcomes.filter(IS_APPLIED).selectExpr(
            *audit_columns, "request_id", "op", "before", "after"
        )

    def numbered_changes(self, last_change_id: int) -> DataFrame:
        """Return the `changes` with log IDs that continue after ``last_change_id``."""
        return assign_change_ids(self.changes, self.spec, last_change_id)

    @property
    def table(self) -> DataFrame:
        return apply_changes(self.original, self.changes, self.spec)

    @property
    def rejected(self) -> DataFrame:
        """The rejected requests, with their provided values and the rejection ``reason``."""
        receipts = self.receipts(
            "requested_at",
            "user_name",
            *(field.name for field in self.spec.settable_fields),
        )
        return receipts.filter(f"NOT {IS_APPLIED}").withColumnRenamed(
            "outcome", "reason"
        )

    def receipts(self, *extra_exprs: str) -> DataFrame:
        """Return each request's outcome in a schema shared by single-key tables, plus the SQL columns in ``extra_exprs``."""
        return self.outcomes.selectExpr(
            "request_id",
            f"'{self.spec.name}' AS table_name",
            f"{OP_TO_ACTION_SQL} AS query_type",
            *(
                [f"{self.spec.key} AS row_id"]
                if self.spec.generates_keys
                else self.spec.key_columns
            ),
            "outcome",
            *extra_exprs,
        )


def invalid_reason_sql(spec: TableSpec) -> str:
    """Build SQL that returns the reason a request fails row-level validation, or null if it is valid."""
    null_checks = " ".join(
        f"WHEN gives_{field.name} AND {field.name} IS NULL THEN '{get_missing_value_reason(field)}'"
        for field in spec.settable_fields
        if field.required
    )
    if not spec.generates_keys:
        null_checks += (
            f" WHEN NOT {key_not_null_sql(spec.key_columns)} THEN 'incomplete_key'"
        )
    return f"CASE WHEN op = 'D' THEN NULL WHEN {too_long(spec)} THEN 'too_long' {null_checks} END"
