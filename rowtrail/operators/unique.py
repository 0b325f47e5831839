"""Sequential inserts into a table with a primary key and additional unique constraints.

Inserts never free a value, so a request's outcome is final once all earlier requests for the same
values are resolved. Each iteration processes only the requests still blocked by an unresolved one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtrail.model import TableSpec
from rowtrail.operators.constraints import too_long
from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.requests import (
    REQUEST_ORDER,
    last_used_key,
    get_deduplicated_requests,
    with_defaults,
)
from rowtrail.operators.sequence import fill_missing_keys, scan, sum_before
from rowtrail.operators.skew import HotKeys, skew_join
from rowtrail.sources.scratch import materialize, iterate_pending_rows

_UNIQUE_VALUE_KEY = ("place", "value")


def insert_unique(
    feed: DataFrame, table: DataFrame, spec: TableSpec, first_key: int | None = None
) -> DataFrame:
    """Return the table's insert requests with their ``outcome``: 'too_long', 'duplicate_<column>' or 'inserted'.

    A rejected request reserves none of its values. Inserted rows without a key are assigned the next
    available keys, no lower than ``first_key``.
    """
    key = spec.key
    inserts = materialize(
        with_defaults(get_deduplicated_requests(feed, spec, "I"), spec)
    )
    unique_cols = [key, *(field.name for field in spec.fields if field.unique)]
    conflicts = _find_first_conflicts(
        inserts.filter(f"NOT ({too_long(spec)})"), table, unique_cols
    )
    outcome_expr = f"if({too_long(spec)}, 'too_long', nvl(concat('duplicate_', clash), 'inserted'))"
    outcomes = materialize(
        derive_columns(
            inserts.join(conflicts, "request_id", "left"), outcome=outcome_expr
        )
    )
    last_key = last_used_key(
        table.select(key), inserts.select(key), first_key=first_key
    )
    keyed = fill_missing_keys(
        outcomes, key, REQUEST_ORDER, last_key, only="outcome = 'inserted'"
    )
    return keyed.selectExpr(*REQUEST_ORDER, "user_name", "outcome", *spec.columns)


def _find_first_conflicts(
    inserts: DataFrame, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rejected inserts with ``clash``, the first column that duplicates an existing or accepted value."""
    stack_args = ", ".join(
        f"{index}, CAST({column} AS STRING)" for index, column in enumerate(columns)
    )
    unpivot_expr = f"stack({len(columns)}, {stack_args}) AS (place, value)"
    requested = inserts.selectExpr(*REQUEST_ORDER, unpivot_expr).filter(
        "value IS NOT NULL"
    )
    existing = table.selectExpr(unpivot_expr, "true AS is_stored").distinct()
    hot = HotKeys.of(requested, _UNIQUE_VALUE_KEY)

    def any_in_request(condition: str) -> str:
        return f"bool_or({condition}) OVER (PARTITION BY request_id)"

    def resolve_conflicts(candidates: DataFrame) -> DataFrame:
        """Accept eligible requests with no earlier eligible conflict, and mark their values as taken for later ones."""
        flagged = derive_columns(candidates, is_live=f"NOT {any_in_request('taken')}")
        ranked = scan(
            flagged,
            _UNIQUE_VALUE_KEY,
            REQUEST_ORDER,
            {"n_live": sum_before("int(is_live)")},
            hot=hot,
        )
        evaluated = derive_columns(
            ranked, is_accepted=f"is_live AND NOT {any_in_request('n_live > 0')}"
        )
        counted = scan(
            evaluated,
            _UNIQUE_VALUE_KEY,
            REQUEST_ORDER,
            {"n_accepted": sum_before("int(is_accepted)")},
            hot=hot,
        )
        updated = derive_columns(counted, taken="taken OR n_accepted > 0")
        return updated.selectExpr(
            *_UNIQUE_VALUE_KEY,
            *REQUEST_ORDER,
            "taken",
            f"{any_in_request('n_live > 0 AND NOT taken')} AS waits",
        )

    candidates = derive_columns(
        skew_join(requested, existing, _UNIQUE_VALUE_KEY, "left", hot),
        taken="is_stored IS TRUE",
    )
    rejected = iterate_pending_rows(
        resolve_conflicts(candidates), resolve_conflicts, pending="waits"
    ).filter("taken")
    return aggregate(
        rejected,
        ["request_id"],
        clash=f"array({', '.join(map(repr, columns))})[min(place)]",
    )
