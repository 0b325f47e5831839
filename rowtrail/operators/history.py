"""Queries over a table's history, based on a change log with before and after images."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtrail.functions.times import time_literal
from rowtrail.model import TableSpec
from rowtrail.operators.changes import (
    CHANGE_ORDER,
    differences,
    row_struct,
    explode_changes_by_key,
)
from rowtrail.operators.frames import (
    aggregate,
    derive_columns,
    first_per_key,
    last_per_key,
    union_all,
)
from rowtrail.operators.sequence import first_after, last_before, scan, sum_before
from rowtrail.operators.skew import skew_join
from rowtrail.sources.scratch import iterate_until_converged

_CHANGE_SORT_KEY = "struct(change_time, change_id)"


def latest_states(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change and its after image for each key. A null ``after`` means the key no longer exists."""
    return last_per_key(
        explode_changes_by_key(changes, key).selectExpr(key, *CHANGE_ORDER, "after"),
        [key],
        CHANGE_ORDER,
    )


def rows_as_of(changes: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Reconstruct the table at ``as_of`` from the log alone, with the ``change_id`` that wrote each row.

    Changes exactly at ``as_of`` are included. Rows last written before the log began are not returned.
    """
    states = latest_states(
        changes.filter(col("change_time") <= time_literal(as_of)), key
    )
    return states.filter("after IS NOT NULL").selectExpr("after.*", "change_id")


def compensating_changes(
    table: DataFrame, changes: DataFrame, spec: TableSpec, since: datetime
) -> DataFrame:
    """Return the changes, at most one per key, that roll back everything logged at or after ``since``.

    Undoing a key's changes one by one ends at the earliest change's before image, so only that image is read.
    """
    key_columns = spec.key_columns
    changes_to_undo = explode_changes_by_key(
        changes.filter(col("change_time") >= time_literal(since)), *key_columns
    )
    target_states = first_per_key(
        changes_to_undo.selectExpr(*key_columns, *CHANGE_ORDER, "before AS after"),
        key_columns,
        CHANGE_ORDER,
    )
    current_states = table.selectExpr(*key_columns, f"{row_struct(spec)} AS before")
    return differences(
        target_states.drop(*CHANGE_ORDER).join(current_states, key_columns, "left")
    )


def net_changes(
    changes: DataFrame, key: str, start: datetime, end: datetime
) -> DataFrame:
    """Collapse each key's ``n_entries`` log entries in [``start``, ``end``) into at most one net change."""
    change_time = col("change_time")
    period_changes = explode_changes_by_key(
        changes.filter(
            (change_time >= time_literal(start)) & (change_time < time_literal(end))
        ),
        key,
    )
    before_expr = f"min_by(before, {_CHANGE_SORT_KEY})"
    after_expr = f"max_by(after, {_CHANGE_SORT_KEY})"
    return differences(
        aggregate(
            period_changes,
            [key],
            before=before_expr,
            after=after_expr,
            n_entries="count(*)",
        )
    )


def row_versions(changes: DataFrame, key: str) -> DataFrame:
    """Return SCD Type 2 history: every after image with its ``version`` and [``valid_from``, ``valid_to``)."""
    window_exprs = {
        "earlier": sum_before("int(after IS NOT NULL)"),
        "valid_to": first_after("change_time"),
    }
    ordered = scan(
        explode_changes_by_key(changes, key).selectExpr(key, *CHANGE_ORDER, "after"),
        [key],
        CHANGE_ORDER,
        window_exprs,
    )
    return ordered.filter("after IS NOT NULL").selectExpr(
        "change_id",
        key,
        "earlier + 1 AS version",
        "after",
        "change_time AS valid_from",
        "valid_to",
    )


def find_history_gaps(changes: DataFrame, key: str) -> DataFrame:
    """Find changes whose before image differs from the key's previous after image, with the ``kind`` of missing change."""
    ordered = scan(
        explode_changes_by_key(changes, key),
        [key],
        CHANGE_ORDER,
        {"previous": last_before("struct(change_id, after)")},
    )
    return ordered.filter(
        "previous IS NOT NULL AND previous.after IS DISTINCT FROM before"
    ).selectExpr(
        key,
        "change_id",
        "previous.change_id AS previous_id",
        """CASE WHEN previous.after IS NULL THEN 'lost_insert'
                WHEN before IS NULL THEN 'lost_delete'
                ELSE 'lost_update' END AS kind""",
    )


def build_reversal_plan(
    changes: DataFrame, key: str, user_name: str, since: datetime
) -> DataFrame:
    """Return the ``action`` that reverts each key changed by ``user_name`` at or after ``since``.

    The action is 'conflict' if another user changed the key afterwards, otherwise 'restore' (to the
    ``wanted`` image) or 'remove'. ``first_id`` identifies the user's first change to the key.
    """
    recent_changes = explode_changes_by_key(
        changes.filter(col("change_time") >= time_literal(since)), key
    )
    per_key = aggregate(
        recent_changes.withColumn("own", col("user_name").eqNullSafe(user_name)),
        [key],
        first_own=f"min({_CHANGE_SORT_KEY}) FILTER (WHERE own)",
        last_other=f"max({_CHANGE_SORT_KEY}) FILTER (WHERE NOT own)",
        original=f"min_by(before, {_CHANGE_SORT_KEY}) FILTER (WHERE own)",
    )
    action = "CASE WHEN last_other > first_own THEN 'conflict' WHEN original IS NULL THEN 'remove' ELSE 'restore' END"
    return derive_columns(
        per_key.filter("first_own IS NOT NULL"), action=action
    ).selectExpr(
        key,
        "first_own.change_id AS first_id",
        "action",
        "if(action = 'restore', original, NULL) AS wanted",
    )


def key_lineage(changes: DataFrame, key: str) -> DataFrame:
    """Trace each key change from ``old_id`` to ``final_id``, with the number of ``hops`` and a ``deleted`` flag.

    Each key change is linked to the next change that deletes or rekeys its new key. Pointer jumping then
    doubles the links on every iteration, so a chain of n key changes takes log2(n) joins.
    """
    transitions = changes.selectExpr(
        *CHANGE_ORDER, "op", f"before.{key} AS old_id", f"after.{key} AS new_id"
    )
    key_removals = transitions.filter(
        "old_id != new_id OR op = 'D' AND old_id IS NOT NULL"
    ).selectExpr("old_id AS place", *CHANGE_ORDER, "struct(change_id, op) AS departure")
    key_assignments = transitions.filter("old_id != new_id").selectExpr(
        "new_id AS place", *CHANGE_ORDER, "old_id"
    )
    linked = scan(
        union_all([key_removals, key_assignments]),
        ["place"],
        CHANGE_ORDER,
        {"next": first_after("departure")},
    )
    chains = linked.filter("departure IS NULL").selectExpr(
        "change_id",
        "old_id",
        "place AS final_id",
        "1 AS hops",
        "next.op <=> 'D' AS deleted",
        "if(next.op = 'U', next.change_id, NULL) AS next_id",
    )

    def jump_pointers(chains: DataFrame) -> DataFrame:
        successors = chains.selectExpr(
            "change_id AS next_id", "struct(final_id, hops, deleted, next_id) AS rest"
        )
        extended_chains = skew_join(
            chains.filter("next_id IS NOT NULL"), successors, ["next_id"]
        ).selectExpr(
            "change_id",
            "old_id",
            "rest.final_id",
            "hops + rest.hops AS hops",
            "rest.deleted",
            "rest.next_id",
        )
        return chains.filter("next_id IS NULL").unionByName(extended_chains)

    return iterate_until_converged(
        chains, jump_pointers, pending="next_id IS NOT NULL"
    ).drop("next_id")
