"""Cascading deletes across foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtrail.model import TableSpec
from rowtrail.operators.changes import row_struct
from rowtrail.operators.constraints import get_foreign_keys
from rowtrail.operators.frames import (
    aggregate,
    derive_columns,
    first_per_key,
    union_all,
)
from rowtrail.operators.replay import IS_APPLIED, BatchResult, Batch
from rowtrail.operators.requests import REQUEST_SORT_KEY, REQUEST_ORDER
from rowtrail.operators.sequence import fill_missing_keys, first_after, scan
from rowtrail.operators.skew import HotKeys, skew_join
from rowtrail.sources.scratch import Intermediate, Pile, materialize

_REQUEST_COLUMNS = (*REQUEST_ORDER, "user_name")


@dataclass(frozen=True)
class Deletion:
    """One table's ``deleted`` rows, each with its ``cause`` and the originating request's time, id and user."""

    spec: TableSpec
    original: DataFrame
    deleted: DataFrame

    @property
    def survivors(self) -> DataFrame:
        return self.original.join(self.deleted, self.spec.key, "anti")

    @property
    def changes(self) -> DataFrame:
        """The deletes as change rows, with the request id as a provisional ``change_id``."""
        image_sql = row_struct(self.spec)
        return self.deleted.selectExpr(
            "request_id AS change_id",
            "requested_at AS change_time",
            "user_name",
            "'D' AS op",
            f"{image_sql} AS before",
            f"if(false, {image_sql}, NULL) AS after",
        )


def delete_cascading(
    tables: Mapping[TableSpec, DataFrame], deletes: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, Deletion]:
    """Delete the requested rows ('requested') and, level by level, their children ('cascade').

    ``tables`` must be ordered parents first, and each needs delete requests or a parent in ``tables``.
    Deletes only cascade from stored rows, so existing orphans are kept.
    """
    deletions: dict[TableSpec, Deletion] = {}
    for spec, table in tables.items():
        matches = []
        if spec in deletes:
            earliest_requests = first_per_key(
                deletes[spec].selectExpr(spec.key, *_REQUEST_COLUMNS),
                [spec.key],
                REQUEST_ORDER,
            )
            matches.append(
                derive_columns(
                    table.join(earliest_requests, spec.key), cascaded="false"
                )
            )
        for child, foreign_key, parent in get_foreign_keys(tables):
            if child == spec:
                parent_deletes = deletions[parent].deleted.selectExpr(
                    f"{parent.key} AS {foreign_key.name}",
                    *_REQUEST_COLUMNS,
                    "true AS cascaded",
                )
                matches.append(skew_join(table, parent_deletes, [foreign_key.name]))
        deduplicated = (
            first_per_key(union_all(matches), [spec.key], ["cascaded", *REQUEST_ORDER])
            if len(matches) > 1
            else matches[0]
        )
        deleted = deduplicated.selectExpr(
            *spec.columns,
            *_REQUEST_COLUMNS,
            "if(cascaded, 'cascade', 'requested') AS cause",
        )
        deletions[spec] = Deletion(spec, table, materialize(deleted))
    return deletions


def apply_with_cascades(
    batch: Batch, foreign_key: str, parent_deletes: DataFrame, last_key: int
) -> BatchResult:
    """Apply a child table's requests, interleaved with deletes cascading from its parent table.

    ``parent_deletes`` holds the parent's key in the ``foreign_key`` column and the delete request's
    time, id and user. Each child that references the parent at that time is deleted by the same
    request, in a row marked ``cascaded``. Later requests see the child as deleted, which can affect
    later cascades, so each child is replayed until its cascades converge and is then excluded from
    further iterations.
    """
    key = batch.spec.key
    cascade_key = [key, *_REQUEST_COLUMNS, "stored"]
    # Assign keys up front: a valid insert without a key always succeeds, and a cascade needs a key to target its row.
    keyed_requests = fill_missing_keys(
        materialize(batch.requests),
        key,
        REQUEST_ORDER,
        last_key,
        only="op = 'I' AND invalid IS NULL",
    )
    requests = derive_columns(keyed_requests, cascaded="false")
    candidates = skew_join(
        batch.table,
        parent_deletes.select(foreign_key).distinct(),
        [foreign_key],
        "semi",
    )
    initial_versions = materialize(
        candidates.selectExpr(key, foreign_key, f"{row_struct(batch.spec)} AS stored")
    )
    replayed = Intermediate(batch.with_requests(requests).replay())
    converged = Pile()
    pending_initial_versions = initial_versions
    while True:
        written_versions = replayed.rows.filter(IS_APPLIED).selectExpr(
            key, f"after.{foreign_key}", "stored", *REQUEST_ORDER
        )
        applicable = _find_applicable_cascades(
            union_all([pending_initial_versions, written_versions]),
            parent_deletes,
            key,
            foreign_key,
        )
        current_and_previous = union_all(
            [
                derive_columns(applicable, is_due="true"),
                replayed.rows.filter("cascaded").select(*cascade_key),
            ]
        )
        compared = aggregate(
            current_and_previous,
            cascade_key,
            is_due="bool_or(is_due)",
            flipped="count(*) = 1",
        )
        cascades = Intermediate(compared, n_flipped="count_if(flipped)")
        if not cascades.totals["n_flipped"]:
            cascades.discard()
            converged.add(replayed.rows, replayed)
            return BatchResult(
                batch.spec, batch.table, converged.finish(converged.rows)
            )
        pending_keys = cascades.rows.filter("flipped").select(key).distinct()
        converged.add(
            skew_join(replayed.rows, pending_keys, [key], "anti"), replayed, cascades
        )
        deletes = cascades.rows.filter("is_due").selectExpr(
            *cascade_key, "'D' AS op", "true AS cascaded"
        )
        next_requests = union_all(
            [replayed.rows.filter("NOT cascaded").select(*requests.columns), deletes]
        )
        replayed = Intermediate(
            batch.with_requests(
                skew_join(next_requests, pending_keys, [key], "semi", batch.hot)
            ).replay()
        )
        pending_initial_versions = (
            replayed.rows.filter("stored IS NOT NULL")
            .selectExpr(key, f"stored.{foreign_key}", "stored")
            .distinct()
        )


def _find_applicable_cascades(
    versions: DataFrame, parent_deletes: DataFrame, key: str, foreign_key: str
) -> DataFrame:
    """Return the first parent delete, if any, within each child version's validity interval."""
    delete_events = parent_deletes.selectExpr(
        foreign_key, *REQUEST_ORDER, f"struct({', '.join(_REQUEST_COLUMNS)}) AS removal"
    )
    version_intervals = scan(
        versions, [key], REQUEST_ORDER, {"until": first_after(REQUEST_SORT_KEY)}
    )
    has_parent = f"{foreign_key} IS NOT NULL"
    with_next_delete = scan(
        union_all([version_intervals.filter(has_parent), delete_events]),
        [foreign_key],
        [*REQUEST_ORDER, key],
        {"due": first_after("removal")},
        hot=HotKeys.of(
            union_all([versions.filter(has_parent), delete_events]), [foreign_key]
        ),
    )
    is_within_interval = (
        "until IS NULL OR until >= struct(due.requested_at, due.request_id)"
    )
    return with_next_delete.filter(
        f"removal IS NULL AND due IS NOT NULL AND ({is_within_interval})"
    ).selectExpr(key, "due.*", "stored")
