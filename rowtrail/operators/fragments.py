"""Build SELECT queries from Spark SQL fragments. Fragments are trusted as code; Spark parses and plans them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

MAX_BROADCAST_BYTES = 64 << 20


class RequestError(ValueError):
    """Raised when a request is unsupported, is malformed, or fails during execution."""


def select(
    sources: Mapping[str, DataFrame],
    select_columns: str,
    tables: str,
    join_conditions: str | None = None,
    where_conditions: str | None = None,
    subquery_conditions: str | None = None,
    group_by: str | None = None,
    allow_all_pairs: bool = False,
) -> DataFrame:
    """Join, filter, group and project the named ``sources``.

    Blank conditions are skipped. The rest are parenthesized and combined with AND, so an OR in one cannot bypass
    the others. Cross and non-equi joins compare all pairs of rows and are rejected unless ``allow_all_pairs`` is set.
    A subquery that Spark must broadcast, as for NOT IN, is always rejected if it exceeds `MAX_BROADCAST_BYTES`.
    """
    if not (_is_non_blank(select_columns) and _is_non_blank(tables) and sources):
        raise RequestError("A select needs columns and at least one known table")
    condition = combine_conditions(
        join_conditions, where_conditions, subquery_conditions
    )
    group_by_clause = f"GROUP BY {group_by}" if _is_non_blank(group_by) else ""
    query = (
        f"SELECT {select_columns}\nFROM {tables}\nWHERE {condition}\n{group_by_clause}"
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    # Expose the sources as CTEs to keep them out of the session catalog.
    source_dfs = {f"source_{index}": df for index, df in enumerate(sources.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(sources, source_dfs)
    )
    try:
        result_df = source_dfs["source_0"].sparkSession.sql(
            f"WITH {ctes}\n{escaped_query}", **source_dfs
        )
        _check_joins(result_df, allow_all_pairs)
    except PySparkException as error:
        raise RequestError(f"Invalid select: {error}") from error
    return result_df


def combine_conditions(*conditions: str | None) -> str:
    """Combine the non-blank SQL conditions with AND, or return 'true' if there are none."""
    return (
        " AND ".join(
            f"({condition}\n)" for condition in conditions if _is_non_blank(condition)
        )
        or "true"
    )


def _check_joins(rows: DataFrame, allow_all_pairs: bool) -> None:
    equi_join_extractor = getattr(
        rows.sparkSession._jvm,
        "org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys",
    )
    for join in _iter_joins(rows._jdf.queryExecution().optimizedPlan()):
        row_count_bounds = [side.maxRows() for side in (join.left(), join.right())]
        if equi_join_extractor.unapply(join).isDefined() or any(
            bound.isDefined() and bound.get() <= 1 for bound in row_count_bounds
        ):
            continue
        if (
            not join.joinType()
            .toString()
            .startswith(("LeftAnti", "LeftSemi", "ExistenceJoin"))
        ):
            if not allow_all_pairs:
                raise RequestError(
                    "A join without an equality compares all pairs of rows; add one or allow that"
                )
        elif int(str(join.right().stats().sizeInBytes())) > MAX_BROADCAST_BYTES:
            raise RequestError(
                "A subquery is too large to broadcast; use [NOT] EXISTS with an equality, not NOT IN"
            )


def _iter_joins(plan: JavaObject) -> Iterator[JavaObject]:
    if plan.nodeName() == "Join":
        yield plan
    for subplans in (plan.children(), plan.subqueries()):
        for index in range(subplans.size()):
            yield from _iter_joins(subplans.apply(index))


def _is_non_blank(fragment: str | None) -> bool:
    return bool(fragment and fragment.strip())
