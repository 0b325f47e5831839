"""Window aggregates and gapless row numbering that never process a whole table or hot key in one task.

Large ordered groups are range-partitioned into blocks. Each block is processed independently, and a
one-row-per-block summary propagates totals and last values across block boundaries. Rows are materialized
with their block ID before anything depends on it, so recomputation after executor loss cannot move a boundary.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.skew import HotKeys, get_split_count
from rowtrail.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over either the preceding or the following rows, excluding the current row."""

    value: str
    adds: bool
    looks_back: bool

    def over(
        self, expr: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Return the SQL window expression that aggregates ``expr`` over rows or block summaries."""
        ordering = ", ".join(
            column if self.looks_back else f"{column} DESC" for column in order_by
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = (
            f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {ordering} {frame})"
        )
        return (
            f"coalesce(sum({expr}) {window}, 0)"
            if self.adds
            else f"last({expr}, true) {window}"
        )

    def summary(self, order_by: Sequence[str]) -> str:
        """Return SQL for a block's partial aggregate, which is propagated to other blocks."""
        if self.adds:
            return f"sum({self.value})"
        agg_func = "max_by" if self.looks_back else "min_by"
        return f"{agg_func}({self.value}, struct({', '.join(order_by)})) FILTER (WHERE ({self.value}) IS NOT NULL)"

    def combine(self, block_value: str, carry: str) -> str:
        """Return SQL that merges the result within a row's block with the value carried over from other blocks."""
        return (
            f"{block_value} + coalesce({carry}, 0)"
            if self.adds
            else f"coalesce({block_value}, {carry})"
        )


def sum_before(expr: str) -> RunningAggregate:
    """Sum a SQL expression over the key's preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(expr, adds=True, looks_back=True)


def last_before(expr: str) -> RunningAggregate:
    """Take the last non-null value of a SQL expression over the key's preceding rows."""
    return RunningAggregate(expr, adds=False, looks_back=True)


def first_after(expr: str) -> RunningAggregate:
    """Take the first non-null value of a SQL expression over the key's following rows."""
    return RunningAggregate(expr, adds=False, looks_back=False)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    hot: HotKeys | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order_by`` ascending with nulls first.

    Each pass maps new column names to aggregates and may reference columns from earlier passes; all
    passes share one shuffle. ``drop_copies`` deduplicates rows on ``keys`` and ``order_by``.
    Pass ``hot`` if the hot keys are already known or can be detected on a cheaper input than ``df``.
    """
    hot = HotKeys.of(df, keys) if hot is None else hot
    regular_df, hot_df = hot.split(df, keys)
    if drop_copies:
        sort_key = f"struct({', '.join(order_by)})"
        # Use the same window direction as the first pass to avoid an extra sort.
        neighbour = RunningAggregate(
            sort_key,
            adds=False,
            looks_back=any(agg.looks_back for agg in passes[0].values()),
        )
        with_neighbour = _apply_window_measures(
            regular_df, keys, order_by, {"_neighbour": neighbour}
        )
        regular_df = with_neighbour.filter(
            f"_neighbour IS DISTINCT FROM {sort_key}"
        ).drop("_neighbour")
    for measures in passes:
        regular_df = _apply_window_measures(regular_df, keys, order_by, measures)
    if not hot:
        return regular_df
    n_blocks = get_split_count(df.sparkSession, hot.n_rows)
    hot_result = _scan_in_blocks(
        hot_df.distinct() if drop_copies else hot_df, n_blocks, keys, order_by, passes
    )
    return regular_df.unionByName(hot_result)


def number_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a row number per key, starting at 1."""
    return derive_columns(
        scan(df, keys, order_by, {output_col: sum_before("1")}),
        **{output_col: f"{output_col} + 1"},
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add a global, gapless row number starting at ``after`` + 1. The result is backed by materialized files."""
    indexed = materialize(
        derive_columns(df.orderBy(*order_by), _place="monotonically_increasing_id()")
    )
    block_id = f"int(shiftright(_place, {_ROW_BITS}))"
    row_offset = f"_place % {1 << _ROW_BITS}"
    block_sizes = dict(indexed.groupBy(F.expr(block_id)).count().collect())
    block_starts = accumulate(
        (block_sizes.get(i, 0) for i in range(max(block_sizes, default=0))),
        initial=after + 1,
    )
    block_starts_sql = f"from_json('{json.dumps(list(block_starts))}', 'array<bigint>')"
    return derive_columns(
        indexed, **{output_col: f"{block_starts_sql}[{block_id}] + {row_offset}"}
    ).drop("_place")


def fill_missing_keys(
    df: DataFrame, key: str, order_by: Sequence[str], last_key: int, only: str = "true"
) -> DataFrame:
    """Assign consecutive keys after ``last_key`` to rows that have a null key and match the predicate ``only``."""
    needs_key = f"({key} IS NULL AND {only}) IS TRUE"
    return df.filter(f"NOT ({needs_key})").unionByName(
        number_rows(df.filter(needs_key), order_by, key, last_key)
    )


def _apply_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    return derive_columns(
        df,
        **{
            name: agg.over(agg.value, partition_by, order_by)
            for name, agg in measures.items()
        },
    )


def _scan_in_blocks(
    df: DataFrame,
    n_blocks: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    passes: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    block_keys = [*keys, "_block"]
    join_key = f"struct({', '.join(block_keys)}) AS _run"
    summary_input = materialize(
        derive_columns(
            df.repartitionByRange(n_blocks, *keys, *order_by),
            _block="spark_partition_id()",
        )
    )
    # An explicit partition count prevents adaptive query execution (AQE) from coalescing the blocks.
    df = summary_input.repartitionById(n_blocks, "_block")
    for measures in passes:
        summaries = aggregate(
            summary_input,
            block_keys,
            **{name: agg.summary(order_by) for name, agg in measures.items()},
        )
        carry_sql = ", ".join(
            f"{agg.over(name, keys, ['_block'])} AS {name}"
            for name, agg in measures.items()
        )
        spans_blocks = f"count(*) OVER (PARTITION BY {', '.join(keys)}) > 1 AS _is_cut"
        carry_df = summaries.selectExpr(
            join_key, f"struct({carry_sql}) AS _carried", spans_blocks
        )
        # Only a block's first and last keys can span blocks, so the broadcast has at most 2 * MAX_SPLITS rows.
        lookup = broadcast(carry_df.filter("_is_cut").drop("_is_cut"))
        joined = (
            _apply_window_measures(df, block_keys, order_by, measures)
            .selectExpr("*", join_key)
            .join(lookup, "_run", "left")
        )
        combined_exprs = {
            name: agg.combine(name, f"_carried.{name}")
            for name, agg in measures.items()
        }
        df = summary_input = derive_columns(joined, **combined_exprs).drop(
            "_run", "_carried"
        )
    return df.drop("_block")
