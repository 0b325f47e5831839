"""Maintain denormalized child counts on parent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtrail.model import TableSpec
from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.skew import skew_join

_DELTA_COUNT_EXPRS = {
    "n_joined": "count_if(delta > 0)",
    "n_left": "count_if(delta < 0)",
}


def compute_counter_deltas(changes_df: DataFrame, column: str) -> DataFrame:
    """Emit a ``delta`` of -1 for each change's old value of ``column`` and +1 for its new value, skipping nulls."""
    deltas_df = changes_df.selectExpr(
        "*", f"stack(2, before.{column}, -1, after.{column}, 1) AS ({column}, delta)"
    )
    return deltas_df.filter(f"{column} IS NOT NULL").drop("before", "after")


def moves(changes_df: DataFrame, column: str) -> DataFrame:
    """Apply `compute_counter_deltas` to only the changes that modify ``column``."""
    return compute_counter_deltas(
        changes_df.filter(f"before.{column} IS DISTINCT FROM after.{column}"), column
    )


class ChildCounter:
    """Maintain the ``parent`` column that counts the ``child`` rows referencing each parent row."""

    def __init__(self, parent: TableSpec, child: TableSpec):
        self.parent = parent
        self.counter = next(field.name for field in parent.fields if field.counter)
        self.link = next(
            field.name for field in child.fields if field.parent == parent.name
        )

    def adjust(self, parents_df: DataFrame, child_changes_df: DataFrame) -> DataFrame:
        """Update the parent counters incrementally from child changes, without scanning the child table."""
        return self.tally(parents_df, moves(child_changes_df, self.link)).selectExpr(
            *self.parent.columns
        )

    def adjust_interleaved(
        self,
        parents_df: DataFrame,
        parent_changes_df: DataFrame,
        child_changes_df: DataFrame,
    ) -> DataFrame:
        """Like `adjust`, for a batch that changes both tables. Only deltas after a parent's latest insert count."""
        order_key = "struct(change_time, request_id)"
        inserts_df = derive_columns(
            parent_changes_df.filter("op = 'I'"),
            **{self.link: f"after.{self.parent.key}"},
        )
        latest_inserts_df = aggregate(
            inserts_df, [self.link], inserted=f"max({order_key})"
        )
        deltas_df = skew_join(
            moves(child_changes_df, self.link), latest_inserts_df, [self.link], "left"
        )
        applicable_deltas_df = deltas_df.filter(
            f"inserted IS NULL OR inserted < {order_key}"
        )
        return self.tally(parents_df, applicable_deltas_df).selectExpr(
            *self.parent.columns
        )

    def tally(
        self, parents_df: DataFrame, deltas_df: DataFrame, undo: bool = False
    ) -> DataFrame:
        """Apply the deltas to each parent's counter, or revert them if ``undo``, adding ``n_joined`` and ``n_left``."""
        counts_df = aggregate(
            deltas_df, [self.link], **_DELTA_COUNT_EXPRS
        ).withColumnRenamed(self.link, self.parent.key)
        joined_df = parents_df.join(counts_df, self.parent.key, "left").fillna(
            0, list(_DELTA_COUNT_EXPRS)
        )
        return derive_columns(
            joined_df,
            **{
                self.counter: f"{self.counter} {'-' if undo else '+'} (n_joined - n_left)"
            },
        )

    def recount(self, parents_df: DataFrame, children_df: DataFrame) -> DataFrame:
        """Add each parent's ``actual`` child count."""
        counts_df = self._sizes(children_df).withColumnRenamed(
            self.link, self.parent.key
        )
        return parents_df.join(counts_df, self.parent.key, "left").fillna(0, ["actual"])

    def daily_history(
        self, children_df: DataFrame, child_changes_df: DataFrame
    ) -> DataFrame:
        """Compute end-of-day ``members`` per parent key and day with a delta, working back from the current count."""
        daily_df = aggregate(
            derive_columns(moves(child_changes_df, self.link), day="date(change_time)"),
            [self.link, "day"],
            **_DELTA_COUNT_EXPRS,
        )
        # Each parent has at most one row per day after aggregation, so a plain window is safe from skew.
        later_days_window = f"OVER (PARTITION BY {self.link} ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return daily_df.join(self._sizes(children_df), self.link, "left").selectExpr(
            self.link,
            "day",
            *_DELTA_COUNT_EXPRS,
            f"nvl(actual, 0) - nvl(sum(n_joined - n_left) {later_days_window}, 0) AS members",
        )

    def _sizes(self, children_df: DataFrame) -> DataFrame:
        return aggregate(children_df, [self.link], actual="count(*)")
