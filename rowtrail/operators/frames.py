"""DataFrame helpers shared across operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from rowtrail.model import TableSpec


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single row with no columns, for selecting literals without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"column_{uuid.uuid4().hex}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{agg_expr} AS `{name}`") for name, agg_expr in agg_exprs.items())
    )


def derive_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the original values."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the last row for each key, plus any additional aggregates over all of that key's rows.

    Uses an aggregate instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _select_row_per_key("max_by", rows, keys, order_by, agg_exprs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the first row for each key; see `last_per_key`."""
    return _select_row_per_key("min_by", rows, keys, order_by, agg_exprs)


def fill_missing_counts(counts_df: DataFrame, **dimensions: Sequence[str]) -> DataFrame:
    """Return one row per combination of dimension values, filling missing counts with zero."""
    grid_df = single_row_df(counts_df.sparkSession)
    for column, values in dimensions.items():
        grid_df = grid_df.withColumn(column, explode(lit(list(values))))
    return grid_df.join(counts_df, list(dimensions), "left").fillna(0)


def max_value(*dfs: DataFrame) -> int:
    """Return the maximum value across single-column DataFrames, or 0 if they have no non-null values."""
    values_df = reduce(DataFrame.union, dfs).toDF("value")
    return values_df.selectExpr("nvl(max(value), 0)").collect()[0][0]


def stack_tables(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union tables into one DataFrame with ``table_name``, the key as ``row_id``, then all other columns."""
    return union_all(
        df.selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.key} AS row_id", "*"
        ).drop(spec.key)
        for spec, df in tables.items()
    )


def pack_tables(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Like `stack_tables`, but nest each table's value columns in a struct named after the table."""
    return stack_tables(
        {
            spec: df.selectExpr(
                spec.key,
                f"struct({', '.join(f.name for f in spec.value_fields)}) AS {spec.name}",
            )
            for spec, df in tables.items()
        }
    )


def unpack_tables(
    packed_df: DataFrame, specs: Iterable[TableSpec], *extra_columns: str
) -> dict[TableSpec, DataFrame]:
    """Split the output of `pack_tables` back into tables, placing ``extra_columns`` after the key."""
    return {
        spec: packed_df.filter(f"table_name = '{spec.name}'").selectExpr(
            f"row_id AS {spec.key}", *extra_columns, f"{spec.name}.*"
        )
        for spec in specs
    }


def _select_row_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    selected_df = aggregate(
        rows,
        keys,
        _row=f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)}))",
        **agg_exprs,
    )
    return selected_df.selectExpr(*keys, "_row.*", *agg_exprs)
