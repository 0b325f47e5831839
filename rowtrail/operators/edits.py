"""Apply single insert, update and delete statements to tables, with no primary key required.

DataFrames are immutable, so each edit returns the new table together with the affected rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit, struct, when

from rowtrail.functions.measures import deterministic_uniform
from rowtrail.operators.frames import single_row_df

# Expressions that convert a row into a delete change record.
DELETE_CHANGE_EXPRS = (
    "'D' AS op",
    "struct(*) AS before",
    "if(false, struct(*), NULL) AS after",
)


class EditResult(NamedTuple):
    """The resulting ``table`` and one change record per affected row, including no-op updates."""

    table: DataFrame
    changes: DataFrame

    def without(self, column: str) -> EditResult:
        """Drop a temporary column used by the edit's condition from the table and the before and after images."""
        images = {image: col(image).dropFields(column) for image in ("before", "after")}
        return EditResult(self.table.drop(column), self.changes.withColumns(images))


def insert(table: DataFrame, new_rows_df: DataFrame) -> EditResult:
    """Append ``new_rows_df``, casting to the table's types and filling missing columns with null."""
    _require_columns(table, new_rows_df.columns)
    input_columns = {column: col(column) for column in new_rows_df.columns}
    inserted_df = new_rows_df.select(
        *(
            input_columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in table.dtypes
        )
    )
    changes_df = inserted_df.selectExpr(
        "'I' AS op", "if(false, struct(*), NULL) AS before", "struct(*) AS after"
    )
    return EditResult(table.unionByName(inserted_df), changes_df)


def insert_row(table: DataFrame, /, **values: Any) -> EditResult:
    """Append one row."""
    return insert(
        table,
        single_row_df(table.sparkSession).withColumns(
            {name: lit(v) for name, v in values.items()}
        ),
    )


def update(
    table: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> EditResult:
    """Update the rows matching ``condition``. All assignments are evaluated against the original values."""
    _require_columns(table, assignments)
    dtypes = dict(table.dtypes)
    cast_values = {
        name: value.cast(dtypes[name]) for name, value in assignments.items()
    }
    after_image = struct(
        *(
            cast_values[name].alias(name) if name in cast_values else name
            for name in table.columns
        )
    )
    changes_df = table.filter(condition).select(
        expr("'U' AS op"), expr("struct(*) AS before"), after_image.alias("after")
    )
    updated_columns = {
        name: when(condition, value).otherwise(col(name))
        for name, value in cast_values.items()
    }
    return EditResult(table.withColumns(updated_columns), changes_df)


def delete(table: DataFrame, condition: Column) -> EditResult:
    """Delete the rows matching ``condition``. Rows for which it evaluates to null are kept."""
    changes_df = table.filter(condition).selectExpr(*DELETE_CHANGE_EXPRS)
    return EditResult(table.filter(~condition.eqNullSafe(True)), changes_df)


def update_by_id(
    table: DataFrame, id_column: str, id_value: Any, /, **values: Any
) -> EditResult:
    """Set ``values`` in every row whose ``id_column`` equals ``id_value``."""
    return update(
        table,
        {name: lit(new_value) for name, new_value in values.items()},
        col(id_column) == id_value,
    )


def delete_by_id(table: DataFrame, id_column: str, id_value: Any) -> EditResult:
    """Delete every row whose ``id_column`` equals ``id_value``."""
    return delete(table, col(id_column) == id_value)


def generate_random_rows(
    spark: SparkSession, n_rows: int, low: float, high: float, seed: int
) -> DataFrame:
    """Generate IDs 1 to ``n_rows``, each with a uniform ``val`` in [``low``, ``high``) determined by seed and ID."""
    if not low < high:
        raise ValueError(f"The range from {low} to {high} is empty")
    value = least(
        deterministic_uniform(seed, "id") * (high - low) + low,
        lit(math.nextafter(high, low)),
    )
    return spark.range(1, n_rows + 1).withColumn("val", value)


def _require_columns(table: DataFrame, columns: Iterable[str]) -> None:
    if missing_columns := sorted(set(columns) - set(table.columns)):
        raise ValueError(f"The table has no column {', '.join(missing_columns)}")
