"""Helpers for running vectorized code in Spark tasks, using small slices to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtrail.llm.arrays import flag_run_starts, value_offsets
from rowtrail.operators.frames import temp_column_name
from rowtrail.sources.shipping import ship_library

SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def add_computed_columns(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.Array], Sequence],
    input_col: Column | None = None,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col`` (default: the sanitized text).

    Only ``input_col`` is sent to the Python workers. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(value_offsets(batch), slice_size):
                yield _to_record_batch(
                    func(batch[row_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and run it twice.
    compute_udf = compute_columns.asNondeterministic()
    temp_col = temp_column_name()
    computed_df = df.withColumn(
        temp_col, compute_udf(sanitize_text() if input_col is None else input_col)
    )
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in return_type.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``func`` with `mapInArrow`, casting the columns it yields (arrays or lists) to ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    key: str,
    schema: str,
    func: Callable[..., Sequence],
    df: DataFrame,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` with `applyInArrow` to the groups of one DataFrame or the cogroups of two.

    The caller is responsible for bounding group size.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_func(*groups: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(*groups), arrow_schema)])

    if other_df is None:
        return df.groupBy(key).applyInArrow(lambda group: apply_func(group), schema)
    return (
        df.groupBy(key)
        .cogroup(other_df.groupBy(key))
        .applyInArrow(lambda left, right: apply_func(left, right), schema)
    )


@contextmanager
def small_batches(spark: SparkSession, size: int = SLICE_BYTES) -> Iterator[None]:
    """Flush Arrow batches to Python once they reach ``size`` bytes, for actions run inside this context.

    The executor and its Python worker hold several off-heap copies of a batch, and the worker retains that memory.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, previous_limit)


def iter_row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose values start in the same chunk of ``size``. Values are never split."""
    boundaries = [
        *np.flatnonzero(flag_run_starts(offsets[:-1] // size)).tolist(),
        len(offsets) - 1,
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that equal integer ``keys`` share a batch. Yield each batch with its group offsets."""
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_arrays = [
            array
            for key in keys
            for array in (rows[key].fill_null(0), rows[key].is_null())
        ]
        group_starts = np.flatnonzero(
            flag_run_starts(
                *(array.to_numpy(zero_copy_only=False) for array in key_arrays)
            )
        )
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], group_starts
        pending_group = rows[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows for model fitting, selected deterministically by hashing ``key``."""
    hash_bucket = pmod(xxhash64(key), lit(max(1, df.count())))
    return (
        df.where(hash_bucket < max_rows)
        .distinct()
        .orderBy(xxhash64(key), *df.columns)
        .limit(max_rows)
    )


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
