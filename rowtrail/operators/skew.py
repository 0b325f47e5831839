"""Hot-key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Most
joins here have an aggregate on one side, so their hot keys are salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.sources.scratch import Intermediate

HOT_KEY_SETTING = "spark.rowtrail.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_INLINE_KEYS = 1_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_SPLITS = 65_536
_SAMPLES_PER_HOT_KEY = 100
_BYTES_PER_ROW = 10
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_SPLIT = 4
_SPLITS_PER_THRESHOLD = 4
# Unlike a random number, this is deterministic across task retries. The partition ID spreads out duplicate rows.
_ROW_HASH = "xxhash64(spark_partition_id(), *)"


@dataclass(frozen=True)
class HotKeys:
    """Keys above the hot-key threshold: estimated row counts by 64-bit hash (``sizes``) and their total (``n_rows``).

    Small key sets are stored in a dict and inlined into expressions; larger ones are joined as a lookup table.
    The estimates only affect how work is distributed, never the result.
    """

    sizes: dict[int, int] | DataFrame | None = None
    n_keys: int = 0
    n_rows: int = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], weight: int = 1) -> HotKeys:
        """Detect hot keys by sampling ``rows``, which should be cheap to scan. Each row counts ``weight`` times."""
        threshold = get_hot_key_threshold(rows.sparkSession) / weight
        if estimated_bytes(rows) <= threshold * _BYTES_PER_ROW:
            return cls()
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        sample = rows.selectExpr(f"{_key_hash(keys)} AS hash").sample(fraction, seed=0)
        counts = aggregate(sample, ["hash"], n="count(*)").filter(
            f"n > {threshold * fraction}"
        )
        sizes = counts.selectExpr("hash", f"ceil(n * {weight / fraction}D) AS n_rows")
        top_sizes = dict(
            sizes.orderBy(desc("n_rows")).limit(MAX_INLINE_KEYS + 1).collect()
        )
        if len(top_sizes) <= MAX_INLINE_KEYS:
            return cls(top_sizes, len(top_sizes), sum(top_sizes.values()))
        materialized = Intermediate(sizes, n_keys="count(*)", n_rows="sum(n_rows)")
        return cls(materialized.rows, **materialized.totals)

    def __bool__(self) -> bool:
        return self.n_keys > 0

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (rows with non-hot keys, rows with hot keys)."""
        if not self:
            return rows, rows.limit(0)
        sized = self.with_sizes(rows, keys)
        return tuple(
            sized.filter(f"_hot_rows IS {null_check}").drop("_hot_rows")
            for null_check in ("NULL", "NOT NULL")
        )

    def with_sizes(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_hot_rows``: the approximate row count of the row's key if it is hot, otherwise null.

        When ``sizes`` is a table, only the largest entries (at most `MAX_BROADCAST_KEYS`) are broadcast. Each
        remaining key has too small a fraction of the rows to overload a task, so those use a regular join.
        """
        if isinstance(self.sizes, dict):
            buckets: dict[int, list[str]] = {}
            for key_hash, size in self.sizes.items():
                buckets.setdefault(1 << size.bit_length(), []).append(f"{key_hash}L")
            cases = (
                f"WHEN {_key_hash(keys)} IN ({', '.join(hashes)}) THEN {size}L"
                for size, hashes in buckets.items()
            )
            return derive_columns(rows, _hot_rows=f"CASE {' '.join(cases)} END")
        if self.n_keys <= MAX_BROADCAST_KEYS:
            return _look_up(rows, _key_hash(keys), broadcast(self.sizes), "_hot_rows")
        is_large = f"n_rows > {self.n_rows / MAX_BROADCAST_KEYS}"
        rows = _look_up(
            rows, _key_hash(keys), broadcast(self.sizes.filter(is_large)), "_large"
        )
        salted_lookup_hash = f"if(_large IS NULL, {_key_hash(keys)}, {_ROW_HASH})"
        rows = _look_up(
            rows, salted_lookup_hash, self.sizes.filter(f"NOT {is_large}"), "_hot_rows"
        )
        return derive_columns(rows, _hot_rows="nvl(_large, _hot_rows)").drop("_large")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_split_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for ``n_rows`` hot rows: at least two, at most one per shuffle partition."""
    target_splits = math.ceil(
        _SPLITS_PER_THRESHOLD * n_rows / get_hot_key_threshold(spark)
    )
    return max(2, min(target_splits, shuffle_partitions(spark), MAX_SPLITS))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which ``rows`` may have hot keys.

    Only the hot keys are salted, and only their rows in ``other`` are replicated for each salt. Pass
    ``hot`` if it is already known or can be computed from a cheaper source than ``rows``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched rows")
    rows, other, salt_cols = _salt_join_inputs(
        rows, other, on, HotKeys.of(rows, on) if hot is None else hot, "_salt"
    )
    return rows.join(other, [*on, *salt_cols], how).drop(*salt_cols)


def fan_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    hot: HotKeys | None = None,
    other_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner `skew_join` in which both sides may have hot keys."""
    hot = HotKeys.of(rows, on) if hot is None else hot
    other_hot = HotKeys.of(other, on) if other_hot is None else other_hot
    rows, other, salt_cols = _salt_join_inputs(rows, other, on, hot, "_salt")
    other, rows, other_salt_cols = _salt_join_inputs(
        other, rows, on, other_hot, "_other_salt"
    )
    join_keys = [*on, *salt_cols, *other_salt_cols]
    if other_salt_cols:
        # Even if Spark broadcasts ``other``, the few rows with high fan-out must be spread across partitions.
        rows = rows.repartition(shuffle_partitions(rows.sparkSession), *join_keys)
    return rows.join(other, join_keys).drop(*salt_cols, *other_salt_cols)


def flag_members(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a non-null ``flag`` column: whether the row has a match in ``members``, joining on ``members.columns``."""
    joined = skew_join(
        rows,
        derive_columns(members.distinct(), **{flag: "true"}),
        members.columns,
        "left",
    )
    return joined.selectExpr(*rows.columns, f"{flag} IS NOT NULL AS {flag}")


def _salt_join_inputs(
    rows: DataFrame, other: DataFrame, on: Sequence[str], hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return ``rows`` with one salt per row, ``other`` replicated per salt of its key, and the added join columns."""
    if not hot:
        return rows, other, []
    spark = rows.sparkSession
    n_splits = (
        f"ceil({_SPLITS_PER_THRESHOLD} * _hot_rows / {get_hot_key_threshold(spark)})"
    )
    n_salts = f"nvl2(_hot_rows, {_SALTS_PER_SPLIT} * int(least({n_splits}, {get_split_count(spark, hot.n_rows)})), 1)"
    salted = derive_columns(
        hot.with_sizes(rows, on), **{salt_col: f"int(pmod({_ROW_HASH}, {n_salts}))"}
    )
    key_types = dict(rows.dtypes)
    other_cast = derive_columns(
        other, **{key: f"CAST({key} AS {key_types[key]})" for key in on}
    )
    replicated = hot.with_sizes(other_cast, on).selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS {salt_col}"
    )
    return salted.drop("_hot_rows"), replicated.drop("_hot_rows"), [salt_col]


def _look_up(rows: DataFrame, key_hash: str, sizes: DataFrame, name: str) -> DataFrame:
    return (
        derive_columns(rows, _hash=key_hash)
        .join(sizes.toDF("_hash", name), "_hash", "left")
        .drop("_hash")
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
