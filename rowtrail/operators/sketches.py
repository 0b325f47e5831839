"""Cheap estimates and samples of the shared audit log, for sizing a recovery before running it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowtrail.functions.measures import deterministic_uniform
from rowtrail.operators.audit import AUDIT_ORDER
from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.sequence import last_before, scan

_KEY_COLUMNS = ("table_name", "pk_value")
_HAS_KEY = "pk_value IS NOT NULL"


def changed_rows_per_day(log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct keys per table on each day (``rows_that_day``) and from that day onward (``rows_since``).

    Aggregates the log into one HyperLogLog sketch per table and day, then unions each with those of later days.
    The standard error is about 1.04 / sqrt(2 ** ``precision``).
    """
    entries = derive_columns(log.filter(_HAS_KEY), day="date(change_time)")
    # Hash first so that empty-string keys are counted; the sketch would otherwise skip them.
    daily = aggregate(
        entries,
        ["table_name", "day"],
        keys=f"hll_sketch_agg(xxhash64(pk_value), {precision:d})",
    )
    return daily.selectExpr(
        "table_name",
        "day",
        "hll_sketch_estimate(keys) AS rows_that_day",
        "hll_sketch_estimate(hll_union_agg(keys) OVER (PARTITION BY table_name ORDER BY day DESC)) AS rows_since",
    )


def find_heavy_hitters(log: DataFrame, min_support: float) -> DataFrame:
    """Return the keys that make up at least a ``min_support`` fraction of keyed entries, with their ``n_rows``.

    A fixed-size frequent-items sketch finds the candidates, and a second scan counts only those,
    which avoids shuffling the log by key.
    """
    entries = log.filter(_HAS_KEY).selectExpr(
        *_KEY_COLUMNS, "xxhash64(table_name, pk_value) AS key_hash"
    )
    candidates = entries.freqItems(["key_hash"], min_support / 2).collect()[0][0]
    is_candidate = (
        f"key_hash IN ({', '.join(f'{value}L' for value in candidates) or 'NULL'})"
    )
    keys = entries.selectExpr(
        *(f"if({is_candidate}, {column}, NULL) AS {column}" for column in _KEY_COLUMNS)
    )
    # At most 2 / min_support candidates, plus a single row for all other keys.
    counts = aggregate(keys, _KEY_COLUMNS, n_rows="count(*)")
    summary = counts.selectExpr(
        "sum(n_rows) AS n_entries", "collect_list(struct(*)) AS counts"
    )
    is_heavy_hitter = f"pk_value IS NOT NULL AND n_rows >= {min_support} * n_entries"
    return (
        summary.selectExpr("inline(counts)", "n_entries")
        .filter(is_heavy_hitter)
        .drop("n_entries")
    )


def gap_percentiles(
    log: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate per-table percentiles of the seconds between consecutive log entries for the same key."""
    entries = log.filter(_HAS_KEY).select(*_KEY_COLUMNS, *AUDIT_ORDER)
    lag_spec = {"previous": last_before("change_time")}
    lagged = scan(
        entries, ["pk_value", "table_name"], AUDIT_ORDER, lag_spec, drop_copies=True
    )
    gaps = derive_columns(
        lagged.filter("previous IS NOT NULL"),
        gap="double(CAST(change_time - previous AS DECIMAL(20, 6)))",
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_expr = f"percentile_approx(gap, array({fractions}), {accuracy:d})"
    estimates = aggregate(
        gaps, ["table_name"], n_gaps="count(*)", gap_seconds=percentile_expr
    )
    labeled = estimates.withColumn("percentile", lit(list(percentiles)))
    return labeled.selectExpr(
        "table_name", "n_gaps", "inline(arrays_zip(percentile, gap_seconds))"
    ).select("table_name", "percentile", "n_gaps", "gap_seconds")


def sample_histories(log: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return the full, deduplicated history of a fraction of the keys. Sampling depends only on the seed and key."""
    return (
        log.filter(_HAS_KEY)
        .filter(deterministic_uniform(seed, *_KEY_COLUMNS) < fraction)
        .distinct()
    )
