"""Tests that skew-aware windows, row numbering and salted joins match native Spark and distribute hot keys."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from rowtrail.operators import skew
from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.sequence import (
    fill_missing_keys,
    first_after,
    last_before,
    number_rows,
    scan,
    sum_before,
)
from rowtrail.operators.skew import HotKeys, fan_join, flag_members, skew_join
from tests.support import to_multiset

N_ROWS = 240_000


@pytest.fixture
def small(any_spark):
    return any_spark.range(300).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id DIV 3 END AS key",
        "if(id % 11 = 0, NULL, id % 5) AS time",
        "if(id % 37 = 1, id, NULL) AS rare",
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share the same key and time.

    Auto-broadcast joins and partition coalescing are disabled to mimic a full-scale run.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    ids_df = spark.range(0, N_ROWS, numPartitions=16)
    yield ids_df.selectExpr(
        "id", "if(id % 3 = 0, 1, id + 1) AS key", "if(id % 3 = 0, 0, id) AS time"
    )
    for name in settings:
        spark.conf.unset(name)


def max_partition_share(df):
    """Return the largest fraction of the hot key's rows in any single partition."""
    partition_counts = (
        df.withColumn("task", spark_partition_id())
        .filter("key = 1")
        .groupBy("task")
        .count()
        .collect()
    )
    return max(count for _, count in partition_counts) / sum(
        count for _, count in partition_counts
    )


def test_scan_matches_native_window_functions(small):
    first_stage = {
        "n": sum_before("1"),
        "earlier": last_before("rare"),
        "later": first_after("rare"),
    }
    scanned_df = scan(
        small,
        ["key"],
        ["time", "id"],
        first_stage,
        {"sum_of_earlier": sum_before("earlier")},
    )
    window = "PARTITION BY key ORDER BY time, id ROWS BETWEEN"
    preceding = f"({window} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following = f"({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    native_df = derive_columns(
        small,
        n=f"count(*) OVER {preceding}",
        earlier=f"last(rare, true) OVER {preceding}",
        later=f"first(rare, true) OVER {following}",
    )
    assert to_multiset(scanned_df) == to_multiset(
        derive_columns(
            native_df, sum_of_earlier=f"nvl(sum(earlier) OVER {preceding}, 0)"
        )
    )


def test_scan_deduplicates_rows(small):
    running_count = {"n": sum_before("1")}
    deduplicated_df = scan(
        small.union(small), ["key"], ["time", "id"], running_count, drop_copies=True
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        scan(small, ["key"], ["time", "id"], running_count)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(small, how):
    right_df = small.sparkSession.range(40).selectExpr(
        "int(id % 25) AS key", "id AS payload"
    )
    assert to_multiset(skew_join(small, right_df, ["key"], how)) == to_multiset(
        small.join(right_df, "key", how)
    )


def test_join_with_hot_keys_on_both_sides_matches_native_join(small):
    right_df = small.selectExpr("id % 9 AS key", "id AS payload")
    assert to_multiset(fan_join(small, right_df, ["key"])) == to_multiset(
        small.join(right_df, "key")
    )


def test_salted_join_rejects_join_types_that_preserve_replicated_side(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_membership_flag_is_never_null(small):
    flagged_df = flag_members(
        small, small.select("key").filter("key IS NULL OR key < 10"), "member"
    )
    assert to_multiset(flagged_df) == to_multiset(
        derive_columns(small, member="(key < 10) IS TRUE")
    )


def test_detects_only_hot_keys(skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert (hot_keys.n_keys, hot_keys.n_rows) == (1, pytest.approx(N_ROWS / 3, rel=0.3))
    assert not HotKeys.of(skewed, ["id"])


@pytest.mark.parametrize("broadcast_keys", [skew.MAX_BROADCAST_KEYS, 100])
@pytest.mark.parametrize("any_spark", ["split keys"], indirect=True)
def test_thousands_of_hot_keys_are_all_split(
    any_spark, skewed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = derive_columns(skewed, key="key % 2500")
    joined_df = derive_columns(
        skew_join(df, df.groupBy("key").count(), ["key"]), task="spark_partition_id()"
    )
    distribution_df = aggregate(
        joined_df,
        ["key"],
        n_tasks="count(DISTINCT task)",
        is_whole="count(*) = max(count)",
    )
    assert distribution_df.filter("n_tasks > 1 AND is_whole").count() == 2500
    numbered_df = scan(df, ["key"], ["id"], {"n": sum_before("1")})
    assert (
        derive_columns(
            numbered_df, m="row_number() OVER (PARTITION BY key ORDER BY id)"
        )
        .filter("m != n + 1")
        .isEmpty()
    )


def test_scan_distributes_hot_key_across_partitions(skewed):
    scanned_df = scan(skewed, ["key"], ["time", "id"], {"n": sum_before("1")})
    assert max_partition_share(scanned_df.filter("n >= 0")) < 0.3
    assert scanned_df.filter("n != if(key = 1, id DIV 3, 0)").isEmpty()


def test_join_distributes_hot_key_across_partitions(skewed):
    assert (
        max_partition_share(skew_join(skewed, skewed.groupBy("key").count(), ["key"]))
        < 0.3
    )


def test_join_distributes_duplicate_rows_across_partitions(skewed):
    assert (
        max_partition_share(
            skew_join(skewed.select("key"), skewed.groupBy("key").count(), ["key"])
        )
        <= 0.5
    )


def test_join_distributes_right_side_hot_key_across_partitions(skewed):
    assert (
        max_partition_share(fan_join(skewed.selectExpr("id AS key"), skewed, ["key"]))
        < 0.3
    )


def test_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_df = number_rows(skewed, [desc("id")], "position", after=2**40)
    assert len(numbered_df.inputFiles()) > 4
    assert numbered_df.filter(f"position = {2**40 + N_ROWS} - id").count() == N_ROWS


def test_fill_missing_keys_preserves_existing_keys(spark):
    df = spark.sql(
        "FROM VALUES (1, NULL, true), (2, 5L, true), (3, NULL, false), (4, NULL, true) t(place, id, ok)"
    )
    filled_df = fill_missing_keys(df, "id", ["place"], last_key=9, only="ok")
    assert [row.id for row in filled_df.orderBy("place").collect()] == [10, 5, None, 11]
