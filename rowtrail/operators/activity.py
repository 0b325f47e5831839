"""User activity metrics and sessionization for change logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtrail.functions.times import floor_time
from rowtrail.operators.changes import ACTIONS
from rowtrail.operators.frames import aggregate, derive_columns


def aggregate_user_activity(
    log_df: DataFrame, key: str, tracked_columns: Mapping[str, str]
) -> DataFrame:
    """Aggregate a typed log by user: operation counts, updates per tracked column and distinct keys (``n_keys``).

    ``tracked_columns`` maps each output metric name to the column whose changes it counts.
    """
    change_conditions = {
        name: f"old_{column} IS DISTINCT FROM new_{column}"
        for name, column in tracked_columns.items()
    }
    conditions = {
        **{
            f"n_{action.lower()}": f"action_type = '{action}'"
            for action in ACTIONS.values()
        },
        **{
            name: f"action_type = 'UPDATE' AND {condition}"
            for name, condition in change_conditions.items()
        },
        "n_unchanged": f"action_type = 'UPDATE' AND NOT ({' OR '.join(change_conditions.values())})",
    }
    changes_df = log_df.filter(col("action_type").isin(*ACTIONS.values()))
    exploded_df = changes_df.selectExpr(
        "*",
        f"posexplode(array_distinct(array(old_{key}, new_{key}))) AS (side, touched)",
    )
    return aggregate(
        exploded_df,
        ["user_name"],
        **{
            name: f"count_if(side = 0 AND {condition})"
            for name, condition in conditions.items()
        },
        n_keys="count(DISTINCT touched)",
        first_time="min(action_time)",
        last_time="max(action_time)",
    )


def sessionize(log_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each user's log entries into sessions, starting a new one after a gap longer than ``max_gap``.

    A user's entries in one time bucket of that length always share a session, so the log is pre-aggregated
    by bucket. Window partitions then scale with the time span rather than the number of entries.
    """
    bucket_seconds = int(max_gap.total_seconds())
    if bucket_seconds < 1:
        raise ValueError("The pause must be at least a second")
    buckets_df = aggregate(
        log_df.withColumn("slot", floor_time("action_time", bucket_seconds)),
        ["user_name", "slot"],
        first_log_id="min_by(log_id, struct(action_time, log_id))",
        started_at="min(action_time)",
        ended_at="max(action_time)",
        n_entries="count(*)",
        n_deletes="count_if(action_type = 'DELETE')",
    )
    user_window = "OVER (PARTITION BY user_name ORDER BY slot)"
    is_new_session = f"started_at - lag(ended_at) {user_window} > make_dt_interval(0, 0, 0, {max_gap.total_seconds()})"
    return aggregate(
        derive_columns(
            derive_columns(buckets_df, opens=is_new_session),
            session=f"count_if(opens) {user_window}",
        ),
        ["user_name", "session"],
        first_log_id="min_by(first_log_id, slot)",
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_entries="sum(n_entries)",
        n_deletes="sum(n_deletes)",
    ).selectExpr(
        "first_log_id", "user_name", "started_at", "ended_at", "n_entries", "n_deletes"
    )
