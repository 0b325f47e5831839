"""Anomaly detection on audit logs, to flag accidental or suspicious changes.

Both models first aggregate the log to hourly counts, so their window sizes scale with the time
range rather than the number of entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence, when

from rowtrail.functions.times import floor_time, time_literal
from rowtrail.operators.audit import filter_by_tables
from rowtrail.operators.changes import ACTIONS
from rowtrail.operators.frames import aggregate, derive_columns, single_row_df
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.scratch import materialize

# A count is a burst if it exceeds BURST_FACTOR * baseline + BURST_ALLOWANCE.
BURST_FACTOR = 3
BURST_ALLOWANCE = 10

# Weight of the global prior in each account's baseline, as a pseudo-count of days.
_PRIOR_DAYS = 2
# Shrinkage for low-volume days: the hour and mix scores are halved at this many entries.
_PRIOR_ENTRIES = 5
_MIN_VOLUME_STDDEV = 0.5
_USER_DAY_KEY = ["account", "day"]


def forecast_hourly_volume(
    log: DataFrame,
    table_names: Sequence[str],
    train_from: datetime,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return a shared log's ``actual`` and ``expected`` entry counts per table and hour in [``start``, ``end``).

    The forecast is the mean for the same weekday and hour in [``train_from``, ``start``). Past bursts
    are capped first so that one bulk change does not mask the next. Bounds must be whole hours.
    """
    first_hour = time_literal(train_from)
    last_hour = time_literal(end - timedelta(hours=1))
    entries = filter_by_tables(log, table_names).filter(
        col("change_time").between(first_hour, time_literal(end))
    )
    hourly = entries.select(
        "audit_id", "table_name", floor_time("change_time", 3600).alias("hour_start")
    ).distinct()
    counts = aggregate(hourly, ["table_name", "hour_start"], actual="count(*)")
    time_spine = (
        single_row_df(log.sparkSession)
        .withColumn("table_name", explode(lit(list(table_names))))
        .withColumn(
            "hour_start",
            explode(sequence(first_hour, last_hour, expr("INTERVAL 1 HOUR"))),
        )
    )
    series = time_spine.join(counts, ["table_name", "hour_start"], "left").fillna(0)
    series = series.withColumn(
        "known", when(col("hour_start") < time_literal(start), col("actual"))
    )

    seasonal_window = (
        "OVER (PARTITION BY table_name, weekday(hour_start), hour(hour_start))"
    )
    with_ceiling = derive_columns(
        series,
        ceiling=f"{BURST_FACTOR} * median(known) {seasonal_window} + {BURST_ALLOWANCE}",
    )
    fitted = derive_columns(
        with_ceiling,
        expected=f"nvl(avg(if(known > ceiling, ceiling, known)) {seasonal_window}, 0D)",
    )
    unusual_sql = f"actual > {BURST_FACTOR} * expected + {BURST_ALLOWANCE} AS unusual"
    return fitted.filter("known IS NULL").selectExpr(
        "table_name", "hour_start", "actual", "expected", unusual_sql
    )


def score_daily_anomalies(log: DataFrame) -> DataFrame:
    """Score each user's active days in a typed log against the user's other days, and ``rank`` them.

    ``volume_score`` is the number of standard deviations by which the day's log-scaled volume exceeds
    the baseline. ``hour_score`` and ``mix_score`` are the KL divergence, in bits, of the day's hour and
    action distributions from the baseline. Baselines are leave-one-out and fall back to the global mean
    for accounts with little history. ``score`` is the sum and ``reason`` names its largest component.
    """
    entries = log.filter(col("action_type").isin(*ACTIONS.values())).selectExpr(
        "user_name",
        "date(action_time) AS day",
        "hour(action_time) AS hour",
        "action_type",
    )
    # Null join keys never match, so wrap the user name in a struct to keep the unknown user's days.
    hourly_counts = derive_columns(
        materialize(aggregate(entries, entries.columns, n="count(*)")),
        account="struct(user_name)",
    )
    scored = (
        _compute_volume_scores(hourly_counts)
        .join(_compute_divergences(hourly_counts, "hour", "hour_score"), _USER_DAY_KEY)
        .join(
            _compute_divergences(hourly_counts, "action_type", "mix_score"),
            _USER_DAY_KEY,
        )
    )
    daily_scores = scored.selectExpr(
        "account.user_name",
        "day",
        "n_entries",
        "n_deletes",
        "volume_score",
        "hour_score",
        "mix_score",
        "volume_score + hour_score + mix_score AS score",
        """CASE greatest(volume_score, hour_score, mix_score)
               WHEN volume_score THEN 'volume' WHEN hour_score THEN 'hours' ELSE 'mix' END AS reason""",
    )
    # Floating-point sums can differ across task retries, so materialize them before sorting.
    return number_rows(
        materialize(daily_scores), [desc("score"), "user_name", "day"], "rank"
    )


def _compute_volume_scores(hourly_counts: DataFrame) -> DataFrame:
    delete_count_sql = "sum(if(action_type = 'DELETE', n, 0))"
    daily_counts = derive_columns(
        aggregate(
            hourly_counts, _USER_DAY_KEY, n_entries="sum(n)", n_deletes=delete_count_sql
        ),
        volume="ln(n_entries)",
    )
    mean, mean_square = daily_counts.selectExpr(
        "nvl(avg(volume), 0D)", "nvl(avg(volume * volume), 0D)"
    ).collect()[0]
    baselines = derive_columns(
        daily_counts,
        mean=_smoothed_baseline_sql("volume", f"{mean}D"),
        mean_square=_smoothed_baseline_sql("volume * volume", f"{mean_square}D"),
    )
    stddev_sql = f"sqrt(greatest(mean_square - mean * mean, {_MIN_VOLUME_STDDEV**2}D))"
    score_sql = (
        f"bround(greatest((volume - mean) / {stddev_sql}, 0D), 6) AS volume_score"
    )
    return baselines.selectExpr(*_USER_DAY_KEY, "n_entries", "n_deletes", score_sql)


def _compute_divergences(
    hourly_counts: DataFrame, feature: str, score_column: str
) -> DataFrame:
    # Safe to collect: a feature has at most 24 distinct values.
    totals = dict(aggregate(hourly_counts, [feature], n="sum(n)").collect())
    prior_cases = " ".join(
        f"WHEN {value!r} THEN {n / sum(totals.values())}D"
        for value, n in totals.items()
    )
    counts = aggregate(hourly_counts, [*_USER_DAY_KEY, feature], n="sum(n)")
    shares = derive_columns(counts, share="n / sum(n) OVER (PARTITION BY account, day)")
    expected_sql = _smoothed_baseline_sql(
        "share",
        f"CASE {feature} {prior_cases} END" if totals else "0D",
        feature,
        n_days="sum(share)",
    )
    shrinkage_sql = f"sum(n) / (sum(n) + {_PRIOR_ENTRIES})"
    divergence_sql = f"bround(greatest({shrinkage_sql} * sum(share * log2(share / expected)), 0D), 6)"
    return aggregate(
        derive_columns(shares, expected=expected_sql),
        _USER_DAY_KEY,
        **{score_column: divergence_sql},
    )


def _smoothed_baseline_sql(
    value: str, prior_mean: str, *features: str, n_days: str = "count(*)"
) -> str:
    """Return SQL for the mean of ``value`` over the account's other days, smoothed towards ``prior_mean``."""
    leave_one_out_sum = f"sum({value}) OVER (PARTITION BY {', '.join(['account', *features])}) - {value}"
    return f"({leave_one_out_sum} + {_PRIOR_DAYS} * {prior_mean}) / ({n_days} OVER (PARTITION BY account) - 1 + {_PRIOR_DAYS})"
