"""Test approximate aggregations against exact results, and anomaly detection on injected anomalies."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from rowtrail.operators.edits import generate_random_rows
from rowtrail.plans.changes.loading import generate_rows
from rowtrail.examples import MARCH, MAY, change_volume_forecast
from rowtrail.plans.reports import activity, estimates
from rowtrail.sources.tables import AUDIT_LOG, SHOP_TABLE_NAMES, STUDENTS_LOG
from tests.support import to_multiset, read_rows, run_sql

KEYED_ENTRIES = f"(SELECT DISTINCT * FROM audit_log WHERE table_name IN {SHOP_TABLE_NAMES} AND pk_value IS NOT NULL)"


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_changed_rows_is_within_five_percent(spark, data_dir):
    _, entries = run_sql(
        data_dir,
        f"SELECT DISTINCT table_name, change_time::DATE, pk_value FROM {KEYED_ENTRIES}",
    )
    rows = estimates.approx_changed_rows(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted({entry[:2] for entry in entries})
    for table, day, daily_count, count_since_day in rows:
        entries_since_day = [
            entry for entry in entries if entry[0] == table and entry[1] >= day
        ]
        assert daily_count == pytest.approx(
            sum(entry[1] == day for entry in entries_since_day), rel=0.05, abs=2
        )
        assert count_since_day == pytest.approx(
            len({entry[2] for entry in entries_since_day}), rel=0.05, abs=2
        )


def test_gap_percentiles_are_observed_values_within_rank_tolerance(any_spark, data_dir):
    prev_time_sql = (
        "lag(change_time) OVER (PARTITION BY table_name, pk_value ORDER BY change_time)"
    )
    gaps_sql = f"SELECT table_name, (epoch_us(change_time) - epoch_us({prev_time_sql})) / 1e6 AS gap FROM {KEYED_ENTRIES}"
    sorted_gaps_sql = f"SELECT table_name, list(gap ORDER BY gap) FROM ({gaps_sql}) WHERE gap IS NOT NULL GROUP BY table_name"
    exact_gaps = dict(run_sql(data_dir, sorted_gaps_sql)[1])
    rows = estimates.approx_change_gaps(any_spark, data_dir).collect()
    assert len(rows) == 3 * len(exact_gaps)
    for table, percentile, n_gaps, seconds in rows:
        ranks = range(
            bisect_left(exact_gaps[table], seconds) + 1,
            bisect_right(exact_gaps[table], seconds) + 1,
        )
        assert n_gaps == len(exact_gaps[table])
        assert (
            min(abs(rank - percentile / 100 * n_gaps) for rank in ranks)
            <= 0.005 * n_gaps + 1
        )


def test_sample_keeps_full_history_for_expected_fraction_of_keys(spark, data_dir):
    entries = set(
        to_multiset(
            row for row in read_rows(data_dir, AUDIT_LOG) if row["pk_value"] is not None
        )
    )
    sample = to_multiset(estimates.audit_sample(spark, data_dir))
    sampled_keys = {entry[1:3] for entry in sample}
    all_keys = {entry[1:3] for entry in entries}
    assert sample == to_multiset(
        entry for entry in entries if entry[1:3] in sampled_keys
    )
    assert abs(len(sampled_keys) - 0.05 * len(all_keys)) <= len(all_keys) ** 0.5 + 2


def test_sample_depends_on_seed_but_not_on_other_log_entries(
    spark, sample_dir, exports
):
    subset = read_rows(sample_dir, AUDIT_LOG)[::2]
    sample = to_multiset(estimates.audit_sample(spark, sample_dir))
    assert to_multiset(
        estimates.audit_sample(spark, exports({AUDIT_LOG: subset}))
    ) == sample & to_multiset(subset)
    assert to_multiset(estimates.audit_sample(spark, sample_dir, seed=43)) != sample


def test_generated_values_are_uniform_and_deterministic(spark, sample_dir):
    df = generate_rows(spark, sample_dir)
    values = dict(df.collect())
    assert sorted(values) == list(range(1, 10_001))
    assert len(set(values.values())) == 10_000 and abs(df.corr("id", "val")) < 0.05
    bucket_counts = to_multiset([(value - 1) // 99_999.9] for value in values.values())
    assert len(bucket_counts) == 10 and all(
        850 <= n <= 1150 for n in bucket_counts.values()
    )
    assert (
        dict(generate_random_rows(spark, 77, 1, 1e6, seed=42).collect()).items()
        <= values.items()
    )


def test_forecast_is_no_worse_than_mean_baseline_on_holdout(spark, medium_dir):
    counts_sql = "SELECT table_name, date_trunc('hour', change_time), count(DISTINCT audit_id) FROM audit_log GROUP BY ALL"
    actual_counts = {
        (table, hour): n for table, hour, n in run_sql(medium_dir, counts_sql)[1]
    }
    rows = change_volume_forecast(spark, medium_dir).collect()
    assert len(rows) == 3 * 31 * 24

    def predict_baseline(row):
        weekly_hours = [row.hour_start - timedelta(weeks=n) for n in range(14)]
        training_counts = [
            actual_counts.get((row.table_name, hour), 0)
            for hour in weekly_hours
            if MARCH <= hour < MAY
        ]
        return sum(training_counts) / len(training_counts)

    for table in SHOP_TABLE_NAMES:
        table_rows = [row for row in rows if row.table_name == table]
        assert all(
            row.actual == actual_counts.get((table, row.hour_start), 0)
            for row in table_rows
        )
        baseline_error = sum(
            abs(row.actual - predict_baseline(row)) for row in table_rows
        )
        assert (
            sum(abs(row.actual - row.expected) for row in table_rows)
            <= baseline_error + 1e-6
        )


def test_forecast_flags_spike_without_training_on_it(spark, sample_dir, exports):
    spike_time = datetime(2025, 5, 14, 3)
    spike_entries = [
        (10**9 + n, "ORDERS", str(n), None, "D", spike_time) for n in range(60)
    ]
    baseline_df = change_volume_forecast(spark, sample_dir)
    spike_df = change_volume_forecast(
        spark, exports({AUDIT_LOG: read_rows(sample_dir, AUDIT_LOG) + spike_entries})
    )
    assert to_multiset(spike_df.drop("actual", "unusual")) == to_multiset(
        baseline_df.drop("actual", "unusual")
    )
    assert to_multiset(
        spike_df.subtract(baseline_df).select("table_name", "hour_start", "unusual")
    ) == to_multiset([("ORDERS", spike_time, True)])


def test_injected_anomalies_rank_first_with_correct_reason(spark, exports):
    rng, entries = random.Random(0), []

    def add_activity(
        user,
        day,
        n_entries=None,
        hours=range(9, 17),
        actions=("UPDATE", "UPDATE", "INSERT"),
    ):
        for _ in range(n_entries or rng.randint(15, 25)):
            entries.append(
                (user, datetime(2025, 4, day, rng.choice(hours)), rng.choice(actions))
            )

    for day in range(1, 29):
        for user in ("BUSY", "NOCTURNAL", "DESTRUCTIVE", None):
            add_activity(user, day)
        add_activity(
            "NIGHTLY_CLEANUP", day, rng.randint(150, 200), hours=[2], actions=["DELETE"]
        )
    add_activity("BUSY", 30, 400)
    add_activity("NOCTURNAL", 30, hours=[2, 3])
    add_activity("DESTRUCTIVE", 30, actions=["DELETE"])
    columns = ("log_id", "user_name", "action_time", "action_type")
    log_rows = [
        dict(zip(columns, (log_id, *entry))) for log_id, entry in enumerate(entries)
    ]

    scores_df = activity.unusual_user_activity(spark, exports({STUDENTS_LOG: log_rows}))
    assert sorted(row.rank for row in scores_df.collect()) == list(range(1, 5 * 28 + 4))
    expected = {"BUSY": "volume", "NOCTURNAL": "hours", "DESTRUCTIVE": "mix"}
    top_df = scores_df.filter("rank <= 3").select("day", "user_name", "reason")
    assert to_multiset(top_df) == to_multiset(
        (date(2025, 4, 30), *anomaly) for anomaly in expected.items()
    )


def test_every_active_day_gets_a_finite_score(spark, data_dir):
    scores_df = activity.unusual_user_activity(spark, data_dir).filter(
        "score BETWEEN 0 AND 1000"
    )
    changes_sql = "students_log WHERE action_type IN ('INSERT', 'UPDATE', 'DELETE')"
    _, expected = run_sql(
        data_dir,
        f"SELECT user_name, action_time::DATE, count(*) FROM {changes_sql} GROUP BY ALL",
    )
    assert to_multiset(
        scores_df.select("user_name", "day", "n_entries")
    ) == to_multiset(expected)
