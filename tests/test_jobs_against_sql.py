"""Check that each job with reference SQL matches the SQL result and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from rowtrail.examples import get_configured_jobs
from rowtrail.operators.skew import HOT_KEY_SETTING
from rowtrail.plans.expected import expected_sql
from tests.support import to_multiset, run_sql

JOBS = {name: job for name, job in get_configured_jobs().items() if expected_sql(name)}
UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # Structured Streaming passes each micro-batch as an RDD, so ExistingRDD is allowed there.
    is_streaming = df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    assert not [
        step
        for step in UNSCALABLE_STEPS
        if step in plan and not (is_streaming and step == "ExistingRDD")
    ], plan


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the physical plan of every Parquet write, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(spark, request):
    """Run the selected jobs concurrently and yield the data directory and a future per job.

    For ``awkward_dir``, the skew threshold is lowered so that all keys are treated as hot keys.
    """
    data_dir = request.getfixturevalue(request.param)
    if request.param == "awkward_dir":
        spark.conf.set(HOT_KEY_SETTING, "6")

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        assert_scalable(result_df)
        return result_df.columns, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        job_names = [case["name"] for case in cases if case["runs"] == request.param]
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(data_dir, expected_sql(name))
    assert columns == expected_columns
    assert rows == to_multiset(expected_rows)
