"""Check that job results are unaffected by repeated shuffle output loss, as caused by executor failures."""

import pytest

from rowtrail.examples import get_configured_jobs
from rowtrail.plans.expected import expected_sql
from tests.support import to_multiset, run_sql


@pytest.mark.parametrize(
    "name", ["log_student_changes", "row_version_history", "dependency_components"]
)
def test_job_recovers_from_lost_shuffle_output(unreliable_spark, sample_dir, name):
    assert to_multiset(
        get_configured_jobs()[name](unreliable_spark, sample_dir)
    ) == to_multiset(run_sql(sample_dir, expected_sql(name))[1])
