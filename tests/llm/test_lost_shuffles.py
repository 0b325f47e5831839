"""Tests that job results are unchanged when shuffle output is repeatedly lost, as happens on executor failure."""

import pytest

from rowtrail.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name", ["substring_dedup", "near_duplicates", "token_files", "chat_digests"]
)
def test_job_recovers_from_lost_shuffle_output(spark, request, sample_dir, name):
    job = getattr(queries, name)
    expected = to_multiset(job(spark, sample_dir))
    assert (
        to_multiset(job(request.getfixturevalue("unreliable_spark"), sample_dir))
        == expected
    )
