import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpus import EDGE_CASE_ROWS, write_documents, stored

# The first call loads libraries and builds tables, so its timing is not representative.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def mixed_rows(sample_dir):
    """Return the sample documents plus the edge-case rows."""
    return [*stored(sample_dir, "documents", "doc_id", "text"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="session")
def mixed_dir(mixed_rows, tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("corpus"), mixed_rows)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("corpus"), [])


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to seven rows so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
