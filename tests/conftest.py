import os
import threading
from pathlib import Path

import pytest

from rowtrail.operators.skew import HOT_KEY_SETTING
from rowtrail.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny queries gain nothing from the JVM's slow, optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes expressions that treat logged timestamps as local time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["whole keys", "split keys"])
def any_spark(spark, request):
    """Yield the session with default settings, then with keys of more than three rows treated as hot keys."""
    if request.param == "split keys":
        spark.conf.set(HOT_KEY_SETTING, "3")
    yield spark
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture
def unreliable_spark(spark):
    """Yield a session with a low hot-key threshold that loses all shuffle output at increasing intervals."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        interval_seconds = 0.5
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.2

    settings = {
        HOT_KEY_SETTING: "6",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield spark
    stop_event.set()
    thread.join()
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def exports(tmp_path_factory):
    """Return a factory that writes the given tables (all others empty) to a new directory and returns its path."""
    return lambda tables: write_exports(tmp_path_factory.mktemp("exports"), tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
