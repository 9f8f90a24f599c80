import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfline.operators.ordering import MIN_SLICE_ROWS_SETTING
from shelfline.session import build_session
from tests.support.odd_shop import make_edge_case_shop
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, so startup time matters more than throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Small enough that skewed groups in the test data are split into slices.
        MIN_SLICE_ROWS_SETTING: "4",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def start_ahead(spark, request):
    """Run the jobs of a module's parametrized tests concurrently; one job leaves most cores idle.

    Takes a function that maps a test's parameters to ``(callable, *args)`` and returns a future
    for each test.
    """
    # PySpark initializes foreachBatch support on first use, which is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    tests = [
        t
        for t in request.session.items
        if t.module is request.module and hasattr(t, "callspec")
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield lambda make_job: {
        test: pool.submit(*make_job(**test.callspec.params)) for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_shop())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)
