"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from playtide.operators.series import MAX_ROWS_PER_TASK_CONF
from playtide.session import create_session_builder
from tests.support import awkward
from tests.support.spark import settings

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR on which whole queries are checked",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("playtide-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture
def tiny_tasks(spark):
    """Force large-table code paths on small data: split series, many tasks, tiny Arrow batches."""
    with settings(
        spark,
        {
            MAX_ROWS_PER_TASK_CONF: 40,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample dataset path, or the edge-case dataset path with ``tiny_tasks`` on."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
