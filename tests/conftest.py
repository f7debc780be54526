import os
from pathlib import Path

import pytest

from tablewright.session import build_session
from tests import awkward
from tests.support import settings, write_tables

# Make small inputs use the same execution paths as large ones: multiple partitions and no broadcast joins.
LARGE_SCALE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Use a time zone with daylight saving to expose values that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables. Set `TEST_SCALE` to use a different subdirectory of `TEST_DATA_DIR`."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), sample_dir, awkward.tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample and edge-case tables. The edge-case tables run with the large-scale settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
