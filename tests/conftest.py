import os

import pytest
from pyspark.sql import SparkSession

from ratewell.operators.slicing import MIN_SLICE_ROWS
from ratewell.session import build_session
from tests import awkward_data

# The suite runs thousands of queries that are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Use tiny slices and Arrow batches so that nearly every row exercises boundary handling.
            MIN_SLICE_ROWS: "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def path(tmp_path) -> str:
    """Return a temporary store path for the test."""
    return str(tmp_path / "store")
