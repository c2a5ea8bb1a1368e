import os
from pathlib import Path

import pytest
from hypothesis import settings

from wattgale.session import create_session

# Disable Hypothesis deadlines: lazy imports inflate the runtime of each property test's first example.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR to run whole queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession whose time zone deliberately differs from both UTC and the warehouse time zone."""
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "8g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the directory of sample tables used by end-to-end query tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))
