import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridloom.session import (
    BLOCK_ROWS_KEY,
    BROADCAST_ROWS_KEY,
    build_session,
    overridden,
)
from tests.support.awkward_tables import write_edge_case_tables, write_empty_tables

# Force blocks far shorter than the longest lookback, lookups too large to broadcast, and blocks spanning Arrow batches.
SMALL_LIMIT_SETTINGS = {
    BLOCK_ROWS_KEY: 20,
    BROADCAST_ROWS_KEY: 10,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="comma-separated folders of TEST_DATA_DIR to check the queries on; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "gridloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # The readings include 2024-03-10 02:00, which falls in this time zone's DST gap.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits to exercise the code paths used for very large tables."""
    with overridden(spark, SMALL_LIMIT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    if request.param == "awkward":
        request.getfixturevalue("cramped")
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))
