"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from millrace.session import build_session, session_settings
from tests.awkward_data import write_edge_case_tables
from tests.helpers import TINY_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: its overhead outweighs the speedup for many short test queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, Path(small_dir))
    return str(output_dir)


@pytest.fixture
def tiny_limits(spark):
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """The sample tables with the default limits, then the awkward ones with tiny limits."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("tiny_limits")
    return request.getfixturevalue("awkward_dir")
