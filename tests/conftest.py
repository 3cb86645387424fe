"""Fixtures shared by all tests."""

import os
from functools import cache, partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbcast.session import STARTUP_SETTINGS
from curbcast.sources.layers import Lake
from curbcast.sources.results import ResultStore
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import SQL, run_together


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables with the same schemas as the edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    """Data directory, parametrized over the edge-case and sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_results(spark):
    """A cached function that maps a data directory to result futures for all queries with reference SQL."""
    return cache(partial(run_together, spark, SQL))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, tmp_path / "results")
