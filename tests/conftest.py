"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import samples
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose dates that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The tests run thousands of tiny jobs, so tune for low startup overhead.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to mimic query plans at full scale."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic tables with nulls, duplicates, hot keys and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables())


@pytest.fixture(scope="session")
def taste_dir(tmp_path_factory) -> str:
    """Write synthetic ratings and movies tables with known user preference clusters."""
    tables = {
        "ratings": samples.make_clustered_ratings(),
        "movies": samples.make_clustered_movies(),
    }
    return write_tables(tmp_path_factory.mktemp("tastes"), tables)


@pytest.fixture(scope="session")
def query_runs(request, spark) -> dict[tuple, Future]:
    """Run the queries of all selected tests concurrently, since each leaves most cores idle."""
    markers = (item.get_closest_marker("runs") for item in request.session.items)
    query_specs = dict.fromkeys(marker.args for marker in markers if marker)
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name)
        for _, fixture_name in query_specs
    }

    def run_query(query, fixture_name: str) -> DataFrame:
        return spark.createDataFrame(query(spark, data_dirs[fixture_name]).toArrow())

    with ThreadPoolExecutor(5) as pool:
        return {spec: pool.submit(run_query, *spec) for spec in query_specs}


@pytest.fixture
def result(request, query_runs) -> DataFrame:
    """Return the query result for the test's ``runs(query, data fixture)`` marker."""
    return query_runs[request.node.get_closest_marker("runs").args].result()


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")
