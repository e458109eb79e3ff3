"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

import hitparade
from hitparade.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.running import Results


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.executorEnv.PYTHONPATH": str(Path(hitparade.__file__).parents[1]),
        # Daylight saving time and a half-hour offset expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataFolders(dict):
    """Dataset directories, with paths under ``TEST_DATA_DIR`` resolved lazily."""

    def __missing__(self, size: str) -> str:
        scale = {"small": "sf0.001", "medium": "sf0.01"}[size]
        return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the standard table directories: two provided sizes and an edge-case dataset."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return DataFolders(odd=str(edge_case_dir))


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Concurrently run the predefined queries required by the module's selected tests."""
    with Results(spark, data_dirs) as query_results:
        for item in request.session.items:
            if item.module is request.module and "result" in item.fixturenames:
                query_results.start(
                    item.callspec.params["query"], item.callspec.params["data"]
                )
        yield query_results


@pytest.fixture
def result(results, query, data):
    """Return the result of the test's ``query`` on its ``data`` as an Arrow table."""
    return results.of(query, data)
