"""Helpers for running catalog queries in tests."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from hitparade.plans.catalog import all_queries


def parametrize_query(query: str, *datasets: str):
    """Parametrize a test to receive the ``result`` of ``query`` on each named dataset."""
    return pytest.mark.parametrize(
        ("query", "data"), [(query, name) for name in datasets]
    )


class Results:
    """Cache of query results. Queries run concurrently because Spark is mostly idle on small data.

    Each query runs in its own session to isolate its configuration.
    """

    def __init__(
        self, spark: SparkSession, data_dirs: dict[str, str], max_workers: int = 5
    ) -> None:
        self._spark = spark
        self._data_dirs = data_dirs
        self._queries = all_queries()
        self._pool = ThreadPoolExecutor(max_workers)
        self._started: dict[tuple[str, str], Future] = {}

    def __enter__(self) -> "Results":
        return self

    def __exit__(self, *error) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start(self, query: str, dataset: str) -> Future:
        if (query, dataset) not in self._started:
            self._started[query, dataset] = self._pool.submit(self._run, query, dataset)
        return self._started[query, dataset]

    def of(self, query: str, dataset: str) -> pa.Table:
        return self.start(query, dataset).result()

    def _run(self, query: str, dataset: str) -> pa.Table:
        return self._queries[query](
            self._spark.newSession(), self._data_dirs[dataset]
        ).toArrow()
