"""Test that hot keys are split across tasks, using per-task row counts from Spark's event log."""

import json
import multiprocessing
import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

import pytest

from hitparade.functions.times import DAY, MINUTE
from hitparade.plans.catalog import all_queries
from hitparade.session import build_session
from tests.building import add_parquet_file, make_event

HOT_KEY_ROWS = 30_000

# cache_savings sorts each request together with one expiry row for each of its three TTLs.
ROWS_PER_REQUEST = {"cache_savings": 4}

QUERIES = [
    *["sliding_top10", "rank_in_window", "rank_movement", "per_field_top10"],
    *[
        "distinct_visitor_top10",
        "traffic_rollup",
        "traffic_concentration",
        "url_transitions",
    ],
    *["entry_exit_urls", "burst_ips", "lateness_by_allowance", "stream_visits"],
    *[
        "stream_dedup_counts",
        "stream_retry_matches",
        "classify_bot_ips",
        "url_importance",
    ],
    *[
        "url_depth",
        "predict_next_url",
        "visit_funnel",
        "visitor_retention",
        "cache_savings",
    ],
]


def write_skewed_log(folder: Path) -> None:
    """Write a synthetic log in thirds: a one-minute crawl, duplicates, and many clients on ``/``."""
    rng = random.Random(2)
    rows = [make_event(0, "/copied", "copier", "500")] * HOT_KEY_ROWS
    for i in range(1, HOT_KEY_ROWS + 1):
        rows.append(
            make_event(rng.randrange(MINUTE), f"/trail/{i}", "crawler", event_id=i)
        )
        rows.append(make_event(rng.randrange(DAY), "/", f"client{i // 3}", event_id=-i))
    rng.shuffle(rows)
    for part in range(4):
        add_parquet_file(folder / "log_events.parquet", "log_events", rows[part::4])
    add_parquet_file(folder / "ip_labels.parquet", "ip_labels", [])


def run_with_event_log(folder: Path) -> None:
    """Run the queries with cluster-like settings: many shuffle partitions and no auto-broadcast."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("local[*]", spark_conf) as spark, ThreadPoolExecutor(5) as pool:

        def run_query(name: str) -> None:
            spark.sparkContext.setLocalProperty("query", name)
            result_df = all_queries()[name](spark.newSession(), str(folder))
            result_df.write.format("noop").mode("append").save()

        list(pool.map(run_query, [*QUERIES, "job_maintain_event_table"]))


@pytest.fixture(scope="module")
def task_metrics(tmp_path_factory):
    """Return a (query name, metrics) pair for every task."""
    folder = tmp_path_factory.mktemp("skewed")
    write_skewed_log(folder)
    # Event logging is an application-level setting, so it requires a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder).result()
    query_by_stage, tasks = {}, []
    for entry in map(
        json.loads, next(folder.glob("local-*")).read_bytes().splitlines()
    ):
        if entry["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[entry["Stage Info"]["Stage ID"]] = entry["Properties"].get(
                "query"
            )
        elif entry["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in entry:
            tasks.append((query_by_stage[entry["Stage ID"]], entry["Task Metrics"]))
    return tasks


@pytest.fixture(scope="module")
def largest_task(task_metrics):
    """Return the maximum number of shuffle records read by a single task, per query."""
    max_records = Counter()
    for query, metrics in task_metrics:
        max_records[query] = max(
            max_records[query], metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    return max_records


@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_read_per_task_is_below_half_of_hot_key_rows(largest_task, name):
    assert 0 < largest_task[name] < ROWS_PER_REQUEST.get(name, 1) * HOT_KEY_ROWS / 2


def test_daily_partitions_are_appended_and_compacted_without_in_memory_sort(
    task_metrics,
):
    maintenance_metrics = [
        metrics
        for query, metrics in task_metrics
        if query == "job_maintain_event_table"
    ]
    assert {metrics["Peak Execution Memory"] for metrics in maintenance_metrics} == {0}
