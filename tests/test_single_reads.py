"""Test that jobs with a quarantine output scan their raw input once rather than once per output."""

import io

import pytest
from pyspark.sql.functions import udf

from hitparade.jobs import files, ingest
from hitparade.jobs.live import LiveTopUrls
from hitparade.sources.topics import ACCESS_TOPIC, FolderTopic
from hitparade.streaming.runner import await_queries
from tests.building import BASE_TIME_MS, add_parquet_file, timestamp_at, lines

LOG_LINES = [
    f"ip {BASE_TIME_MS} /a",
    f"ip {BASE_TIME_MS + 400_000} /b",
    "unreadable",
    "unreadable",
]


@pytest.fixture
def counted(spark):
    """Yield a DataFrame wrapper that counts row reads, and assert one read per row at teardown."""
    read_count = spark.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    yield lambda df: df.filter(count_read_udf())
    assert read_count.value == len(LOG_LINES)


@pytest.mark.parametrize(
    "start",
    [
        ingest.start_topic_ingest,
        lambda stream, job_dir: LiveTopUrls(job_dir).start(stream, None),
    ],
)
def test_topic_jobs_read_input_once_across_restarts(spark, tmp_path, counted, start):
    for offset, line in enumerate(LOG_LINES):
        message = (ACCESS_TOPIC, 0, offset, None, line.encode(), timestamp_at(0))
        add_parquet_file(tmp_path / "topic", "topic_messages", [message])
    for _ in range(2):
        await_queries(
            *start(
                counted(FolderTopic(spark, f"{tmp_path}/topic").stream()),
                f"{tmp_path}/job",
            )
        )
    assert spark.read.parquet(f"{tmp_path}/job/quarantine").count() == 2


def test_file_report_reads_input_once(spark, tmp_path, counted, monkeypatch):
    monkeypatch.setattr(
        files, "read_lines", lambda *_: counted(lines(spark, *LOG_LINES))
    )
    files.report_log_files(spark, "logs", quarantine=str(tmp_path), out=io.StringIO())
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_incremental_ranking_reads_input_once(spark, tmp_path, counted):
    files.IncrementalTopUrls(str(tmp_path)).absorb(counted(lines(spark, *LOG_LINES)), 0)


def test_extended_log_load_reads_input_once(spark, tmp_path, counted):
    assert (
        ingest.load_extended_logs(
            counted(lines(spark, *LOG_LINES)), str(tmp_path)
        ).count()
        == 4
    )
