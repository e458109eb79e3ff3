"""Tests for the streaming job: restarts, late data, malformed messages and index failures."""

import io
from dataclasses import replace

import pytest

from hitparade.functions.times import MINUTE
from hitparade.jobs import live
from hitparade.jobs.live import LiveTopUrls
from hitparade.sources.search_index import FolderIndex
from hitparade.sources.topics import ACCESS_TOPIC, FolderTopic
from hitparade.streaming.runner import await_queries
from tests.building import (
    BASE_TIME_MS,
    add_parquet_file,
    timestamp_at,
    collect_sorted,
    us,
)


class TopicHarness:
    """Publishes messages to a test topic and runs a job on the unprocessed ones."""

    def __init__(self, spark, topic_dir):
        self._folder = topic_dir
        self._sent = 0
        self.topic = FolderTopic(spark, str(topic_dir))

    def send(self, *values):
        offset_value_pairs = enumerate(values, self._sent)
        rows = [
            (ACCESS_TOPIC, 0, offset, None, value, timestamp_at(0))
            for offset, value in offset_value_pairs
        ]
        add_parquet_file(self._folder, "topic_messages", rows)
        self._sent += len(values)

    def run(self, job, *values):
        if values:
            self.send(*values)
        await_queries(*job.start(self.topic.stream(), every=None))


def line(offset_ms: int, url: str) -> bytes:
    return f"10.0.0.1 {BASE_TIME_MS + offset_ms} {url}".encode()


@pytest.fixture
def feed(spark, tmp_path):
    return TopicHarness(spark, tmp_path / "topic")


def test_windows_emit_once_and_late_events_count_only_in_open_windows(
    spark, tmp_path, feed
):
    index = FolderIndex(spark, str(tmp_path / "index"))
    job = LiveTopUrls(str(tmp_path / "job"), index=index, out=io.StringIO())

    feed.run(
        job,
        line(1000, "/a"),
        line(2000, "/a"),
        line(3000, "/b"),
        line(304_999, "/c"),
        None,
    )
    assert job.out.getvalue() == ""

    feed.run(job, line(299_000, "/b"), line(305_000, "/c"), b"unreadable")
    report = "时间：2024-01-01 00:05:00.0\nNO1: URL=/b 访问量=2\nNO2: URL=/a 访问量=2\n"
    assert job.out.getvalue() == report + "\n"
    first_end = BASE_TIME_MS + 5 * MINUTE
    document = ("url_hours_count", str(first_end), "url", report, us(5 * MINUTE))
    assert collect_sorted(index.read()) == [document]

    feed.run(job, line(4000, "/late"), line(605_000, "/d"))
    feed.run(job)
    second_end = BASE_TIME_MS + 10 * MINUTE
    assert collect_sorted(job.rankings(spark)) == [
        *[(first_end, 1, "/b", 2, 2), (first_end, 2, "/a", 2, 2)],
        *[
            (second_end, 1, "/c", 2, 3),
            (second_end, 2, "/b", 2, 3),
            (second_end, 3, "/a", 2, 3),
        ],
        (second_end, 4, "/late", 1, 3),
    ]
    assert index.read().count() == job.out.getvalue().count("时间") == 2
    assert collect_sorted(spark.read.parquet(f"{job.folder}/quarantine")) == [
        (ACCESS_TOPIC, 0, 4, None, "missing_line"),
        (ACCESS_TOPIC, 0, 7, b"unreadable", "too_few_fields"),
    ]


def test_batch_that_fails_after_write_is_replayed_without_duplicates(
    spark, tmp_path, feed
):
    index = FolderIndex(spark, str(tmp_path / "index"))

    class FailAfterUpsertIndex:
        def upsert(self, documents_df):
            index.upsert(documents_df)
            raise ConnectionError("no answer from the index")

    job = LiveTopUrls(
        str(tmp_path / "job"), strict=True, index=FailAfterUpsertIndex(), echo=False
    )
    with pytest.raises(Exception, match="no answer from the index"):
        feed.run(job, line(0, "/a"), line(305_000, "/b"))
    feed.run(replace(job, index=index))
    assert index.read().count() == job.rankings(spark).count() == 1


def test_strict_mode_fails_on_malformed_message(tmp_path, feed):
    with pytest.raises(Exception, match="unreadable log line"):
        feed.run(
            LiveTopUrls(str(tmp_path / "job"), strict=True), line(0, "/a"), b"cut off"
        )


def test_max_ahead_prevents_future_timestamps_from_advancing_watermark(
    spark, tmp_path, feed
):
    job = LiveTopUrls(str(tmp_path / "job"), max_ahead=MINUTE)
    feed.run(job, line(MINUTE, "/a"), line(9000 * MINUTE, "/b"))
    assert job.rankings(spark).isEmpty()
    quarantine_df = spark.read.parquet(f"{job.folder}/quarantine")
    assert collect_sorted(quarantine_df.select("msg_offset", "reason")) == [
        (1, "bad_timestamp")
    ]


def test_running_job_processes_new_messages(spark, tmp_path, feed):
    job = LiveTopUrls(str(tmp_path / "job"), strict=True, echo=False)
    [query] = job.start(feed.topic.stream(), every=100)
    try:
        feed.send(line(0, "/a"), line(305_000, "/b"))
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.rankings(spark)) == [
        (BASE_TIME_MS + 5 * MINUTE, 1, "/a", 1, 1)
    ]


@pytest.mark.parametrize("strict", [True, False])
def test_long_tail_urls_are_pruned_before_ranking(
    spark, tmp_path, feed, monkeypatch, strict
):
    row_counts, original_top_n = [], live.top_n
    monkeypatch.setattr(
        live,
        "top_n",
        lambda df, n: row_counts.append(df.count()) or original_top_n(df, n),
    )
    job = LiveTopUrls(str(tmp_path / "job"), n=2, strict=strict, echo=False)
    feed.run(
        job, *(line(0, f"/{n}") for n in [0, *range(100)]), line(120 * MINUTE, "/open")
    )
    assert sum(row_counts) == 24
    assert collect_sorted(job.rankings(spark)) == [
        (BASE_TIME_MS + n * 5 * MINUTE, *entry, 1)
        for n in range(1, 13)
        for entry in [(1, "/0", 2), (2, "/99", 1)]
    ]
