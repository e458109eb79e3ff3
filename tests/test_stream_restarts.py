"""Test state recovery in streaming jobs. Each input batch is processed in a separate run."""

import pytest

from hitparade.functions.times import HOUR, MINUTE, SECOND, Windows
from hitparade.jobs import monitors
from hitparade.jobs.totals import HeavyHitterUrls, RunningTotals
from hitparade.sources.tables import SCHEMAS, stream_parquet
from hitparade.streaming import runner
from hitparade.streaming.runner import await_queries, start_appending
from hitparade.streaming.windows import sessionize_visits, error_alerts
from tests.building import (
    BASE_TIME_MS,
    add_parquet_file,
    timestamp_at,
    make_event,
    make_df,
    collect_sorted,
    us,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source directory and returns a stream over it."""

    def append_rows(rows, table="log_events"):
        add_parquet_file(tmp_path / "inbox", table, rows)
        return stream_parquet(spark, str(tmp_path / "inbox"), SCHEMAS[table])

    return append_rows


def test_end_of_input_flushes_last_window_exactly_once(spark, folder, deliver):
    job = monitors.BoundedCounts(folder)
    stream = deliver([make_event(0, "/a"), make_event(HOUR + 5 * SECOND, "")])
    await_queries(job.start(stream))
    assert collect_sorted(job.counts(spark)) == [(BASE_TIME_MS + HOUR, "/a", 1)]
    job.run_to_end(stream)
    job.run_to_end(stream)
    assert collect_sorted(job.counts(spark)) == [
        (BASE_TIME_MS + HOUR, "/a", 1),
        (BASE_TIME_MS + 2 * HOUR, "", 1),
    ]


@pytest.mark.parametrize("is_local", [True, False])
def test_redelivered_event_is_deduplicated_and_evicted_when_window_closes(
    spark, folder, deliver, monkeypatch, is_local
):
    monkeypatch.setattr(runner, "is_local", lambda _: is_local)
    job = monitors.DeduplicatedCounts(folder)
    await_queries(
        job.start(
            deliver([make_event(0, event_id=1), make_event(30 * MINUTE, event_id=2)])
        )
    )
    query = job.start(
        deliver(
            [make_event(0, event_id=1, received=HOUR), make_event(2 * HOUR, event_id=3)]
        )
    )
    await_queries(query)
    assert collect_sorted(job.counts(spark)) == [(BASE_TIME_MS + HOUR, "/a", 2)]
    state = query.lastProgress.stateOperators[0]
    assert (
        state.numRowsTotal == 1
        and ("rocksdbGetCount" in state.customMetrics) != is_local
    )


def test_partial_counts_are_emitted_and_evicted_when_later_window_arrives(
    spark, folder, deliver
):
    job = monitors.PartialCountRanker(folder)
    first_row = (1, "edge", "/a", BASE_TIME_MS, 2, timestamp_at(0))
    await_queries(job.start(deliver([first_row], "partial_counts")))
    next_batch = [
        first_row,
        (2, "edge", "/a", BASE_TIME_MS - 1, 2, timestamp_at(0)),
        (3, "edge", "/b", BASE_TIME_MS + 1, 9, timestamp_at(0)),
    ]
    query = job.start(deliver(next_batch, "partial_counts"))
    await_queries(query)
    assert collect_sorted(job.rankings(spark)) == [(BASE_TIME_MS, 1, "/a", 4)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_last_ranking_survives_restart_and_is_cleared_by_empty_window(
    spark, folder, deliver
):
    job = monitors.RankingChanges(folder, Windows(10 * MINUTE, 5 * MINUTE), n=1)
    await_queries(
        job.start(deliver([make_event(0, "/a"), make_event(6 * MINUTE, "/a")]))
    )
    await_queries(
        job.start(
            deliver([*[make_event(MINUTE, "/late")] * 3, make_event(HOUR, "/open")])
        )
    )
    changes = [
        ((end - BASE_TIME_MS) // MINUTE, *rest)
        for end, *rest in collect_sorted(job.changes(spark))
    ]
    assert changes == [
        (5, "/a", "entered", 1, 1),
        (10, "/a", "left", 1, 1),
        (10, "/late", "entered", 1, 3),
        (15, "/a", "entered", 1, 1),
        (15, "/late", "left", 1, 3),
        (20, "/a", "left", 1, 1),
    ]


def test_pending_error_matches_successful_retry_after_restart(spark, folder, deliver):
    job = monitors.RetryMatcher(folder)
    expired_error = make_event(0, status="500")
    pending_error = make_event(100 * SECOND, status="503")
    await_queries(
        job.start(deliver([expired_error, make_event(60 * SECOND + 1), pending_error]))
    )
    assert collect_sorted(job.matches(spark)) == [("10.0.0.1", "/a", us(0), None)]
    await_queries(
        job.start(
            deliver(
                [
                    expired_error,
                    pending_error,
                    make_event(160 * SECOND),
                    make_event(HOUR, status="500"),
                ]
            )
        )
    )
    assert [row[2:] for row in collect_sorted(job.matches(spark))] == [
        (us(0), None),
        (us(100 * SECOND), us(160 * SECOND)),
    ]


def test_open_visit_continues_after_restart(spark, folder, deliver):
    watermark_event = make_event(HOUR + 5 * SECOND, ip="10.0.0.2")
    for rows in [make_event(0, "/in")], [
        make_event(30 * MINUTE, "/out"),
        watermark_event,
    ]:
        await_queries(
            start_appending(sessionize_visits(deliver(rows)), folder, "visits")
        )
    visits = collect_sorted(spark.read.parquet(f"{folder}/visits"))
    assert visits == [("10.0.0.1", us(0), us(30 * MINUTE), 2, "/in", "/out")]


def test_errors_spanning_restart_raise_one_alert(spark, folder, deliver):
    error = make_event(0, status="503")
    for rows in [error] * 2, [error, make_event(305 * SECOND)], [error]:
        await_queries(start_appending(error_alerts(deliver(rows)), folder, "alerts"))
    assert collect_sorted(spark.read.parquet(f"{folder}/alerts")) == [
        (BASE_TIME_MS + 5 * MINUTE, "web", 3, 3, 1)
    ]


def test_totals_survive_batch_replay_and_layer_compaction(spark, folder):
    job = RunningTotals(folder, max_layers=2)
    schema = "url STRING, hits BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
    batches = [[("/a", 1, 5, 5), ("/b", 1, 6, 6)], [("/a", 2, 1, 5)], [("/c", 1, 7, 7)]]
    for batch_id in 0, 1, 2, 2:
        job.upsert(make_df(spark, schema, batches[batch_id]), batch_id)
    assert collect_sorted(job.totals(spark)) == [
        ("/a", 2, 1, 5),
        ("/b", 1, 6, 6),
        ("/c", 1, 7, 7),
    ]


def test_heavy_hitters_are_found_when_url_cardinality_exceeds_sketch_capacity(
    spark, folder, deliver
):
    job = HeavyHitterUrls(folder, one_in=20, shards=4)
    for batch_index in range(2):
        urls = (
            [f"/tail/{batch_index}/{i}" for i in range(3705)]
            + ["/heavy"] * 200
            + ["/light"] * 95
        )
        query = job.start(deliver([make_event(0, url) for url in urls]))
        await_queries(query)
    [(url, estimate, total)] = collect_sorted(job.heavy_urls(spark))
    assert (url, total) == ("/heavy", 8000) and abs(estimate - 400) <= 100
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == job.shards and state.numShufflePartitions > 1


def test_restart_fails_when_output_exists_without_checkpoint(tmp_path, folder, deliver):
    (tmp_path / "job/counts").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        monitors.DeduplicatedCounts(folder).start(deliver([make_event(0)]))
