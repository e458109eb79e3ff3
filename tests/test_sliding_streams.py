"""Test streaming sliding-window counts: state, late events, replays and task sizes."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from hitparade import session
from hitparade.functions.times import HOUR, MINUTE
from hitparade.jobs import monitors
from hitparade.sources.tables import SCHEMAS, stream_parquet
from hitparade.streaming import runner
from hitparade.streaming.windows import closed_counts
from tests.building import BASE_TIME_MS, add_parquet_file, make_event, collect_sorted

SLIDE = 5 * MINUTE


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source directory and returns a stream over it."""

    def append_rows(rows):
        add_parquet_file(tmp_path / "inbox", "log_events", rows)
        return stream_parquet(spark, str(tmp_path / "inbox"), SCHEMAS["log_events"])

    return append_rows


def count_state_store_rows(query) -> int:
    """Wait for a query to finish and return the number of state store rows it updated."""
    runner.await_queries(query)
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    return sum(op.numRowsUpdated for op in state_operators)


def test_ranking_changes_checkpoint_only_open_panes_of_backlog(
    spark, tmp_path, deliver
):
    job = monitors.RankingChanges(str(tmp_path), n=1)
    backlog = [
        *(make_event(0, f"/{n}") for n in range(10)),
        make_event(2 * HOUR, "/open"),
    ]
    assert count_state_store_rows(job.start(deliver(backlog))) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/checkpoints/changes/open_panes/batch-0").count()
        == 1
    )
    assert collect_sorted(job.changes(spark)) == [
        (BASE_TIME_MS + SLIDE, "/9", "entered", 1, 1),
        (BASE_TIME_MS + 13 * SLIDE, "/9", "left", 1, 1),
    ]


def test_url_leaves_ranking_after_restart_at_its_last_window(spark, tmp_path, deliver):
    job = monitors.RankingChanges(str(tmp_path), delay=HOUR)
    for rows in [make_event(0, "/a"), make_event(2 * HOUR, "/b")], [
        make_event(2 * HOUR + SLIDE - 1, "/b")
    ]:
        runner.await_queries(job.start(deliver(rows)))
    assert collect_sorted(job.changes(spark)) == [
        (BASE_TIME_MS + SLIDE, "/a", "entered", 1, 1)
    ]
    runner.await_queries(job.start(deliver([make_event(2 * HOUR + SLIDE, "/b")])))
    assert collect_sorted(job.changes(spark))[1:] == [
        (BASE_TIME_MS + 13 * SLIDE, "/a", "left", 1, 1)
    ]


def test_restart_fails_when_checkpoint_lacks_open_panes(tmp_path, deliver):
    folder = str(tmp_path)
    runner.await_queries(
        runner.start_batches(
            deliver([make_event(0)]), lambda *_: None, folder, "changes"
        )
    )
    with pytest.raises(Exception, match="lacks open panes"):
        runner.await_queries(
            monitors.RankingChanges(folder).start(deliver([make_event(HOUR)]))
        )


def test_late_events_count_in_open_windows_without_per_window_state(
    spark, tmp_path, deliver
):
    rng, expected, watermark = Random(3), Counter(), 0
    for span_ms in HOUR, 3 * HOUR, 2 * HOUR, 4 * HOUR:
        rows = [(rng.randrange(span_ms), f"/{rng.randrange(9)}") for _ in range(80)]
        counts_df = closed_counts(deliver([make_event(*row) for row in rows]))
        assert (
            count_state_store_rows(
                runner.start_appending(counts_df, str(tmp_path), "counts")
            )
            == 0
        )
        for offset_ms, url in rows:
            window_ends = [(offset_ms // SLIDE + n) * SLIDE for n in range(1, 13)]
            expected.update((end, url) for end in window_ends if end > watermark)
        watermark = max(watermark, max(rows)[0] - 5000)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/counts")) == sorted(
        (BASE_TIME_MS + end, url, hits)
        for (end, url), hits in expected.items()
        if end <= watermark
    )


def test_run_retains_last_two_open_pane_snapshots(spark, tmp_path, deliver):
    for n in range(3):
        deliver([make_event(n)])
    reader = spark.readStream.schema(SCHEMAS["log_events"]).option(
        "maxFilesPerTrigger", 1
    )
    counts_df = closed_counts(reader.parquet(f"{tmp_path}/inbox"))
    runner.await_queries(runner.start_appending(counts_df, str(tmp_path), "counts"))
    snapshot_dirs = sorted((tmp_path / "checkpoints/counts/open_panes").glob("batch-*"))
    assert [
        spark.read.parquet(str(folder)).first().hits for folder in snapshot_dirs
    ] == [2, 3]


def test_large_backlog_is_aggregated_across_more_partitions(
    tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 100)
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    counts_df = closed_counts(
        deliver([*(make_event(0, f"/{n}") for n in range(2000)), make_event(2 * HOUR)])
    )
    runner.await_queries(
        runner.start_batches(counts_df, record_partition_sizes, str(tmp_path), "counts")
    )
    assert sum(partition_sizes) == 12 * 2000 and max(partition_sizes) < 12 * 100
