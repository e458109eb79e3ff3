"""Test stored tables under replayed, out-of-order and interrupted updates."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error

from hitparade.functions.times import DAY, HOUR, MINUTE
from hitparade.jobs import history
from hitparade.jobs.ingest import MixedLogStore
from hitparade.operators.ranking import RANKING_SCHEMA
from hitparade.sources.appended import append_once, read_appended
from hitparade.sources.folders import Folder
from hitparade.sources.stored import StoredTable
from hitparade.sources.tables import SCHEMAS
from tests.building import BASE_TIME_MS, make_event, events, make_df, collect_sorted, us

DAY_VALUE_SCHEMA = "day BIGINT, value BIGINT"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_failed_update_leaves_table_unchanged(spark, path):
    table = StoredTable(spark, path, DAY_VALUE_SCHEMA, col("day"))
    table.replace([], make_df(spark, DAY_VALUE_SCHEMA, [(1, 10), (2, 20)]), {"step": 1})
    failing_df = table.read(["1"]).withColumn(
        "value", raise_error("lost").cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(["1"], failing_df, {"step": 2})
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(["1"], make_df(spark, DAY_VALUE_SCHEMA, [(2, 21)]))
    reopened = StoredTable(spark, path, DAY_VALUE_SCHEMA, col("day"))
    assert collect_sorted(reopened.read()) == [
        (1, 10),
        (2, 20),
    ] and reopened.progress == {"step": 1}


def test_readers_have_snapshot_isolation_and_stale_writer_is_rejected(spark, path):
    table = StoredTable(spark, path, DAY_VALUE_SCHEMA, col("day"))
    table.replace([], make_df(spark, DAY_VALUE_SCHEMA, [(1, 10), (2, 20), (3, 30)]))
    snapshot_df = table.read()
    stale_writer = StoredTable(spark, path, DAY_VALUE_SCHEMA, col("day"))
    table.replace(["1", "2"], make_df(spark, DAY_VALUE_SCHEMA, [(1, 11)]))
    with pytest.raises(OSError, match="cannot move"):
        stale_writer.replace(["3"], make_df(spark, DAY_VALUE_SCHEMA, []))
    assert collect_sorted(table.read()) == [(1, 11), (3, 30)]
    assert collect_sorted(snapshot_df) == [(1, 10), (2, 20), (3, 30)]
    assert [folder[-6:] for folder in table.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_replay_completes_partial_append(spark, path, monkeypatch):
    original_move = Folder.move

    def fail_after_first_move(folder, name, new_name):
        if folder.path == path and folder.names():
            raise OSError("lost")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(Folder, "move", fail_after_first_move)
        append_once(spark.range(0, 6, 1, 3), path, batch_id=0)
    append_once(spark.range(0, 6, 1, 2), path, batch_id=0)
    assert collect_sorted(read_appended(spark, path, "id BIGINT")) == [
        (i,) for i in range(6)
    ]


def test_merge_handles_out_of_order_batches_without_rewriting_other_partitions(
    spark, path
):
    latest_events = history.LatestEvents(spark, path)
    latest_events.merge(events(spark, [make_event(9 * DAY, event_id=2)]))
    initial_files = set(latest_events.table.read().inputFiles())
    older_df = events(spark, [make_event(0, event_id=1)] * 2)
    for batch_df in (
        events(spark, [make_event(0, status=None, event_id=1, received=DAY)]),
        older_df,
        older_df,
    ):
        latest_events.merge(batch_df)
    stored_df = latest_events.table.read()
    actual_df = stored_df.select(
        "event_id", "http_status", "received_at", "first_received_at"
    )
    assert collect_sorted(actual_df) == [
        (1, None, us(DAY), us(0)),
        (2, "200", us(9 * DAY), us(9 * DAY)),
    ]
    assert initial_files < set(stored_df.inputFiles())


def test_completed_load_is_skipped_after_restart(spark, path):
    for load_date in "2024-01-02", "2024-01-01", "2024-01-02":
        counts = history.HourlyCounts(spark, path)
        counts.add(load_date, events(spark, [make_event(0), make_event(1)]))
    assert collect_sorted(counts.table.read()) == [
        (BASE_TIME_MS + HOUR, "/a", 4, 2, date(2024, 1, 2))
    ]


def test_compaction_preserves_totals_and_rerun_is_noop(spark, path):
    window_ends = [BASE_TIME_MS + minutes * MINUTE for minutes in (5, 60, 65)]
    partial_counts = [
        (i, "edge", "/a", end, 2**40, 0) for i, end in enumerate(window_ends)
    ]
    counts = history.CountHistory(spark, path)

    def load_and_compact(load_id, rows):
        counts.add(load_id, make_df(spark, SCHEMAS["partial_counts"], rows))
        counts.compact(BASE_TIME_MS + HOUR)
        return counts.table.read()

    compacted_df = load_and_compact("first", partial_counts)
    assert collect_sorted(compacted_df) == [
        (window_ends[1], "/a", 60, 2**41),
        (window_ends[2], "/a", 5, 2**40),
    ]
    assert (
        load_and_compact("first", partial_counts).inputFiles()
        == compacted_df.inputFiles()
    )
    with_late_df = load_and_compact("late", [(9, "edge", "/a", window_ends[0], 1, 0)])
    assert collect_sorted(with_late_df)[0] == (window_ends[1], "/a", 60, 2**41 + 1)
    with pytest.raises(ValueError, match="full hour"):
        counts.compact(BASE_TIME_MS + MINUTE)


def test_correction_overwrites_only_affected_windows(spark, path):
    rankings = history.RankingHistory(spark, path)
    rankings.store(
        make_df(spark, RANKING_SCHEMA, [(1, 1, "/a", 1), (2, 1, "/kept", 1)])
    )
    recomputed = [(1, 1, "/late", 2), (1, 2, "/a", 1)]
    corrections_df = rankings.correct(make_df(spark, RANKING_SCHEMA, recomputed))
    assert collect_sorted(corrections_df) == [
        (1, 1, "/late", 2, "/a", 1),
        (1, 2, "/a", 1, None, None),
    ]
    assert collect_sorted(rankings.table.read()) == [*recomputed, (2, 1, "/kept", 1)]


def test_stored_sketches_estimate_visitors_for_date_range(spark, path):
    sketches = history.VisitorSketches(spark, path)
    loads = {"first": [(0, "early"), (1, ""), (2, "")], "second": [(2, "other")]}
    for load_id in "first", "second", "second":
        sketches.add(
            load_id,
            events(spark, [make_event(day * DAY, ip=ip) for day, ip in loads[load_id]]),
        )
    assert collect_sorted(sketches.visitors(date(2024, 1, 2), date(2024, 1, 3))) == [
        ("/a", "2024-01-02", 1, 1),
        ("/a", "2024-01-03", 2, 2),
        ("/a", "all", 3, 2),
    ]


def test_reloading_file_replaces_its_events_and_malformed_lines(spark, path):
    def load_files(**files):
        rows = [
            ("s", name, i, line)
            for name, lines in files.items()
            for i, line in enumerate(lines)
        ]
        lines_df = make_df(spark, f"source STRING, {SCHEMAS['log_lines']}", rows)
        MixedLogStore(spark, path).load(lines_df)

    load_files(a=[f"ip {BASE_TIME_MS} /a", "cut off"], b=["cut off"])
    load_files(a=['ip 2024-01-01T00:00:01Z /a h 200 ""'])
    assert collect_sorted(MixedLogStore(spark, path).quality_report()) == [
        ("s", "a", 1, 0, 0, us(1000), us(1000)),
        ("s", "b", 0, 0, 1, None, None),
    ]
