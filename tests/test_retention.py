"""Test that retention, compaction, erasure and repair can be rerun after a failure at any step."""

from datetime import date

import pytest

from hitparade.cli import main
from hitparade.functions.times import DAY, HOUR
from hitparade.jobs.history import HourlyCounts
from hitparade.jobs.ingest import RepairableLogStore
from hitparade.jobs.retention import ClientErasure, EventTable
from hitparade.sources import stored
from hitparade.sources.folders import Folder
from hitparade.sources.tables import SCHEMAS
from tests.building import BASE_TIME_MS, make_event, events, make_df, collect_sorted


@pytest.fixture
def interrupted(monkeypatch):
    """Return a function that runs a job and injects a failure just before its Nth commit."""

    def run_with_failure(job, fail_at_commit: int) -> None:
        original_publish = Folder.publish_text
        countdown = iter(range(fail_at_commit - 1, -1, -1))

        def failing_publish(folder, name, text):
            if not next(countdown):
                raise OSError("lost")
            original_publish(folder, name, text)

        with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
            patched.setattr(Folder, "publish_text", failing_publish)
            job()

    return run_with_failure


def files(folder) -> set:
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    """Create an event table with one file each for days 0 and 2, and two files for day 1."""
    table = EventTable(spark, str(tmp_path))
    for load_id, days in ("first", (0, 1)), ("second", (1, 2)), ("second", (1, 2)):
        table.append(
            load_id, events(spark, [make_event(0, received=day * DAY) for day in days])
        )
    return table


def test_maintenance_expires_compacts_and_vacuums_only_eligible_files(tmp_path, table):
    (tmp_path / "data/foreign.parquet").write_text("not the table's own")
    files_before = files(tmp_path)
    assert table.maintain(date(2024, 1, 3), retention_days=1) == []
    files_after = files(tmp_path)
    assert len(files_after) == 3 and len(files_after & files_before) == 2
    assert [
        day.day for (day,) in collect_sorted(table.read().select("received_date"))
    ] == [2, 2, 3]
    table.maintain(date(2024, 1, 3), retention_days=1)
    assert files(tmp_path) == files_after


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, table, interrupted
):
    rows_before = collect_sorted(table.read())
    interrupted(lambda: table.maintain(date(2024, 1, 1), 0), fail_at_commit=1)
    reopened = EventTable(spark, str(tmp_path))
    assert collect_sorted(reopened.read()) == rows_before
    assert reopened.maintain(date(2024, 1, 1), 0) == []
    assert collect_sorted(reopened.read()) == rows_before and len(files(tmp_path)) == 3


def test_files_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, table, capsys
):
    stored._OWNED_FOLDERS.pop(str(tmp_path))
    files_before = files(tmp_path)
    main(
        ["maintain", str(tmp_path), "--keep-days", "0", "--today", "2024-01-03"], spark
    )
    assert (
        files(tmp_path) == files_before and capsys.readouterr().out.count("/part=") == 3
    )


@pytest.mark.parametrize("update", [1, 2, 3])
def test_erasure_is_idempotent_and_purges_rows_from_disk(
    spark, tmp_path, interrupted, update
):
    table = EventTable(spark, f"{tmp_path}/events")
    counts = HourlyCounts(spark, f"{tmp_path}/counts")
    rows_to_erase = [make_event(0, url, "gone") for url in ("/a", "/a", "/b", None)]
    table.append(
        "all",
        events(
            spark,
            [*rows_to_erase, make_event(0, "/a", None), make_event(DAY, "/c", "gone ")],
        ),
    )
    counts.add("2024-01-01", table.read())
    erasure = ClientErasure(table, counts, f"{tmp_path}/record")
    clients_df = make_df(
        spark, "ip STRING", [("gone",), ("gone",), ("unseen",), (None,)]
    )
    interrupted(lambda: erasure.erase(clients_df), update)
    assert erasure.erase(clients_df) == erasure.erase(clients_df) == []
    window_end = BASE_TIME_MS + HOUR
    assert collect_sorted(erasure.corrections(spark)) == [
        (window_end, "/a", 3, 1),
        (window_end, "/b", 1, 0),
    ]
    remaining_counts = [row[:3] for row in collect_sorted(counts.table.read())]
    assert remaining_counts == [(window_end, "/a", 1), (window_end + DAY, "/c", 1)]
    on_disk_df = spark.read.parquet(*map(str, files(tmp_path / "events")))
    assert collect_sorted(on_disk_df.select("ip")) == [(None,), ("gone ",)]


@pytest.mark.parametrize("update", [1, 2])
def test_repair_appends_each_line_exactly_once(spark, tmp_path, interrupted, update):
    raw_lines = [
        f"ip {BASE_TIME_MS} /sound",
        *[f"ip\t{BASE_TIME_MS}\t/tabs"] * 2,
        "ip yesterday /hopeless",
    ]
    logs_df = make_df(
        spark, SCHEMAS["log_lines"], [("a.log", *line) for line in enumerate(raw_lines)]
    )
    store = RepairableLogStore(spark, str(tmp_path))
    store.load(1, logs_df)
    interrupted(store.repair, update)
    for _ in range(2):
        store.repair()
        store.load(1, logs_df)
    ingested_rows = collect_sorted(store.events.read().select("url", "repaired"))
    assert ingested_rows == [("/sound", False), ("/tabs", True), ("/tabs", True)]
    assert collect_sorted(store.quarantine.read()) == [
        ("a.log", 3, raw_lines[3], "bad_timestamp")
    ]
