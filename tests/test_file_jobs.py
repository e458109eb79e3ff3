"""Tests for jobs that read and write log files and topics, run through the CLI."""

import pyarrow.parquet as pq
import pytest

from hitparade.cli import build_parser, main
from hitparade.functions.times import HOUR, MINUTE
from hitparade.jobs.files import IncrementalTopUrls
from hitparade.jobs.ingest import (
    recover_rankings,
    resume_consumer_group,
    start_raw_line_ingest,
)
from hitparade.sources.search_index import FolderIndex
from hitparade.sources.tables import SCHEMAS
from hitparade.sources.text import read_lines
from hitparade.sources.topics import ACCESS_TOPIC, FolderTopic
from hitparade.streaming.runner import await_queries
from tests.building import (
    BASE_TIME_MS,
    add_parquet_file,
    timestamp_at,
    make_event,
    make_df,
    lines,
    collect_sorted,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


@pytest.fixture
def write_log(tmp_path):
    def write(name: str, *requests: tuple[int, str], malformed_text: str = "") -> None:
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                f"ip {BASE_TIME_MS + offset_ms} {url}\n" for offset_ms, url in requests
            )
            + malformed_text
        )

    return write


def test_report_fails_on_malformed_lines_unless_quarantined(
    spark, tmp_path, run, write_log, capsys
):
    write_log(
        "web/a.log",
        (HOUR, "/c"),
        (0, "/a"),
        (1, "/a"),
        (2, "/b"),
        malformed_text="cut off\n",
    )
    with pytest.raises(Exception, match="unreadable log line"):
        run("report @logs")
    run("report @logs --quarantine @bad --top 1 --zone Asia/Shanghai")
    assert (
        f"时间：2024-01-01 09:00:00.0\nNO1: URL=/a 访问量=2\n{'=' * 29}\n"
        f"时间：2024-01-01 10:00:00.0\nNO1: URL=/c 访问量=1\n{'=' * 29}\n"
    ) in capsys.readouterr().out
    [(file_name, *rest)] = collect_sorted(spark.read.parquet(str(tmp_path / "bad")))
    assert file_name.endswith("web/a.log") and rest == ["cut off", "too_few_fields"]


def test_late_file_updates_earlier_hour_exactly_once(spark, tmp_path, run, write_log):
    job = IncrementalTopUrls(str(tmp_path / "job"), n=1)
    write_log(
        "1.log",
        (0, "/a"),
        (0, "/a"),
        (0, "/b"),
        (48 * HOUR, "/z"),
        malformed_text="?\n",
    )
    run("watch @logs --work @job --top 1 --once")
    write_log("2.log", (5, "/b"), (6, "/b"))
    run("watch @logs --work @job --top 1 --once")
    job.absorb(read_lines(spark, str(tmp_path / "logs/2.log")), batch_id=1)
    rankings = collect_sorted(job.rankings(spark))
    assert rankings == [
        (BASE_TIME_MS + HOUR, 1, "/b", 3),
        (BASE_TIME_MS + 49 * HOUR, 1, "/z", 1),
    ]
    assert spark.read.parquet(f"{job.folder}/quarantine").count() == 1


def test_single_line_batch_rewrites_only_affected_hour(spark, tmp_path):
    job = IncrementalTopUrls(str(tmp_path), n=1, max_layers=3)
    job.absorb(
        lines(spark, *(f"ip {BASE_TIME_MS + n % 3 * HOUR} /{n}" for n in range(30))), 0
    )
    rows_written = []
    for batch_id in 1, 2:
        existing_files = set(tmp_path.glob("*/data/*/*/*.parquet"))
        job.absorb(lines(spark, f"ip {BASE_TIME_MS} /0"), batch_id)
        new_files = set(tmp_path.glob("*/data/*/*/*.parquet")) - existing_files
        rows_written.append(sum(pq.read_metadata(path).num_rows for path in new_files))
    assert rows_written == [1 + 1, 1 + 10 + 1]
    assert [row[2:] for row in collect_sorted(job.rankings(spark))] == [
        ("/0", 3),
        ("/7", 1),
        ("/8", 1),
    ]


def test_export_replaces_previous_output_and_keeps_backup(spark, tmp_path, run):
    add_parquet_file(tmp_path / "old", "log_events", [make_event(0, "/old")])
    add_parquet_file(
        tmp_path / "new",
        "log_events",
        [make_event(1, "/话题", ip=None), make_event(2, "/a b")],
    )
    run("export @old @logs --rejects @rejects")
    run("export @new @logs --rejects @rejects")
    [backup_file] = tmp_path.glob("_logs-replaced-*/part-*")
    assert backup_file.read_text() == f"10.0.0.1 {BASE_TIME_MS} /old\n"
    exported_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "logs").glob("part-*")
    )
    assert exported_bytes == f"- {BASE_TIME_MS + 1} /话题\n".encode()
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted(rejects.select("url", "reason")) == [
        ("/a b", "separator_in_url")
    ]


def test_shipped_lines_are_partitioned_by_file_and_ingested_once(
    spark, tmp_path, run, write_log
):
    for name, hour in ("1.log", 0), ("2.log", 24):
        write_log(name, (hour * HOUR, "/a"), (hour * HOUR, "/a"), malformed_text="\n")
        run("ship @logs --topic-folder @topic --work @shipper --once")
        run("ingest --topic-folder @topic --work @job --once")
    messages = FolderTopic(spark, str(tmp_path / "topic")).read()
    rows = collect_sorted(messages.select("msg_offset", "msg_key", "partition_id"))
    assert [key[-5:] for _, key, _ in rows] == [b"1.log"] * 3 + [b"2.log"] * 3
    assert len({row[0] for row in rows}) == 6 and len({row[1:] for row in rows}) == 2
    event_dates = spark.read.parquet(str(tmp_path / "job/events")).selectExpr(
        "string(event_date)"
    )
    assert collect_sorted(event_dates) == [("2024-01-01",)] * 2 + [("2024-01-02",)] * 2
    assert spark.read.parquet(str(tmp_path / "job/quarantine")).count() == 2


def test_live_job_indexes_report_from_published_events(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "events",
        "log_events",
        [make_event(0, "/a"), make_event(0, "/b"), make_event(MINUTE)],
    )
    run("publish @events --topic-folder @topic --topic feed --rejects @rejects")
    run(
        "live --topic-folder @topic --topic feed --work @job --index-folder @index "
        "--index-name top --window 2m --slide 1m --delay 0s --top 1 --strict --once"
    )
    documents = (
        FolderIndex(spark, str(tmp_path / "index")).read().select("index_name", "data")
    )
    assert collect_sorted(documents) == [
        ("top", "时间：2024-01-01 00:01:00.0\nNO1: URL=/b 访问量=1\n")
    ]


def test_resumed_consumer_group_ignores_later_commits_and_reads_no_duplicates(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    work_dir = str(tmp_path / "job")
    for offsets, committed_offset in ((0, 1), 1), ((2,), 99):
        messages = [
            (ACCESS_TOPIC, p, o, None, b"x", timestamp_at(o))
            for p in (0, 1)
            for o in offsets
        ]
        add_parquet_file(tmp_path / "topic", "topic_messages", messages)
        commits = make_df(
            spark,
            SCHEMAS["offset_commits"],
            [("g", ACCESS_TOPIC, 0, committed_offset, 0)],
        )
        await_queries(
            start_raw_line_ingest(
                resume_consumer_group(topic, commits, "g", timestamp_at(2), work_dir),
                work_dir,
            )
        )
    assert collect_sorted(spark.read.parquet(f"{work_dir}/lines")) == [
        (0, 1, "x"),
        (0, 2, "x"),
        (1, 2, "x"),
    ]


def test_live_job_resumes_from_rewound_commit_only_on_first_run(tmp_path, run, capsys):
    requests = [(0, "/read"), (1, "/waiting"), (305_000, "/open")]
    values = [
        f"ip {BASE_TIME_MS + offset_ms} {url}".encode() for offset_ms, url in requests
    ]
    messages = [
        (ACCESS_TOPIC, 0, n, None, value, timestamp_at(0))
        for n, value in enumerate(values)
    ]
    add_parquet_file(tmp_path / "topic", "topic_messages", messages)
    for commits in [(2, timestamp_at(0)), (1, timestamp_at(1))], [(0, timestamp_at(2))]:
        rows = [("g", ACCESS_TOPIC, 0, *commit) for commit in commits]
        add_parquet_file(tmp_path / "commits", "offset_commits", rows)
        run(
            "live --topic-folder @topic --commits @commits --group g --work @job --once"
        )
    assert (
        capsys.readouterr().out
        == "时间：2024-01-01 00:05:00.0\nNO1: URL=/waiting 访问量=1\n\n"
    )


def test_loading_queued_reports_is_idempotent(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "queue",
        "report_documents",
        [(1, "site", "text", timestamp_at(0), timestamp_at(5))],
    )
    for _ in range(2):
        run("load-index @queue --index-folder @index")
    documents = FolderIndex(spark, str(tmp_path / "index")).read()
    assert collect_sorted(documents.select("document_id", "data")) == [
        (str(BASE_TIME_MS), "text")
    ]


def test_malformed_reports_are_quarantined_in_full(spark, tmp_path):
    valid_report = "时间：2024-01-01 01:00:00.0\nNO1: URL=/a 访问量=3\n"
    rows = [
        (1, "site", valid_report, None, 0),
        (2, "site", valid_report + "NO2: URL=/b", None, 0),
    ]
    entries = recover_rankings(
        make_df(spark, SCHEMAS["report_documents"], rows), str(tmp_path)
    )
    assert collect_sorted(entries.select("report_id", "url")) == [(1, "/a")]
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(*rows[1], "cut_off")]


def test_query_command_writes_result_to_parquet(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "data/log_events.parquet",
        "log_events",
        [make_event(0), make_event(1)],
    )
    run("query count_by_key @data --output @result")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [("/a", 2)]


def test_live_defaults_to_one_hour_sliding_window_and_five_second_delay():
    args = build_parser().parse_args(
        "live --servers broker.example:9092 --work job".split()
    )
    assert (args.window, args.slide, args.top) == (HOUR, 5 * MINUTE, 10)
    assert (args.delay, args.every, args.start) == (5000, 5000, "latest")
