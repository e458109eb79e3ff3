"""Test queries on small synthetic boundary cases against hand-computed results."""

from datetime import date

import pytest

from hitparade.functions.times import DAY, HOUR, MINUTE, SECOND
from hitparade.sources.topics import ACCESS_TOPIC
from tests.building import BASE_TIME_MS, add_parquet_file, timestamp_at, make_event, us
from tests.comparing import to_hashable_rows
from tests.running import Results

SLIDE = 5 * MINUTE
WINDOW_END = BASE_TIME_MS + HOUR
FIRST_DAY = date(2024, 1, 1)
# 2024-03-31 00:00 UTC. The local day in Berlin starts an hour earlier and lasts 23 hours (DST).
DST_START_DAY = 90 * DAY


def requests(offset_ms: int, **hits_by_url: int) -> list[tuple]:
    return [
        make_event(offset_ms, url)
        for url, count in hits_by_url.items()
        for _ in range(count)
    ]


def make_message(
    offset: int, line: str | None, partition: int = 0, stored: int = 0
) -> tuple:
    return (
        ACCESS_TOPIC,
        partition,
        offset,
        None,
        line and line.encode(),
        timestamp_at(stored),
    )


def numbered(*lines: str) -> list[tuple]:
    return [("a.log", line_number, line) for line_number, line in enumerate(lines, 1)]


def report(report_id: int, text: str | None, offset_ms: int, queued: int = 0) -> tuple:
    return report_id, "site", text, timestamp_at(offset_ms), timestamp_at(queued)


def make_case(expected: list[tuple], log_events=(), **other_tables: list[tuple]):
    return expected, {"log_events": log_events, **other_tables}


ELEVEN_TIED_COUNTS = dict.fromkeys("abcdefghijk", 2)
VISIT_EVENTS = [
    make_event(0, "b"),
    *requests(0, a=2),
    make_event(30 * MINUTE, "a"),
    make_event(HOUR + 1, "c"),
]
MICRO_BATCHES = [
    [(1000, "a"), (2000, "a"), (3000, "b"), (304_999, "c")],
    [(299_000, "b"), (305_000, "c")],
    [(4000, "late"), (4_000_000, "d")],
    [(5000, "gone")],
]

CASES = {
    "per_field_top10": make_case(
        [(WINDOW_END, "ip", 1, "-", 1, 0.5), (WINDOW_END, "ip", 2, "", 1, 0.5)],
        [
            (0, ip, timestamp_at(0), None, None, None, None, timestamp_at(0))
            for ip in ("", "-", None)
        ],
    ),
    "route_top10": make_case(
        [
            (WINDOW_END, 1, "/a/{id}", 3, 2),
            (WINDOW_END, 2, "/É/1x", 1, 1),
            (WINDOW_END, 3, "/", 1, 1),
        ],
        [make_event(0, url) for url in ("//A/7/?x", "/a/42#y", "/a/42#y", "/É/1X", "")],
    ),
    "local_day_top10": make_case(
        [
            (date(2024, *day), 1, "/a", n, n)
            for day, n in [((3, 30), 1), ((3, 31), 2), ((4, 1), 1)]
        ],
        [
            make_event(DST_START_DAY + offset_ms)
            for offset_ms in (-HOUR - 1, -HOUR, 22 * HOUR - 1, 22 * HOUR)
        ],
    ),
    "distinct_visitor_top10": make_case(
        [(BASE_TIME_MS + n * SLIDE, 1, "a", 2, 2) for n in range(1, 13)]
        + [(BASE_TIME_MS + n * SLIDE, 2, "b", 1, 9) for n in range(1, 13)],
        [
            *requests(0, a=1, b=9),
            make_event(SLIDE - 1, "a", ip=""),
            make_event(0, "b", ip=None),
        ],
    ),
    "failing_url_top10": make_case(
        [(WINDOW_END, 1, "/a", 1, 4, 0.25)],
        [
            make_event(0, "ok"),
            *(make_event(0, status=code) for code in ("599", "500 ", "502, 200", None)),
        ],
    ),
    "per_host_top5": make_case(
        [(WINDOW_END, "-", 1, "/a", 2), (WINDOW_END + HOUR, "-", 1, "/a", 1)],
        extended_log_lines=numbered(
            *(
                f'ip 2024-01-01T{time} /a - 200 ""'
                for time in ("00:59:59Z", "08:00:00+08:00")
            ),
            *(
                f'ip 2024-01-01T{time} /a - 200 ""'
                for time in ("01:00:00Z", "00:00:00")
            ),
        ),
    ),
    "collect_window_counts": make_case(
        [
            (WINDOW_END, 1, tuple(map(str, range(200, 100, -1))), (1,) * 100),
            (WINDOW_END, 2, ("100",), (1,)),
        ],
        [make_event(0, str(number)) for number in range(100, 201)],
    ),
    "rank_movement": make_case(
        [
            (WINDOW_END, rank, url, 2, None, 0, None)
            for rank, url in enumerate("kjihgfedcb", 1)
        ]
        + [
            (WINDOW_END + HOUR, 1, "a", 1, 11, 2, 10),
            (WINDOW_END + 3 * HOUR, 1, "a", 1, None, 0, None),
        ],
        [
            *requests(0, **ELEVEN_TIED_COUNTS),
            make_event(HOUR, "a"),
            make_event(3 * HOUR, "a"),
        ],
    ),
    "ranking_streaks": make_case(
        [
            ("/a", BASE_TIME_MS + SLIDE, WINDOW_END + HOUR, 24, 1, 1),
            ("/a", BASE_TIME_MS + 26 * SLIDE, BASE_TIME_MS + 37 * SLIDE, 12, 1, 2),
        ],
        [make_event(0), make_event(HOUR + SLIDE - 1), *[make_event(25 * SLIDE)] * 2],
    ),
    "url_spikes": make_case(
        [
            (WINDOW_END + DAY, "a", 10, 2, 1, 2.0),
            (WINDOW_END + DAY, "new", 10, 0, 1, 0.0),
        ],
        [
            *requests(-HOUR, a=50),
            *requests(0, a=2, b=3),
            *requests(DAY, a=10, b=14, c=9, new=10),
        ],
    ),
    "traffic_rollup": make_case(
        [("hour_host", "2024-01-01 00", "-", 1, 1, 1, 1)]
        + [("hour_host", "2024-01-01 01", "-", 1, 0, 1, 0)]
        + [
            ("day_host", "2024-01-01", "-", 2, 1, 1, 1),
            ("day", "2024-01-01", "*", 2, 1, 1, 1),
        ]
        + [("total", "all", "*", 2, 1, 1, 1)],
        [
            make_event(HOUR - 1, host=None, status="500"),
            make_event(HOUR, None, host="-"),
        ],
    ),
    "traffic_concentration": make_case(
        [(WINDOW_END, 22, 11, 0, 20 / 22, 10), (WINDOW_END + HOUR, 10, 2, 1, 1.0, 1)],
        [*requests(0, **ELEVEN_TIED_COUNTS), *requests(HOUR, a=9, b=1)],
    ),
    "entry_exit_urls": make_case(
        [("a", 1, 1, 1, 0), ("b", 1, 0, 0, 0), ("c", 1, 1, 1, 1)], VISIT_EVENTS
    ),
    "url_transitions": make_case(
        [("a", 1, "b", 1, 1.0), ("b", 1, "a", 1, 1.0)], VISIT_EVENTS
    ),
    "burst_ips": make_case(
        [("inside", 30, us(MINUTE - 1), 1, 30)],
        [
            make_event(0, ip=ip, event_id=n)
            for ip in ("inside", "outside")
            for n in [0, *range(29)]
        ]
        + [make_event(MINUTE - 1, ip="inside"), make_event(MINUTE, ip="outside")],
    ),
    "visit_funnel": make_case(
        [
            (FIRST_DAY, *row)
            for row in [(1, 2, 2 / 3), (2, 1, 0.5), (3, 1, 1.0), (4, 1, 1.0)]
        ],
        [
            make_event(DAY - 3, "/"),
            *(make_event(DAY - n, "/catalog/item/1") for n in (1, 2)),
        ]
        + [make_event(DAY - 1 + 30 * MINUTE, "/account/")]
        + [
            make_event(0, "/", "b"),
            *(make_event(n, "/catalog/", "b") for n in (0, 30 * MINUTE + 1)),
        ],
    ),
    "visitor_retention": make_case(
        [(date(2024, 1, 1), 0, 2, 2, 1.0), (date(2024, 1, 1), 2, 1, 2, 0.5)],
        [
            make_event(0, ip=""),
            make_event(DAY - 1),
            *[make_event(2 * DAY, None)] * 2,
            make_event(DAY, ip=None),
        ],
    ),
    "cache_savings": make_case(
        [("/a", 1, 400, 200, 200), ("/a", 60, 400, 4, 396), ("/a", 3600, 400, 1, 399)],
        [make_event(n * SECOND // 2) for n in [0, *range(400)]]
        + [make_event(-HOUR, status="304")],
    ),
    "find_report_gaps": make_case(
        [("site", BASE_TIME_MS + SLIDE, BASE_TIME_MS + 2 * SLIDE, 2)],
        report_documents=[
            *[report(1, "", 0), report(2, None, SLIDE), report(3, "x", 2 * SLIDE + 1)],
            *[report(4, "x", 3 * SLIDE), report(5, "x", 4 * SLIDE)],
        ],
    ),
    "conflicting_reports": make_case(
        [("site", us(0), 3, 2, 2, 1)],
        report_documents=[
            *[report(1, "x", 0, queued=9), report(2, "y", 0), report(3, "y", 0)],
            *[report(4, "x", SLIDE), report(5, "x", SLIDE), report(6, None, SLIDE)],
        ],
    ),
    "partition_delays": make_case(
        [(WINDOW_END, 0, 2, 1, 5000, 5001)],
        topic_messages=[
            make_message(n, f"ip {BASE_TIME_MS} /a", stored=5000 + n) for n in (0, 1)
        ],
    ),
    "reconcile_topic_with_files": make_case(
        [("a", 2, 1, "lost"), ("b", 1, 2, "doubled"), ("c ", 0, 1, "unknown")],
        log_lines=numbered(*"aabc"),
        topic_messages=[
            make_message(*args) for args in enumerate([*"abbc", "c ", None])
        ],
    ),
    "consumer_lag": make_case(
        [
            ("g", ACCESS_TOPIC, 0, 1, 2, 1, us(1)),
            ("g", ACCESS_TOPIC, 1, None, 1, 1, us(0)),
            ("g", ACCESS_TOPIC, 2, 5, 0, 0, None),
        ],
        topic_messages=[
            make_message(0, "x"),
            make_message(1, None, stored=1),
            make_message(0, "x", partition=1),
        ],
        offset_commits=[
            ("g", ACCESS_TOPIC, *row)
            for row in [(0, 2, 0), (0, 0, 1), (0, 1, 1), (2, 5, 0)]
        ],
    ),
    "lateness_by_allowance": make_case(
        [(seconds, 3, 0, 1, 12) for seconds in (0, 5)]
        + [(seconds, 3, 1, 0, 11) for seconds in (60, 300)]
        + [(3600, 3, 0, 0, 0)],
        [
            make_event(HOUR + 5000, received=0),
            make_event(0, received=0),
            make_event(0, received=1),
        ],
    ),
    "host_silences": make_case(
        [("web", us(SLIDE), us(2 * SLIDE + 1), 1)],
        [
            make_event(0),
            make_event(SLIDE),
            *(make_event(SLIDE + n, received=2 * SLIDE + 1) for n in (0, 1)),
        ],
    ),
    "stream_late_data": make_case(
        [(BASE_TIME_MS + n * SLIDE, url, 2) for url in "ab" for n in range(1, 13)]
        + [(BASE_TIME_MS + n * SLIDE, "c", 2) for n in range(2, 14)]
        + [(BASE_TIME_MS + n * SLIDE, "late", 1) for n in range(2, 13)],
        [
            make_event(*row, received=day * DAY)
            for day, rows in enumerate(MICRO_BATCHES)
            for row in rows
        ],
    ),
    "stream_checkpoint_resume": make_case(
        [(WINDOW_END, "/a", 1), (BASE_TIME_MS + DST_START_DAY + 12 * HOUR, "/a", 2)],
        [
            make_event(0),
            *(
                make_event(DST_START_DAY + 12 * HOUR + offset_ms)
                for offset_ms in (-HOUR, -1, 0, 5000)
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in CASES}
    with Results(
        spark, {name: str(folder) for name, folder in folders.items()}
    ) as results:
        for name, (_, tables) in CASES.items():
            for table, rows in tables.items():
                add_parquet_file(folders[name] / f"{table}.parquet", table, rows)
            results.start(name, name)
        yield results


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(worked, name):
    assert sorted(to_hashable_rows(worked.of(name, name))) == sorted(CASES[name][0])
