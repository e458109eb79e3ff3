"""Tests for windowing, ranking and report rendering against hand-written expectations."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from hitparade.functions.times import (
    TUMBLING_HOUR,
    HOUR,
    MINUTE,
    Windows,
    format_window_time,
    timestamp_literal,
)
from hitparade.operators.counting import COUNT_SCHEMA
from hitparade.operators.ranking import RANKING_SCHEMA, rank_all, top_urls
from hitparade.operators.reports import (
    validate_reports,
    default_create_time,
    render_reports,
    parse_report_entries,
)
from hitparade.session import configured
from tests.building import (
    BASE_TIME_MS,
    timestamp_at,
    make_event,
    events,
    make_df,
    collect_sorted,
    us,
)

WINDOW_BOUNDARY_EVENTS = [
    *[
        make_event(0, "/a"),
        make_event(1000, "/a"),
        make_event(2000, "/b"),
        make_event(5 * MINUTE - 1, "/b"),
    ],
    *[make_event(5 * MINUTE, "/c"), make_event(HOUR - 1, "/a"), make_event(HOUR, "/d")],
]


def format_rankings_by_window(ranking_df) -> dict[int, str]:
    """Return each window's ranking as text, keyed by window end in minutes after ``BASE_TIME_MS``."""
    by_minute = {}
    for window_end, _, url, hits in collect_sorted(ranking_df):
        by_minute.setdefault((window_end - BASE_TIME_MS) // MINUTE, []).append(
            f"{url}={hits}"
        )
    return {minute: " ".join(entries) for minute, entries in by_minute.items()}


def test_tumbling_windows_are_half_open(spark):
    ranking_df = top_urls(events(spark, WINDOW_BOUNDARY_EVENTS), 5, TUMBLING_HOUR)
    assert format_rankings_by_window(ranking_df) == {60: "/a=3 /b=2 /c=1", 120: "/d=1"}


def test_sliding_windows_are_half_open_and_cover_both_ends_of_log(spark):
    assert format_rankings_by_window(
        top_urls(events(spark, WINDOW_BOUNDARY_EVENTS))
    ) == {
        5: "/b=2 /a=2",
        **dict.fromkeys(range(10, 60, 5), "/b=2 /a=2 /c=1"),
        60: "/a=3 /b=2 /c=1",
        65: "/d=1 /c=1 /a=1",
        **dict.fromkeys(range(70, 120, 5), "/d=1 /a=1"),
        120: "/d=1",
    }


def test_ties_are_broken_by_url_in_descending_code_point_order(spark):
    urls = ["/p/9", "/p/12", "/p/1", "/～", "/\U0001f600"]
    ranking_df = top_urls(
        events(spark, [make_event(0, url) for url in urls]), 4, TUMBLING_HOUR
    )
    assert format_rankings_by_window(ranking_df) == {
        60: "/\U0001f600=1 /～=1 /p/9=1 /p/12=1"
    }


def test_rank_all_assigns_consecutive_ranks_across_partitions_of_large_window(spark):
    rng = random.Random(1)
    counts = [
        (rng.choice([1, 2, 2, 2, 3]), f"/{i}", rng.choice([1, 1, 1, 5]))
        for i in range(3000)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_all(make_df(spark, COUNT_SCHEMA, counts))
    assert len(ranked_df.inputFiles()) > 3
    expected = []
    for end in 1, 2, 3:
        sorted_counts = sorted(
            ((hits, url) for e, url, hits in counts if e == end), reverse=True
        )
        expected += [
            (end, url, hits, rank) for rank, (hits, url) in enumerate(sorted_counts, 1)
        ]
    assert collect_sorted(ranked_df) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "slide"), [(HOUR, 0), (MINUTE, HOUR), (HOUR, 7 * MINUTE)]
)
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        Windows(size, slide)


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        timestamp_literal(datetime(2024, 1, 1))


def test_format_window_time_handles_dst_and_keeps_at_least_one_decimal(spark):
    expected = {
        1_711_846_799_990: "2024-03-31 01:59:59.99",
        1_711_846_800_000: "2024-03-31 03:00:00.0",
        253_402_300_800_000: "10000-01-01 01:00:00.0",
    }
    window_ends_df = make_df(spark, "end BIGINT", [(end,) for end in expected])
    formatted_df = window_ends_df.select(
        "end", format_window_time(col("end"), "Europe/Berlin")
    )
    assert dict(collect_sorted(formatted_df)) == expected


def test_report_rendering_and_parsing_round_trip(spark):
    rows = [
        (BASE_TIME_MS + HOUR, 1, "/%s 访问量=9", 3),
        (BASE_TIME_MS + HOUR, 2, "", 2),
    ]
    ranking_df = make_df(spark, RANKING_SCHEMA, rows)
    text = "时间：2024-01-01 01:00:00.0\nNO1: URL=/%s 访问量=9 访问量=3\nNO2: URL= 访问量=2\n"
    assert collect_sorted(render_reports(ranking_df, footer=True)) == [
        (BASE_TIME_MS + HOUR, text + "=" * 29)
    ]
    entries_df = parse_report_entries(
        render_reports(ranking_df).toDF("window_end", "report_text")
    )
    assert collect_sorted(entries_df.select(*ranking_df.columns)) == rows


def test_malformed_reports_get_rejection_reason(spark):
    # The malformed reports are synthetic.
    header = "时间：2024-01-01 01:00:00.0\n"
    entry = "NO1: URL=/a 访问量=3\n"
    expected_reasons = {
        header + entry: None,
        None: "missing_text",
        "": "bad_header",
        "???2024-01-01 01:00:00.0\n" + entry: "bad_header",
        header + entry[:-1]: "cut_off",
        header: "no_entries",
        header + entry + entry: "bad_entry",
    }
    documents_df = make_df(
        spark, "report_text STRING", [(text,) for text in expected_reasons]
    )
    assert dict(collect_sorted(validate_reports(documents_df))) == expected_reasons


def test_create_time_defaults_to_now_and_is_not_overwritten(spark):
    documents_df = make_df(spark, "data STRING", [("text",)])
    timestamped_df = default_create_time(documents_df, timestamp_at(5))
    assert collect_sorted(timestamped_df) == [("text", us(5), True)]
    assert collect_sorted(default_create_time(timestamped_df, timestamp_at(9))) == [
        ("text", us(5), False)
    ]
    start_time = datetime.now(timezone.utc).timestamp()
    [(_, create_time_us, _)] = collect_sorted(default_create_time(documents_df))
    assert start_time <= create_time_us / 1e6 <= datetime.now(timezone.utc).timestamp()
