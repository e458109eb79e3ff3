"""Tests for the log parsers against hand-written expectations. The malformed lines are synthetic."""

import pytest

from hitparade.functions.lines import log_line_rejection_reason
from hitparade.jobs.publish import with_log_lines
from hitparade.operators.counting import count_by_window
from hitparade.operators.parsing import (
    EVENT_FIELDS,
    parse_access_log,
    parse_extended_log,
    parse_mixed_log,
)
from tests.building import BASE_TIME_MS, make_df, lines, collect_sorted, us

TOO_FEW_FIELDS_RESULT = (None, None, None, "too_few_fields")
BAD_TIMESTAMP_RESULT = (None, None, None, "bad_timestamp")

SHORT_FORMAT_CASES = {
    f"ip {BASE_TIME_MS} /a": ("ip", us(0), "/a", None),
    f"ip {BASE_TIME_MS} /a?x=1 extra": ("ip", us(0), "/a?x=1", None),
    f"ip +{BASE_TIME_MS} /A  ": ("ip", us(0), "/A", None),
    f"ip {BASE_TIME_MS}  /a": ("ip", us(0), "", None),
    f" {BASE_TIME_MS} /a": ("", us(0), "/a", None),
    "ip -0 /a": ("ip", 0, "/a", None),
    "ip 253402300799999 /a": ("ip", 253402300799999000, "/a", None),
    "": TOO_FEW_FIELDS_RESULT,
    f"ip {BASE_TIME_MS}": TOO_FEW_FIELDS_RESULT,
    f"ip {BASE_TIME_MS} ": TOO_FEW_FIELDS_RESULT,
    f"ip  {BASE_TIME_MS} /a": BAD_TIMESTAMP_RESULT,
    f"ip {BASE_TIME_MS}\t /a": BAD_TIMESTAMP_RESULT,
    "ip 2024-01-01T00:00:00+00:00 /a": BAD_TIMESTAMP_RESULT,
    "ip 253402300800000 /a": BAD_TIMESTAMP_RESULT,
    "ip 9223372036854775808 /a": BAD_TIMESTAMP_RESULT,
    None: (None, None, None, "missing_line"),
}


def test_flag_mode_returns_fields_or_rejection_reason_for_short_format(spark):
    parsed_df = parse_access_log(lines(spark, *SHORT_FORMAT_CASES), "flag")
    rows = collect_sorted(parsed_df.select("line", "ip", "event_time", "url", "reason"))
    assert {row[0]: row[1:] for row in rows} == SHORT_FORMAT_CASES


def test_drop_mode_keeps_only_valid_lines(spark):
    valid_rows = collect_sorted(
        parse_access_log(lines(spark, *SHORT_FORMAT_CASES), "drop").select("line")
    )
    assert {line for (line,) in valid_rows} == {
        line for line, row in SHORT_FORMAT_CASES.items() if not row[-1]
    }


def test_default_mode_raises_on_malformed_line_despite_downstream_filter(spark):
    events_df = parse_access_log(lines(spark, f"ip {BASE_TIME_MS} /a", "ip soon /a"))
    with pytest.raises(
        Exception, match=r"unreadable log line \(bad_timestamp\): ip soon /a"
    ):
        count_by_window(events_df).count()


def test_rejects_unknown_error_mode(spark):
    with pytest.raises(ValueError, match="on_error"):
        parse_access_log(lines(spark), "ignore")


def test_parses_extended_format(spark):
    raw_lines = [
        '203.0.113.7 2024-01-01T00:00:01Z /cart 10.0.0.9:80 200 ""',
        ' 203.0.113.8   2024-01-01T08:00:02+08:00   /pay   -  502  "Demo "X"  1.0" ',
        '203.0.113.9 2023-02-29T00:00:00Z /cart - 200 "a"',
        f"203.0.113.9 {BASE_TIME_MS} /a",
    ]
    parsed_df = parse_extended_log(lines(spark, *raw_lines), "flag")
    assert collect_sorted(parsed_df.select(*EVENT_FIELDS, "reason")) == [
        (*[None] * 6, "bad_layout"),
        (*[None] * 6, "bad_timestamp"),
        ("203.0.113.7", us(1000), "/cart", "10.0.0.9:80", "200", "", None),
        ("203.0.113.8", us(2000), "/pay", "-", "502", 'Demo "X"  1.0', None),
    ]


def test_mixed_log_returns_nulls_for_fields_missing_from_format(spark):
    raw_lines = [
        'a 2024-01-01T00:00:01Z /x h 200 "u"',
        f'b {BASE_TIME_MS} /y h 200 "u"',
        "c",
    ]
    parsed_df = parse_mixed_log(lines(spark, *raw_lines), "flag")
    assert collect_sorted(parsed_df.select("layout", *EVENT_FIELDS, "reason")) == [
        (*[None] * 7, "unknown_layout"),
        ("extended", "a", us(1000), "/x", "h", "200", "u", None),
        ("short", "b", us(0), "/y", None, None, None, None),
    ]


def test_valid_events_round_trip_and_invalid_events_get_rejection_reason(spark):
    valid_rows = [("", 0, "/tab\t"), ("2001:db8::1", us(1), "/话题?q=\"'")]
    invalid_cases = {
        ("ip", None, "/a"): "missing_time",
        ("ip", -1, "/a"): "time_out_of_range",
        ("ip", 0, ""): "missing_url",
        ("ip", 0, "/a\n"): "separator_in_url",
        ("a, b", 0, "/a"): "separator_in_ip",
    }
    schema = "ip STRING, event_time TIMESTAMP, url STRING"
    events_df = make_df(
        spark, schema, [*valid_rows, (None, 1999, "/a"), *invalid_cases]
    )
    parsed_df = parse_access_log(with_log_lines(events_df).select("line"))
    assert collect_sorted(parsed_df.select(*events_df.columns)) == sorted(
        [*valid_rows, ("-", 1000, "/a")]
    )
    rejected_rows = collect_sorted(
        events_df.withColumn("reason", log_line_rejection_reason()).dropna(
            subset="reason"
        )
    )
    assert {row[:3]: row[3] for row in rejected_rows} == invalid_cases
