"""Property-based tests comparing operators with pure Python reference implementations."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.functions.times import MAX_EPOCH_MILLIS, Windows
from hitparade.operators.counting import count_by_window
from hitparade.operators.parsing import parse_access_log
from hitparade.operators.ranking import top_urls
from hitparade.sources.topics import decode_lines
from tests.brute_force import top_ten
from tests.building import make_df, collect_sorted

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)

# Synthetic message fragments, deliberately including invalid UTF-8.
BYTE_FRAGMENTS = [
    b" ",
    b" ",
    b" 17 ",
    b"0",
    b"999999999",
    b"+",
    b"-",
    b"/a",
    b"\t",
    b"\n",
    b"\xe2\x82",
]


@few_examples
@given(
    slide=st.integers(2, 9),
    overlap=st.integers(2, 30),
    requests=st.lists(
        st.tuples(st.integers(0, 99), st.integers(0, 25).map(str)), min_size=150
    ),
)
def test_window_counts_and_ranks_match_brute_force_for_any_size_and_slide(
    spark, slide, overlap, requests
):
    expected = defaultdict(Counter)
    for millis, url in requests:
        for step in range(1, overlap + 1):
            expected[(millis // slide + step) * slide][url] += 1
    rows = [(millis * 1000, url) for millis, url in requests]
    events_df = make_df(spark, "event_time TIMESTAMP, url STRING", rows)
    windows = Windows(slide * overlap, slide)
    counts = [
        (end, *entry)
        for end, url_counts in expected.items()
        for entry in url_counts.items()
    ]
    assert collect_sorted(count_by_window(events_df, windows)) == sorted(counts)
    assert collect_sorted(top_urls(events_df, 10, windows)) == top_ten(expected)


@few_examples
@given(
    values=st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), min_size=100
    )
)
def test_parsing_arbitrary_bytes_matches_python_split(spark, values):
    expected = []
    for value in values:
        fields = value.decode(errors="replace").rstrip(" ").split(" ")
        has_numeric_timestamp = len(fields) >= 3 and re.fullmatch(
            "[+-]?[0-9]+", fields[1]
        )
        if has_numeric_timestamp and 0 <= int(fields[1]) <= MAX_EPOCH_MILLIS:
            expected.append((fields[0], int(fields[1]) * 1000, fields[2]))
    messages_df = make_df(spark, "msg_value BINARY", [(value,) for value in values])
    events_df = parse_access_log(decode_lines(messages_df), "drop")
    assert collect_sorted(events_df.select("ip", "event_time", "url")) == sorted(
        expected
    )
