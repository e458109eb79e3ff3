"""Generate small versions of the standard tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text and bytes.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from hitparade.functions.times import DAY, HOUR, MINUTE, SECOND
from hitparade.sources.tables import SCHEMAS
from tests.building import arrow_table

# 2024-03-28 00:00 UTC. This week covers a DST transition and every query's hard-coded dates.
START_TIME_MS = 1_711_584_000_000

URLS = [
    *["/"] * 8,
    *["/a", "/b"] * 4,
    *(f"/p/{number}" for number in range(1, 13)),
    *[
        "",
        "/A",
        "/a/",
        "//a",
        "/a?x=1",
        "/a#top?x",
        "?",
        "/p/9/10/x",
        "/p/１２",
        "/p/7\n",
        "/É",
    ],
    *["/é", "/é", "/～", "/\U0001f600", "/a b", "/a\tb", "/a\r", '/"q"\\', "/%s"],
    *["/x 访问量=7", "/URL=/y", "/a ", "/" + "d/" * 12, "/" + "z" * 8000, None],
    *[
        "/?q=a+b%2B%zz%&&q=a%20b%2b%zz%&=&k",
        "/?%FF=%ED%A0%80%e2%82é=%2541?#&x",
        "/catalog/item/1",
    ],
]
IPS = [*["10.0.0.1"] * 6, "10.0.0.2", "10.0.0.3", "2001:db8::1", "", "a, b", "/a", None]
HOSTS = ["web:80", "web:80", "web:80", "Web:80", "-", "*", "", None]
STATUSES = [
    *["200", "500", "404"] * 3,
    "304",
    "503",
    "500 ",
    "500\n",
    "502, 200",
    "５００",
    "-",
    None,
]
AGENTS = ["Demo/1.0 (X; y)", "Examplebot/2", "", "-", None]

# Offsets from an anchor time that put events on, or 1 ms from, every time boundary the queries use.
BOUNDARY_OFFSETS_MS = [
    0,
    5 * SECOND,
    MINUTE,
    65 * SECOND,
    5 * MINUTE,
    10 * MINUTE,
    30 * MINUTE,
    HOUR,
]
ANCHOR_TIMES_MS = [
    START_TIME_MS + hours * HOUR
    for hours in (0, 1, 25, 71, 73, 84, 94, 119, 132, 143, 144, 145)
]

SHORT_LINES = [
    *[
        "",
        " ",
        "ip",
        "ip {ms}",
        "ip {ms} ",
        "ip {ms}  /a",
        "ip  {ms} /a",
        " {ms} /a",
        "# note",
    ],
    *[
        "ip +{ms} /a",
        "ip 00000000000000{ms} /a",
        "ip -0 /a",
        "ip -1 /a",
        "ip {ms}.0 /a",
    ],
    *[
        "ip {ms}\t /a",
        "ip\t{ms}\t/a",
        "ip 253402300800000 /a",
        "ip 99999999999999999999 /a",
    ],
    *["ip ١٢٣ /a", "ip {ms} /a extra", "ip {ms} /a   ", "ip {ms} /a\r", "ip {ms}\n /a"],
    *["ip {ms} /a\nip {ms} /b", "ip {ms} /a\r\nip {ms} /b", "ip {ms}  ", "ip 1e3 /a"],
    *[
        "ip {ms}999 /a",
        "ip 1711584000.123 /a x",
        "\t ip 2024-03-28T08:10:00+08:00 \t/a\n",
    ],
    *["ip 2024-03-28T24:00:00Z /a", "ip 1970-01-01T00:00:00+00:01 /a", "ip\t{ms}\t"],
]
EXTENDED_TIMESTAMPS = [
    *["2024-03-28T00:10:00Z", "2024-03-28T08:10:00+08:00", "2024-03-27T20:40:00-03:30"]
    * 6,
    *[
        "2024-02-29T23:59:59+18:00",
        "2024-03-28T00:00:00-18:00",
        "2024-03-28T00:00:00+18:01",
    ],
    *[
        "2023-02-29T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "2024-03-28T24:00:00Z",
        "1711584000000",
    ],
    *["2024-03-28T23:59:60Z", "2024-03-28T00:00:00", "2024-03-28T00:00:00.5Z", "-"],
    *[
        "1969-12-31T23:00:00-01:00",
        "1970-01-01T00:00:00+00:01",
        "9999-12-31T23:59:59-00:01",
    ],
    *["9999-12-31T23:59:59Z", "2024-03-28T00:00:00+05:60", "2024-03-28t00:00:00z"],
]
EXTENDED_LINE_TEMPLATES = [
    *['ip {time} {url} web:80 200 "Demo/1.0 (X; y)"'] * 8,
    *[
        '  -   {time}  {url}  -  -  ""  ',
        'ip {time} {url} h 200 "a "b"  c\\"',
        "ip {time} {url}",
    ],
    *[
        'ip {time} {url} h 200 "',
        'ip {time} {url} h 200 "open',
        "ip {time} {url} h 200 bare",
        "",
    ],
    *[
        'ip {time} {url} h 200 x "a"',
        'ip {time} {url} h 200 "a"\n',
        'ip {time} {url} h 2 "a\nb"',
    ],
]
_REPORT_HEADER = "时间：2024-03-28 01:00:00.0\n"
_REPORT_ENTRY = "NO1: URL=/a 访问量=3\n"
REPORT_TEXTS = [
    *[
        _REPORT_HEADER
        + _REPORT_ENTRY
        + "NO2: URL= 访问量=007\nNO3: URL=/URL=x 访问量=1 访问量=2\n"
    ]
    * 4,
    *[
        None,
        "",
        _REPORT_HEADER,
        _REPORT_ENTRY,
        _REPORT_HEADER + _REPORT_ENTRY[:-1],
        _REPORT_HEADER + _REPORT_ENTRY * 2,
        "??" + _REPORT_ENTRY,
    ],
    *[
        _REPORT_HEADER + _REPORT_ENTRY + "\n",
        _REPORT_HEADER + "NO01: URL=/a 访问量=3\n",
        _REPORT_HEADER + "NO1: URL=\r 访问量=0\n",
    ],
    *[_REPORT_HEADER + f"NO1: URL=/a 访问量={'9' * digits}\n" for digits in (18, 19)],
]


def _generate_timestamp_ms(rng: random.Random) -> int:
    boundary_ms = rng.choice(ANCHOR_TIMES_MS) + rng.choice([-1, 1]) * rng.choice(
        BOUNDARY_OFFSETS_MS
    )
    return boundary_ms + rng.choice([-1, 0, 0, 1])


def _generate_log_events(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in range(700):
        timestamp_ms = _generate_timestamp_ms(rng)
        event_time_us = rng.choice(
            [
                *[timestamp_ms * 1000] * 20,
                timestamp_ms * 1000 + 999,
                None,
                -1,
                0,
                1_711_584_000,
            ]
        )
        for delay_ms in rng.sample(
            [-DAY, 0, 1, *BOUNDARY_OFFSETS_MS[1:], DAY], rng.choice([1, 1, 1, 2])
        ):
            ip = rng.choice(IPS)
            url = rng.choice(URLS)
            host = rng.choice(HOSTS)
            row = (
                event_id,
                ip,
                event_time_us,
                url,
                host,
                rng.choice(STATUSES),
                rng.choice(AGENTS),
            )
            rows += [(*row, (timestamp_ms + delay_ms) * 1000)] * rng.choice(
                [1, 1, 1, 2]
            )
    for i in range(70):
        event_time_us = (ANCHOR_TIMES_MS[2] - 30 * SECOND + i // 2 * 4 * SECOND) * 1000
        rows.append(
            (
                -1 - i,
                "10.0.0.9",
                event_time_us,
                "/flood",
                "web:80",
                "500",
                "",
                event_time_us,
            )
        )
    return rows


def _generate_line_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_names = ["web/a.log", "web/A.log", "", "odd name=%2F.log"]
    return [
        (rng.choice(file_names), line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_short_lines(rng: random.Random) -> list[str]:
    base_lines = [
        f"10.0.0.1 {_generate_timestamp_ms(rng)} {rng.choice(URLS) or '/'}"
        for _ in range(300)
    ]
    return (
        base_lines
        + base_lines[:9]
        + [line.format(ms=_generate_timestamp_ms(rng)) for line in SHORT_LINES * 2]
    )


def _generate_extended_lines(rng: random.Random) -> list[str]:
    return [
        template.format(time=timestamp, url=rng.choice(URLS) or "/")
        for timestamp in EXTENDED_TIMESTAMPS
        for template in EXTENDED_LINE_TEMPLATES
    ]


def _generate_topic_messages(rng: random.Random, lines: list[str]) -> list[tuple]:
    corruption_suffixes = [
        *[b""] * 20,
        b"\r",
        b"\xfc",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98x",
        None,
    ]
    rows = []
    for offset, line in enumerate(rng.choices(lines, k=len(lines))):
        suffix = rng.choice(corruption_suffixes)
        value = None if suffix is None else line.encode() + suffix
        topic = rng.choice([*["test-top10"] * 10, "Test-top10", "other"])
        key = rng.choice([None, b"\xff"])
        rows.append(
            (
                topic,
                rng.randrange(4),
                offset,
                key,
                value,
                _generate_timestamp_ms(rng) * 1000,
            )
        )
    return rows


def _generate_offset_commits(rng: random.Random) -> list[tuple]:
    groups = ["consumer-group", "Consumer-group", ""]
    topics = ["test-top10", "test-top10", "gone"]
    rows = [
        (
            group,
            rng.choice(topics),
            partition,
            rng.randrange(400),
            rng.choice(ANCHOR_TIMES_MS[:2]) * 1000,
        )
        for group in groups
        for partition in [0, 1, 9] * 4
    ]
    return rows + rows[:5]


def _generate_partial_counts(rng: random.Random) -> list[tuple]:
    rows = []
    for partial_id in range(400):
        window_end_ms = rng.choice(
            [
                *[_generate_timestamp_ms(rng)] * 20,
                None,
                0,
                1,
                -1,
                -300_001,
                253_370_764_800_000,
            ]
        )
        hits = rng.choice([1, 1, 2, 3, 2**40, 0, -1, None])
        rows += [
            (partial_id, "edge", rng.choice(URLS), window_end_ms, hits, 0)
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_report_documents(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id, text in enumerate(REPORT_TEXTS * 8):
        boundary_us = (START_TIME_MS + rng.randrange(-9, 9) * 5 * MINUTE) * 1000
        create_time_us = rng.choice(
            [*[boundary_us] * 6, boundary_us + 1, None, -1, -300_000_000]
        )
        rows.append(
            (
                report_id,
                rng.choice(["site", "Site", ""]),
                text,
                create_time_us,
                rng.randrange(3),
            )
        )
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write edge-case data for every standard table to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    short_lines = _generate_short_lines(rng)
    tables = {
        "log_events": _generate_log_events(rng),
        "log_lines": _generate_line_rows(rng, short_lines),
        "extended_log_lines": _generate_line_rows(rng, _generate_extended_lines(rng)),
        "topic_messages": _generate_topic_messages(rng, short_lines),
        "offset_commits": _generate_offset_commits(rng),
        "partial_counts": _generate_partial_counts(rng),
        "report_documents": _generate_report_documents(rng),
        "ip_labels": [
            ("10.0.0.1", False),
            ("10.0.0.2", None),
            ("10.0.0.9", True),
            ("x", True),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")
