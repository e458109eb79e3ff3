"""Tests that WARC normalisation preserves records byte for byte and that pages round-trip."""

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from random import Random

import pytest

from hitparade.llm.warc import (
    normalise_archives,
    extract_page_captures,
    read_index,
    read_records,
)
from hitparade.llm.warc_writing import write_archives
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, pages

# Synthetic payload that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [(page_id, None, html) for page_id, html in EDGE_CASE_ROWS] + [
    (page_id, "http://site.example/é a\r\nWARC-Type: forged", EMBEDDED_WARC_HEADER)
    for page_id in (7, 9, 8, None)
]


def record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\ncontent-length:{len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture
def folders(tmp_path):
    return tmp_path / "old crawl", tmp_path / "new 100% é"


@pytest.mark.parametrize(
    ("rows", "min_bytes"), [(PAGES, 0), (PAGES, len(EMBEDDED_WARC_HEADER)), ([], 0)]
)
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, folders, rows, min_bytes
):
    source, target = map(str, folders)
    write_archives(pages(spark, rows), source, min_bytes)
    normalise_archives(spark, source, target)
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        response_id = (
            max(matching_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    assert (
        Counter(collect_sorted(extract_page_captures(read_records(spark, target))))
        == expected
    )


def test_writes_one_indexed_gzip_member_per_record(spark, folders):
    source, target = folders
    blocks = [
        b"",
        EMBEDDED_WARC_HEADER.encode(),
        EMBEDDED_WARC_HEADER.encode(),
        Random(1).randbytes(5_000_000),
        b"last",
    ]
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, blocks)), 1)
    )
    [(_, file_name, n_records, error)] = collect_sorted(
        normalise_archives(spark, str(source), str(target))
    )
    assert (n_records, error) == (len(blocks), None)

    content = (target / file_name).read_bytes()
    index = read_index(spark, str(target))
    members = [
        content[offset : offset + length]
        for _, offset, length, *_ in collect_sorted(index)
    ]
    assert b"".join(members) == content
    assert list(map(gzip.decompress, members)) == list(map(record, blocks))
    last_record = read_records(spark, str(target), index.filter("offset > 5000000"))
    assert collect_sorted(last_record.select("headers.note", "payload")) == [
        ("a b", b"last")
    ]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source), str(target))


def test_reports_corrupt_archives_without_blocking_valid_ones(spark, folders):
    source, target = folders
    valid_member = gzip.compress(record(b"payload"))
    # Every archive except the first is deliberately corrupted.
    archives = [
        valid_member * 2,
        valid_member[:-12],
        b"no gzip",
        gzip.compress(b"no record"),
    ]
    archives += [gzip.compress(record(b"payload")[:end]) for end in (20, -8)]
    for i, content in enumerate(archives):
        (source / str(i)).mkdir(parents=True)
        (source / str(i) / "same-name.warc.gz").write_bytes(content)
    report = collect_sorted(normalise_archives(spark, str(source), str(target)))
    outcomes = [(n_records, bool(error)) for *_, n_records, error in report]
    assert outcomes == [(2, False), *[(0, True)] * 5]
    assert len(list(target.iterdir())) == read_records(spark, str(target)).count() == 2
