"""Make monolithic WARC archives seekable and read records through their offset indexes.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
Storing each record as its own gzip member and indexing the offsets allows parallel random access.

Tasks open archives with ``pyarrow.fs``, which supports mounted directories, HDFS and object stores.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema

from hitparade.llm.batches import Batches
from hitparade.llm.warc_writing import PAGE_ID_HEADER, payload_digest
from hitparade.session import shuffle_partitions
from hitparade.sources.folders import Folder
from hitparade.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"

_CHUNK_BYTES = 1 << 20
_SPAN_BYTES = 4 << 20
_END_OF_RECORD = b"\r\n\r\n"

_INDEX_SCHEMA = (
    "archive STRING, offset LONG, length LONG, record_type STRING, target_uri STRING"
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after a record's version line into a dict keyed by lowercase name."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    raw_header = line
    while raw_header and not raw_header.endswith(_END_OF_RECORD):
        line = stream.readline(_CHUNK_BYTES)
        if not line or len(raw_header) > _CHUNK_BYTES:
            raise ValueError("a record's header does not end")
        raw_header += line
    return raw_header


def _read_block_chunks(stream: BinaryIO, declared_length: str) -> Iterator[bytes]:
    if not declared_length.isdecimal():
        raise ValueError(f"a record's length is {declared_length!r}")
    remaining = int(declared_length)
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is cut short")
        remaining -= len(chunk)
        yield chunk


def _recompress_records(
    stream: BinaryIO,
    archive_file: BinaryIO,
    index_file: BinaryIO,
    archive_name: str,
    level: int,
) -> int:
    """Stream each decompressed record into its own gzip member and return the record count."""
    record_count = 0
    while raw_header := _read_next_header(stream):
        headers = _parse_headers(raw_header)
        offset = archive_file.tell()
        compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
        block_chunks = _read_block_chunks(stream, headers.get("content-length", ""))
        for chunk in chain([raw_header], block_chunks, [_END_OF_RECORD]):
            archive_file.write(compressor.compress(chunk))
        archive_file.write(compressor.flush())
        entry = {
            "archive": archive_name,
            "offset": offset,
            "length": archive_file.tell() - offset,
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
        }
        index_file.write(json.dumps(entry).encode() + b"\n")
        record_count += 1
    return record_count


def _normalise_archive(source: str, target: str, level: int) -> dict:
    """Rewrite one archive to hidden temp files, then commit by renaming the archive and its index.

    Task attempts are idempotent: each writes the same bytes, so their commit order does not matter.
    """
    source_fs, source_path = FileSystem.from_uri(quote(source, safe=":/@"))
    target_fs, target_dir = FileSystem.from_uri(target)
    archive_name = f"{hashlib.md5(source.encode()).hexdigest()}.warc.gz"
    temp_path = posixpath.join(target_dir, f".draft-{uuid4().hex}")
    try:
        with (
            source_fs.open_input_stream(source_path, compression=None) as source_file,
            target_fs.open_output_stream(temp_path, None, _CHUNK_BYTES) as archive_file,
            target_fs.open_output_stream(
                temp_path + INDEX_SUFFIX, None, _CHUNK_BYTES
            ) as index_file,
        ):
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=source_file, mode="rb"), _CHUNK_BYTES
            )
            record_count = _recompress_records(
                stream, archive_file, index_file, archive_name, level
            )
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        for suffix in ("", INDEX_SUFFIX):
            target_fs.delete_file(temp_path + suffix)
        return {"source": source, "records": 0, "error": str(error)}
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(
            temp_path + suffix, posixpath.join(target_dir, archive_name + suffix)
        )
    return {"source": source, "archive": archive_name, "records": record_count}


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite the gzipped archives in ``source`` with one gzip member per record, and index them.

    Each archive is decompressed in one streaming pass, so memory use is independent of archive and
    record size. Inputs may have one or more gzip members. Record bytes, order and duplicates are
    preserved. Each output archive gets a sidecar index with one JSON line per record. ``target``
    must be new or empty.

    Returns ``(source, archive, records, error)`` for each file. Corrupt files are omitted from
    ``target`` and reported in ``error``; the remaining files are still processed.
    """
    folder = Folder(spark, target)
    if folder.names():
        raise FileExistsError(f"{target} is not empty")
    folder.create()
    target_uri = folder.uri()

    def normalise_batches(batches: Batches) -> Batches:
        for batch in batches:
            reports = [
                _normalise_archive(path, target_uri, level)
                for path in batch["path"].tolist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    reader = spark.read.options(pathGlobFilter="*.gz", recursiveFileLookup=True)
    archives = reader.load(source, "binaryFile")
    return materialize(
        archives.select("path").mapInArrow(
            normalise_batches, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive, offset, length, record_type, target_uri)`` for each normalised record."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def _read_span(archive_uri: str, entries: list[dict]) -> Iterable[dict]:
    """Fetch nearby gzip members in a single range read and decompress each separately."""
    fs, path = FileSystem.from_uri(archive_uri)
    span_offset = entries[0]["offset"]
    with fs.open_input_file(path) as archive_file:
        span = archive_file.read_at(
            entries[-1]["offset"] + entries[-1]["length"] - span_offset, span_offset
        )
    for entry in entries:
        start = entry["offset"] - span_offset
        record = zlib.decompress(
            span[start : start + entry["length"]], 16 + zlib.MAX_WBITS
        )
        raw_header, _, block = record.removesuffix(_END_OF_RECORD).partition(
            _END_OF_RECORD
        )
        headers = _parse_headers(raw_header)
        http_head = None
        payload = block
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = block.partition(_END_OF_RECORD)
        yield entry | {"headers": headers, "http_head": http_head, "payload": payload}


def read_records(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read ``(archive, offset, headers, http_head, payload)`` records from normalised archives.

    Header names are lowercased. Pass a subset of ``read_index`` rows to fetch only those records.
    Reads are partitioned into spans of a few megabytes, so large archives are read in parallel.
    """
    folder_uri = Folder(spark, folder).uri()

    def read_batches(batches: Batches) -> Batches:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (archive, _), span_entries in groupby(
            entries, itemgetter("archive", "span")
        ):
            records = _read_span(f"{folder_uri}/{archive}", list(span_entries))
            yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)

    return (
        (read_index(spark, folder) if index is None else index)
        .selectExpr("archive", "offset", "length", f"offset DIV {_SPAN_BYTES} AS span")
        .repartition(shuffle_partitions(spark), "archive", "span")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_batches, from_arrow_schema(_RECORD_SCHEMA))
    )


def extract_page_captures(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each record.

    Size and digest are computed from the payload as read. A revisit inherits them from the response
    it references, whose page ID is ``refers_to``; they are null if that response is missing.
    """
    headers = col("headers")
    captures = materialize(
        records.select(
            headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("original_id"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = captures.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = captures.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = revisits.join(
        materialize(originals.distinct()), "original_id", "left"
    )
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id", "original_id"
    )
