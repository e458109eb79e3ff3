"""Search index sinks for reports: a server with a bulk API, or a directory of JSON Lines files.

Both accept documents as ``(index_name, document_id, doc_type, data, create_time, version,
sequence)`` and deduplicate by index and ID, keeping the highest version, then sequence. Ties go to
the latest write, so a replay overwrites a document and never creates a duplicate.
"""

import json
import urllib.request
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import islice
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    pmod,
    struct,
    timestamp_add,
    to_json,
    translate,
    unix_micros,
    unix_millis,
    xxhash64,
)

from hitparade.functions.times import to_local_timestamp
from hitparade.sources.stored import StoredTable

_INDEX_REQUEST_SCHEMA = (
    "index STRING, type STRING, id STRING, data STRING, create_time STRING, "
    "version BIGINT, sequence BIGINT, load BIGINT"
)
_NUM_BUCKETS = 256
_HTTP_VERSION_CONFLICT = 409


class BulkWriteError(RuntimeError):
    """The server did not accept every document of a bulk request."""


class SearchIndex(Protocol):
    """A document store keyed by stable IDs."""

    def upsert(self, documents: DataFrame) -> None:
        """Insert or replace documents, and raise if any of them could not be written."""


def _format_iso_timestamp(ts_col: str) -> Column:
    """Format a timestamp as an ISO-8601 UTC string with microsecond precision."""
    micros = pmod(unix_micros(ts_col), lit(1000))
    utc_time = timestamp_add(
        "MICROSECOND", micros, to_local_timestamp(unix_millis(ts_col))
    )
    return concat(translate(utc_time.cast("string"), " ", "T"), lit("Z"))


class FolderIndex:
    """Search indexes stored as JSON Lines, with one index request per document.

    An upsert rewrites only the affected buckets. IDs that differ only in their last eight
    characters (about a day of window ends) share a bucket, which limits write amplification for
    streaming jobs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        bucket = pmod(xxhash64(left("id", length("id") - 8)), lit(_NUM_BUCKETS))
        self._table = StoredTable(
            spark, path, _INDEX_REQUEST_SCHEMA, bucket, file_format="json"
        )

    def read(self) -> DataFrame:
        """Read the current documents from all indexes in the directory."""
        return self._table.read().selectExpr(
            "index AS index_name",
            "id AS document_id",
            "type AS doc_type",
            "data",
            "timestamp(create_time) AS create_time",
        )

    def upsert(self, documents: DataFrame) -> None:
        def deduplicate_requests(requests: DataFrame) -> DataFrame:
            latest = F.max(
                struct("version", "sequence", "load", "type", "create_time", "data")
            )
            deduplicated = requests.groupBy("index", "id").agg(latest.alias("winner"))
            return deduplicated.select("index", "id", "winner.*")

        load_id = self._table.progress.get("loads", 0) + 1
        requests = documents.select(
            col("index_name").alias("index"),
            col("doc_type").alias("type"),
            col("document_id").alias("id"),
            "data",
            _format_iso_timestamp("create_time").alias("create_time"),
            "version",
            "sequence",
            lit(load_id).alias("load"),
        )
        self._table.merge(requests, deduplicate_requests, {"loads": load_id})


def http_post(url: str, body: bytes, headers: Mapping[str, str]) -> bytes:
    """Send a POST request and return the response body, raising on HTTP errors."""
    request = urllib.request.Request(url, body, dict(headers), method="POST")
    with urllib.request.urlopen(request, timeout=120) as response:
        return response.read()


@dataclass(frozen=True)
class HttpIndex:
    """An Elasticsearch-compatible sink that sends bulk requests from the executors.

    Set ``mapping_types`` for version 6 servers, which require a document type. The server compares
    versions only, so ``sequence`` does not break ties across separate upserts.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    mapping_types: bool = False
    batch_size: int = 500
    post: Callable[[str, bytes, Mapping[str, str]], bytes] = http_post

    def bulk_entries(self, documents: DataFrame) -> DataFrame:
        """Build one bulk API ``entry`` (action line and source line) per deduplicated document."""
        action = struct(
            col("index_name").alias("_index"),
            *([col("doc_type").alias("_type")] if self.mapping_types else []),
            col("document_id").alias("_id"),
            greatest("version", lit(0)).alias("version"),
            lit("external_gte").alias("version_type"),
        )
        source = struct(
            "data", _format_iso_timestamp("create_time").alias("create_time")
        )
        entry = concat_ws(
            "\n",
            to_json(struct(action.alias("index"))),
            to_json(source, {"ignoreNullFields": "false"}),
        )
        latest = F.max(struct("version", "sequence", "doc_type", "create_time", "data"))
        deduplicated = documents.groupBy("index_name", "document_id").agg(
            latest.alias("winner")
        )
        return deduplicated.select("*", "winner.*").select(entry.alias("entry"))

    def send(self, entries: Iterable[str]) -> None:
        """Post entries in batches, ignoring conflicts because a newer version is already stored."""
        entries = iter(entries)
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        while batch := list(islice(entries, self.batch_size)):
            body = "".join(f"{entry}\n" for entry in batch).encode()
            response = json.loads(
                self.post(f"{self.url.rstrip('/')}/_bulk", body, headers)
            )
            results = [item["index"] for item in response.get("items", [])]
            if len(results) != len(batch):
                raise BulkWriteError(
                    f"sent {len(batch)} documents, got {len(results)} answers"
                )
            errors = [
                r
                for r in results
                if "error" in r and r["status"] != _HTTP_VERSION_CONFLICT
            ]
            if errors:
                raise BulkWriteError(
                    f"{len(errors)} documents refused, the first: {errors[0]}"
                )

    def upsert(self, documents: DataFrame) -> None:
        entries = self.bulk_entries(documents)
        entries.foreachPartition(lambda rows: self.send(row.entry for row in rows))
