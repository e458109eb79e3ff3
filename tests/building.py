"""Builders for small test inputs. All addresses, URLs and user agents in tests are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hitparade.sources.tables import SCHEMAS
from tests.comparing import to_hashable_rows

# 2024-01-01 00:00 UTC in epoch milliseconds.
BASE_TIME_MS = 1_704_067_200_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def timestamp_at(offset_ms: float) -> datetime:
    """Return the timestamp ``offset_ms`` milliseconds after ``BASE_TIME_MS``."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=offset_ms)


def us(offset_ms: int) -> int:
    """Return ``BASE_TIME_MS + offset_ms`` in epoch microseconds, matching ``collect_sorted``."""
    return (BASE_TIME_MS + offset_ms) * 1000


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a flat Spark DDL schema."""
    fields = [part.split() for part in schema.split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def lines(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_df(spark, "line STRING", [(text,) for text in texts])


def make_event(
    offset_ms,
    url="/a",
    ip="10.0.0.1",
    status="200",
    host="web",
    event_id=0,
    received=None,
):
    """Build a ``log_events`` row. Times are given in milliseconds after ``BASE_TIME_MS``."""
    received_at = timestamp_at(offset_ms if received is None else received)
    return (
        event_id,
        ip,
        timestamp_at(offset_ms),
        url,
        host,
        status,
        "Demo/1.0 (X; y)",
        received_at,
    )


def events(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, SCHEMAS["log_events"], rows)


def add_parquet_file(folder: Path, table: str, rows) -> None:
    """Atomically add a Parquet file with a standard table's schema to ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    pq.write_table(arrow_table(SCHEMAS[table], rows), folder / ".draft")
    (folder / ".draft").rename(folder / f"{file_index}.parquet")


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows in sorted order, nulls first, with timestamps in epoch microseconds."""
    return sorted(
        to_hashable_rows(df.toArrow()),
        key=lambda row: [(v is not None, v) for v in row],
    )
