"""Schemas and batch and streaming readers for the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitparade.sources.folders import Folder

_NUMBERED_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "log_events": (
        "event_id BIGINT, ip STRING, event_time TIMESTAMP, url STRING, host STRING, "
        "http_status STRING, user_agent STRING, received_at TIMESTAMP"
    ),
    "log_lines": _NUMBERED_LINES_SCHEMA,
    "extended_log_lines": _NUMBERED_LINES_SCHEMA,
    "topic_messages": (
        "topic STRING, partition_id BIGINT, msg_offset BIGINT, msg_key BINARY, "
        "msg_value BINARY, broker_time TIMESTAMP"
    ),
    "offset_commits": (
        "group_name STRING, topic STRING, partition_id BIGINT, next_offset BIGINT, "
        "committed_at TIMESTAMP"
    ),
    "partial_counts": (
        "partial_id BIGINT, collector STRING, url STRING, window_end BIGINT, hits BIGINT, "
        "sent_at TIMESTAMP"
    ),
    "report_documents": (
        "report_id BIGINT, index_name STRING, report_text STRING, create_time TIMESTAMP, "
        "queued_at TIMESTAMP"
    ),
    "ip_labels": "ip STRING, is_bot BOOLEAN",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table. The explicit schema avoids schema inference from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a single Parquet file, or files from a directory or glob as they appear."""
    if Folder(spark, path).is_file():
        # Spark streams only directories and globs, so wrap the file name in a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a standard table in place; existing rows arrive in the first micro-batch."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
