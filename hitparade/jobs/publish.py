"""Jobs that write event tables to a topic or text files, and raw log lines to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hitparade.functions.lines import format_log_line, log_line_rejection_reason
from hitparade.operators.parsing import filter_invalid
from hitparade.sources.text import replace_lines
from hitparade.sources.topics import Topic, encode_records
from hitparade.streaming.runner import start_batches


def with_log_lines(events: DataFrame) -> DataFrame:
    """Keep events that round-trip through the parser and add their three-field log ``line``."""
    return events.filter(log_line_rejection_reason().isNull()).withColumn(
        "line", format_log_line()
    )


def _quarantine_invalid_events(events: DataFrame, rejects_path: str) -> None:
    filter_invalid(events.withColumn("reason", log_line_rejection_reason())).write.mode(
        "append"
    ).parquet(rejects_path)


def publish_events(events: DataFrame, topic: Topic, rejects_path: str) -> None:
    """Publish events as unkeyed log lines.

    Invalid events are appended to ``rejects_path`` with a rejection reason.
    """
    topic.publish(encode_records(with_log_lines(events)))
    _quarantine_invalid_events(events, rejects_path)


def export_events(events: DataFrame, output_path: str, rejects_path: str) -> str | None:
    """Export events as log files, replacing ``output_path``.

    Invalid events are appended to ``rejects_path``. Returns the path the previous export was moved
    to, if there was one.
    """
    previous_export_path = replace_lines(with_log_lines(events), output_path)
    _quarantine_invalid_events(events, rejects_path)
    return previous_export_path


def start_publishing_lines(
    lines: DataFrame,
    topic: Topic,
    folder: str,
    key: str | None = None,
    every: int | None = None,
) -> StreamingQuery:
    """Publish a stream of raw lines, keyed by the column ``key``, with a checkpoint in ``folder``.

    Delivery is at-least-once: a clean restart produces no duplicates, and a crash replays at most
    one micro-batch.
    """
    records = encode_records(lines, key)
    return start_batches(
        records, lambda df, _: topic.publish(df), folder, "shipping", every
    )
