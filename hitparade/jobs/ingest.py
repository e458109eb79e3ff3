"""Ingest raw logs into typed tables and quarantine malformed records."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hitparade.functions.times import utc_date
from hitparade.operators.feed_health import get_committed_offsets
from hitparade.operators.parsing import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    OnError,
    filter_valid,
    parse_access_log,
    parse_extended_log,
    parse_access_log_lenient,
    parse_mixed_log,
    filter_invalid,
)
from hitparade.operators.reports import validate_reports, parse_report_entries
from hitparade.session import cached
from hitparade.sources.appended import append_once
from hitparade.sources.folders import Folder
from hitparade.sources.scratch import materialize
from hitparade.sources.stored import StoredTable
from hitparade.sources.topics import Topic, decode_lines
from hitparade.streaming.runner import start_appending, start_batches

MESSAGE_EVENT_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, ip STRING, event_time TIMESTAMP, url STRING, "
    "event_date DATE"
)
DELIVERED_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, line STRING"

# Columns stored in the quarantine for a malformed message, in addition to the reason.
MESSAGE_ORIGIN = ("topic", "partition_id", "msg_offset", "msg_value")

_FILE_KEY = ["source", "file_name"]
_ORIGIN_SCHEMA = "load INT, source STRING, file_name STRING, line_no BIGINT"


def parse_message_events(
    messages: DataFrame, on_error: OnError, max_ahead: int | None = None
) -> DataFrame:
    """Parse messages. Event times more than ``max_ahead`` past the broker timestamp are invalid."""
    max_event_millis = (
        None if max_ahead is None else unix_millis("broker_time") + max_ahead
    )
    return parse_access_log(decode_lines(messages), on_error, max_event_millis)


def start_topic_ingest(
    messages: DataFrame, folder: str, every: int | None = None
) -> list[StreamingQuery]:
    """Write each message exactly once to the date-partitioned ``folder/events`` or the quarantine.

    Each message is read and parsed once. Micro-batches are rebalanced to avoid small files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raw_if_invalid = when(isnotnull("reason"), col("msg_value"))
        parsed = parse_message_events(batch, "flag").withColumn(
            "msg_value", raw_if_invalid
        )
        with cached(
            parsed.select(*MESSAGE_ORIGIN, "ip", "event_time", "url", "reason")
        ) as flagged:
            dated_events = filter_valid(flagged).withColumn(
                "event_date", utc_date("event_time")
            )
            events = dated_events.drop("topic", "msg_value").hint(
                "rebalance", "event_date"
            )
            append_once(events, f"{folder}/events", batch_id, ["event_date"])
            invalid_messages = filter_invalid(flagged).select(*MESSAGE_ORIGIN, "reason")
            append_once(
                invalid_messages.hint("rebalance"), f"{folder}/quarantine", batch_id
            )

    return [start_batches(messages, write_batch, folder, "events", every)]


def resume_consumer_group(
    topic: Topic, commits: DataFrame, group: str, joined_at: datetime, folder: str
) -> DataFrame:
    """Stream the topic starting from the committed offsets of consumer group ``group``.

    Each partition starts at its latest commit, even if that rewound the offset, or at ``joined_at``
    if it has no commit. The first call saves the per-partition offsets to ``folder``, so later
    commits do not affect a restart. The commits themselves are never modified.
    """
    work_dir = Folder(commits.sparkSession, folder)
    offsets_file = "start_positions.json"
    if not work_dir.exists(offsets_file):
        group_commits = commits.filter(
            (col("group_name") == group) & (col("topic") == topic.name)
        )
        committed_offsets = get_committed_offsets(group_commits).select(
            "partition_id", "next_offset"
        )
        work_dir.publish_text(
            offsets_file,
            json.dumps([sorted(committed_offsets.collect()), joined_at.isoformat()]),
        )
    offsets, first_joined_at = json.loads(work_dir.read_text(offsets_file))
    return topic.stream_from(dict(offsets), datetime.fromisoformat(first_joined_at))


def start_raw_line_ingest(
    messages: DataFrame, folder: str, every: int | None = None
) -> StreamingQuery:
    """Append each message's partition, offset and decoded value to ``folder/lines`` exactly once."""
    lines = decode_lines(messages).select("partition_id", "msg_offset", "line")
    return start_appending(lines, folder, "lines", every)


def load_extended_logs(lines: DataFrame, folder: str) -> DataFrame:
    """Append six-field lines to the two tables in ``folder`` in a single write, and return both.

    Valid events go to ``table=events``. Malformed lines, with their raw text and a ``reason``, go
    to ``table=quarantine``.
    """
    flagged = parse_extended_log(lines, "flag").withColumns(
        {
            "line": when(isnotnull("reason"), col("line")),
            "table": when(isnull("reason"), "events").otherwise("quarantine"),
        }
    )
    flagged.write.mode("append").partitionBy("table").parquet(folder)
    return lines.sparkSession.read.schema(flagged.schema).parquet(folder)


def read_extended_events(lines: DataFrame, folder: str) -> DataFrame:
    """Run ``load_extended_logs`` and return the event table in ``folder``."""
    stored = load_extended_logs(lines, folder)
    return stored.filter("table = 'events'").drop("line", "reason", "table")


def recover_rankings(documents: DataFrame, quarantine: str) -> DataFrame:
    """Return the entries of all valid reports and append invalid documents to ``quarantine``."""
    validated = materialize(validate_reports(documents))
    filter_invalid(validated).write.mode("append").parquet(quarantine)
    return parse_report_entries(filter_valid(validated))


class MixedLogStore:
    """Event and quarantine tables for log files in the short and extended formats.

    Both are partitioned by load. New files are appended, and reloading a file rewrites only the
    partition that previously contained it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        event_schema = f"{_ORIGIN_SCHEMA}, layout STRING, {EVENT_SCHEMA}"
        quarantine_schema = f"{_ORIGIN_SCHEMA}, line STRING, reason STRING"
        self.events = StoredTable(spark, f"{folder}/events", event_schema, col("load"))
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", quarantine_schema, col("load")
        )

    def load(self, lines: DataFrame) -> None:
        """Load complete files, given as ``(source, file_name, line_no, line)`` rows."""
        raw_if_invalid = when(isnotnull("reason"), col("line"))
        flagged = materialize(
            parse_mixed_log(lines, "flag").withColumn("line", raw_if_invalid)
        )
        events = filter_valid(flagged).select(
            *_FILE_KEY, "line_no", "layout", *EVENT_FIELDS
        )
        bad_lines = filter_invalid(flagged).select(
            *_FILE_KEY, "line_no", "line", "reason"
        )
        self._replace_files(self.events, flagged, events)
        self._replace_files(self.quarantine, flagged, bad_lines)

    @staticmethod
    def _replace_files(table: StoredTable, lines: DataFrame, df: DataFrame) -> None:
        load_id = table.progress.get("loads", 0) + 1
        df = df.withColumn("load", lit(load_id))
        affected_partitions = {str(load_id)}
        if table.partitions:
            file_keys = materialize(lines.select(*_FILE_KEY).distinct())
            affected_partitions |= table.partitions_of(
                table.read().join(file_keys, _FILE_KEY, "left_semi")
            )
            df = df.unionByName(
                table.read(affected_partitions).join(file_keys, _FILE_KEY, "left_anti")
            )
        table.replace(affected_partitions, df, {"loads": load_id})

    def quality_report(self) -> DataFrame:
        """Return each file's extended, short and malformed line counts and its event-time range."""
        lines = self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy(*_FILE_KEY).agg(
            expr("count_if(layout = 'extended') AS extended_lines"),
            expr("count_if(layout = 'short') AS short_lines"),
            count("reason").alias("bad_lines"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )


class RepairableLogStore:
    """Event and quarantine tables for three-field logs; quarantined lines can be repaired later.

    Each load has a partition in both tables. Its repaired lines go to a separate event partition,
    so retrying an interrupted repair overwrites them instead of creating duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        origin_schema = "file_name STRING, line_no BIGINT"
        event_schema = f"{origin_schema}, repaired BOOLEAN, ip STRING, event_time TIMESTAMP, url STRING"
        quarantine_schema = f"{origin_schema}, line STRING, reason STRING"
        self.events = StoredTable(spark, f"{folder}/events", event_schema)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", quarantine_schema)

    def load(self, load_id: int, lines: DataFrame) -> None:
        """Load ``(file_name, line_no, line)`` rows, unless ``load_id`` is already committed."""
        if str(load_id) not in self.quarantine.progress:
            self._store(parse_access_log(lines, "flag"), str(load_id), repaired=False)

    def repair(self) -> None:
        """Move quarantined lines that ``parse_access_log_lenient`` accepts to the event table."""
        for load_id in sorted(self.quarantine.partitions):
            if not self.quarantine.progress[load_id]:
                self._store(
                    parse_access_log_lenient(self.quarantine.read([load_id])),
                    load_id,
                    repaired=True,
                )

    def _store(self, parsed: DataFrame, load_id: str, repaired: bool) -> None:
        flagged = materialize(
            parsed.withColumn("line", expr("nvl2(reason, line, NULL)"))
        )
        events = (
            filter_valid(flagged).drop("line").withColumn("repaired", lit(repaired))
        )
        partition = f"{load_id}_repaired" if repaired else load_id
        self.events.replace([partition], events, into=partition)
        bad_lines = filter_invalid(flagged).select(
            "file_name", "line_no", "line", "reason"
        )
        self.quarantine.replace(
            [load_id], bad_lines, {load_id: int(repaired)}, into=load_id
        )
