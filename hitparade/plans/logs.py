"""Reading and writing log lines: parsers, text files and topics."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hitparade.jobs import ingest, publish
from hitparade.operators import parsing
from hitparade.plans import sql_parts as sql
from hitparade.sources.appended import read_appended
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.tables import read_table, stream_table, table_path
from hitparade.sources.text import read_lines, write_lines
from hitparade.sources.topics import READER_GROUP, FolderTopic, decode_lines
from hitparade.streaming.runner import await_queries

READER_START = datetime(2024, 4, 2, 12, tzinfo=timezone.utc)


def _published(topic: FolderTopic) -> DataFrame:
    return decode_lines(topic.read()).selectExpr(
        "topic", "string(msg_key) AS msg_key", "line"
    )


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse three-field lines into typed events, flagging each malformed line with a reason."""
    events = parsing.parse_access_log(read_table(spark, data_dir, "log_lines"), "flag")
    return events.select("file_name", "line_no", "ip", "event_time", "url", "reason")


PARSE_ACCESS_LOG_SQL = f"""
SELECT file_name, line_no, if(ms IS NULL, NULL, pieces[1]) AS ip,
       make_timestamptz(ms * 1000) AS event_time, if(ms IS NULL, NULL, pieces[3]) AS url,
       CASE WHEN len(pieces) < 3 THEN 'too_few_fields'
            WHEN ms IS NULL THEN 'bad_timestamp' END AS reason
FROM {sql.short_lines("log_lines")}
"""


def parse_extended_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six-field lines into event and quarantine tables and return the rows of both."""
    lines = read_table(spark, data_dir, "extended_log_lines")
    loaded_rows = ingest.load_extended_logs(lines, scratch_folder(spark, "extended"))
    return loaded_rows.select("file_name", "line_no", *parsing.EVENT_FIELDS, "reason")


PARSE_EXTENDED_LOG_SQL = f"""
SELECT file_name, line_no, valid.ip, make_timestamptz(extended_ms * 1000) AS event_time,
       valid.url, valid.host, valid.http_status, valid.user_agent,
       CASE WHEN fields['ip'] = '' THEN 'bad_layout'
            WHEN extended_ms IS NULL THEN 'bad_timestamp' END AS reason
FROM (
    SELECT *, if(extended_ms IS NULL, NULL, fields) AS valid
    FROM {sql.extended_lines("extended_log_lines")}
)
"""


def ingest_mixed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both log formats into one event table and return a per-file data quality report."""
    short_lines, extended_lines = (
        read_table(spark, data_dir, table).withColumn("source", lit(table))
        for table in ("log_lines", "extended_log_lines")
    )
    store = ingest.MixedLogStore(spark, scratch_folder(spark, "mixed"))
    store.load(short_lines.unionByName(extended_lines))
    return store.quality_report()


INGEST_MIXED_LOGS_SQL = f"""
WITH lines AS (
    SELECT 'log_lines' AS source, * FROM log_lines
    UNION ALL
    SELECT 'extended_log_lines', * FROM extended_log_lines
)
SELECT source, file_name, count(extended_ms) AS extended_lines,
       count(ms) FILTER (extended_ms IS NULL) AS short_lines,
       count(*) FILTER (extended_ms IS NULL AND ms IS NULL) AS bad_lines,
       make_timestamptz(min(coalesce(extended_ms, ms)) * 1000) AS first_time,
       make_timestamptz(max(coalesce(extended_ms, ms)) * 1000) AS last_time
FROM {sql.short_lines(sql.extended_lines("lines"))}
GROUP BY ALL
"""


def job_repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malformed three-field lines, parsed if whitespace or timestamp repair succeeds."""
    store = ingest.RepairableLogStore(spark, scratch_folder(spark, "repair"))
    store.load(1, read_table(spark, data_dir, "log_lines"))
    store.repair()
    unrepaired_lines = store.quarantine.read().selectExpr(
        "file_name", "line_no", "false AS repaired"
    )
    return (
        store.events.read()
        .filter("repaired")
        .unionByName(unrepaired_lines, allowMissingColumns=True)
    )


JOB_REPAIR_QUARANTINE_SQL = rf"""
WITH resplit AS (
    SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS parts, parts[2] AS stamp
    FROM {sql.short_lines("log_lines")}
    WHERE ms IS NULL
), as_extended AS (
    SELECT *, '- ' || stamp || ' - - - ""' AS line FROM resplit
), timed AS (
    SELECT *, CASE WHEN len(parts) < 3 THEN NULL
        WHEN regexp_full_match(stamp, '[0-9]{{13}}') THEN stamp::BIGINT
        WHEN regexp_full_match(stamp, '[0-9]{{16}}') THEN stamp::BIGINT // 1000
        WHEN regexp_full_match(stamp, '[0-9]{{10}}[.][0-9]{{3}}')
            THEN replace(stamp, '.', '')::BIGINT
        ELSE extended_ms END AS ms
    FROM {sql.extended_lines("as_extended")}
)
SELECT file_name, line_no, ms IS NOT NULL AS repaired, if(repaired, parts[1], NULL) AS ip,
       make_timestamptz(ms * 1000) AS event_time, if(repaired, parts[3], NULL) AS url
FROM timed
"""


def extract_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed event time and the broker timestamp of each valid message."""
    messages = FolderTopic(spark, table_path(data_dir, "topic_messages")).read()
    events = ingest.parse_message_events(messages, "drop")
    return events.select("partition_id", "msg_offset", "event_time", "broker_time")


EXTRACT_EVENT_TIME_SQL = f"""
SELECT partition_id, msg_offset, event_time, broker_time FROM {sql.short_events(sql.TOPIC_LINES)}
"""


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each serializable event as a three-field log line."""
    events = read_table(spark, data_dir, "log_events")
    return publish.with_log_lines(events).select("event_id", "line")


FORMAT_LOG_LINES_SQL = f"SELECT event_id, line FROM {sql.SERIALIZABLE_EVENTS}"


def source_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived lines to text files and read them back, one row per line."""
    folder = f"{scratch_folder(spark, 'text')}/logs"
    write_lines(read_table(spark, data_dir, "log_lines"), folder)
    return read_lines(spark, folder).select("line")


SOURCE_TEXT_LINES_SQL = f"SELECT line FROM {sql.FILE_LINES}"


def sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert six-field logs to three-field text files for the file job and read them back."""
    folder = scratch_folder(spark, "converted")
    lines = read_table(spark, data_dir, "extended_log_lines")
    events = ingest.read_extended_events(lines, f"{folder}/parsed")
    publish.export_events(events, f"{folder}/logs", f"{folder}/rejects")
    return read_lines(spark, f"{folder}/logs").select("line")


SINK_TEXT_LINES_SQL = rf"""
SELECT fields['ip'] || ' ' || extended_ms || ' ' || fields['url'] AS line
FROM {sql.extended_lines("extended_log_lines")}
WHERE extended_ms IS NOT NULL AND NOT regexp_matches(fields['ip'] || fields['url'], '[\r\n]')
"""


def job_export_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table to log files and return each distinct line with its count."""
    folder = scratch_folder(spark, "export")
    events = read_table(spark, data_dir, "log_events")
    publish.export_events(events, f"{folder}/logs", f"{folder}/rejects")
    return (
        read_lines(spark, f"{folder}/logs")
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )


JOB_EXPORT_LOG_FILES_SQL = (
    f"SELECT line, count(*) AS copies FROM {sql.SERIALIZABLE_EVENTS} GROUP BY line"
)


def job_publish_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table as log lines with no message key and read the messages back."""
    folder = scratch_folder(spark, "publish")
    topic = FolderTopic(spark, f"{folder}/topic")
    publish.publish_events(
        read_table(spark, data_dir, "log_events"), topic, f"{folder}/rejects"
    )
    return _published(topic)


JOB_PUBLISH_LOG_LINES_SQL = f"SELECT 'test-top10' AS topic, NULL::VARCHAR AS msg_key, line FROM {sql.SERIALIZABLE_EVENTS}"


def sink_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines to the topic, keyed by file name, and read the messages back."""
    folder = scratch_folder(spark, "shipping")
    topic = FolderTopic(spark, f"{folder}/topic")
    lines = stream_table(spark, data_dir, "log_lines")
    await_queries(publish.start_publishing_lines(lines, topic, folder, key="file_name"))
    return _published(topic)


SINK_KAFKA_SQL = (
    "SELECT 'test-top10' AS topic, file_name AS msg_key, line FROM log_lines"
)


def source_kafka_lines(
    spark: SparkSession, data_dir: str, joined_at: datetime = READER_START
) -> DataFrame:
    """Resume the live consumer group from its committed offsets and return the consumed lines."""
    folder = scratch_folder(spark, "subscription")
    topic = FolderTopic(spark, table_path(data_dir, "topic_messages"))
    commits = read_table(spark, data_dir, "offset_commits")
    messages = ingest.resume_consumer_group(
        topic, commits, READER_GROUP, joined_at, folder
    )
    await_queries(ingest.start_raw_line_ingest(messages, folder))
    return read_appended(spark, f"{folder}/lines", ingest.DELIVERED_SCHEMA)


SOURCE_KAFKA_LINES_SQL = f"""
SELECT partition_id, msg_offset, line
FROM {sql.TOPIC_LINES}
LEFT JOIN (FROM {sql.COMMITTED_OFFSETS} WHERE group_name = 'consumer-group') USING (topic, partition_id)
WHERE if(next_offset IS NULL, broker_time >= '{READER_START}', msg_offset >= next_offset)
"""
