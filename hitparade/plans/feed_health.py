"""Completeness and timeliness checks for logs and reports."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.functions.times import MAX_OUT_OF_ORDERNESS
from hitparade.jobs.ingest import parse_message_events
from hitparade.operators import feed_health
from hitparade.plans import sql_parts as sql
from hitparade.sources.tables import read_table, table_path
from hitparade.sources.topics import FolderTopic, decode_lines


def find_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing five-minute reports per index, as ranges to backfill."""
    return feed_health.find_missing_windows(
        read_table(spark, data_dir, "report_documents")
    )


FIND_REPORT_GAPS_SQL = """
WITH present AS (
    SELECT DISTINCT index_name, epoch_ms(create_time) AS mark
    FROM report_documents
    WHERE report_text IS NOT NULL AND epoch_us(create_time) % 300000000 = 0
)
SELECT index_name, mark + 300000 AS first_missing,
       lead(mark) OVER (PARTITION BY index_name ORDER BY mark) - 300000 AS last_missing,
       (last_missing - mark) // 300000 AS missing_windows
FROM present
QUALIFY missing_windows > 0
"""


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that were reported more than once with different text."""
    return feed_health.conflicting_reports(
        read_table(spark, data_dir, "report_documents")
    )


CONFLICTING_REPORTS_SQL = """
SELECT index_name, create_time, count(*) AS reports, count(DISTINCT report_text) AS versions,
       first(report_id ORDER BY queued_at, report_id) AS first_report_id,
       last(report_id ORDER BY queued_at, report_id) AS last_report_id
FROM report_documents
WHERE report_text IS NOT NULL AND create_time IS NOT NULL
GROUP BY ALL
HAVING versions > 1
"""


def partition_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-to-broker delay per partition and hour to find lagging partitions."""
    messages = FolderTopic(spark, table_path(data_dir, "topic_messages")).read()
    return feed_health.partition_delays(
        parse_message_events(messages, "drop"), MAX_OUT_OF_ORDERNESS
    )


PARTITION_DELAYS_SQL = f"""
WITH messages AS (
    SELECT *, epoch_us(broker_time) // 1000 AS stored_ms, stored_ms - ms AS delay
    FROM {sql.short_events(sql.TOPIC_LINES)}
)
SELECT (stored_ms // 3600000 + 1) * 3600000 AS window_end, partition_id, count(*) AS messages,
       count(*) FILTER (delay > 5000) AS overdue,
       min(delay) AS min_delay_ms, max(delay) AS max_delay_ms
FROM messages
GROUP BY ALL
"""


def reconcile_topic_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the log files to find lost, duplicated or corrupted lines."""
    messages = FolderTopic(spark, table_path(data_dir, "topic_messages")).read()
    lines = read_table(spark, data_dir, "log_lines")
    return feed_health.reconcile_lines(lines, decode_lines(messages))


RECONCILE_TOPIC_WITH_FILES_SQL = f"""
SELECT line, coalesce(files.n, 0) AS in_files, coalesce(messages.n, 0) AS in_topic,
       CASE WHEN in_topic < in_files THEN 'lost'
            WHEN in_files = 0 THEN 'unknown' ELSE 'doubled' END AS verdict
FROM (SELECT line, count(*) AS n FROM log_lines GROUP BY line) files
FULL JOIN (SELECT line, count(line) AS n FROM {sql.TOPIC_LINES} GROUP BY line) messages USING (line)
WHERE in_files != in_topic
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return feed_health.consumer_lag(
        commits, read_table(spark, data_dir, "topic_messages")
    )


CONSUMER_LAG_SQL = f"""
WITH places AS (
    SELECT group_name, topic, partition_id FROM offset_commits
    UNION
    SELECT group_name, topic, partition_id
    FROM (SELECT DISTINCT group_name, topic FROM offset_commits) JOIN topic_messages USING (topic)
)
SELECT group_name, topic, partition_id, next_offset, count(msg_offset) AS messages,
       count(*) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS unread,
       min(broker_time) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS oldest_unread
FROM places
LEFT JOIN {sql.COMMITTED_OFFSETS} USING (group_name, topic, partition_id)
LEFT JOIN topic_messages USING (topic, partition_id)
GROUP BY ALL
"""


def lateness_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that the streaming aggregation would drop for each watermark delay."""
    return feed_health.lateness_by_allowance(read_table(spark, data_dir, "log_events"))


LATENESS_BY_ALLOWANCE_SQL = f"""
WITH events AS (
    SELECT ms, max(ms) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM {sql.TIMED_EVENTS}
), misses AS (
    SELECT allowance_seconds, ms, len([
        i FOR i IN range(1, 13) IF (ms // 300000 + i) * 300000 <= newest - allowance_seconds * 1000
    ]) AS missed
    FROM (SELECT unnest([0, 5, 60, 300, 3600])::BIGINT AS allowance_seconds)
    LEFT JOIN events ON true
)
SELECT allowance_seconds, count(ms) AS events,
       count(*) FILTER (missed BETWEEN 1 AND 11) AS partly_lost,
       count(*) FILTER (missed = 12) AS wholly_lost, sum(missed)::BIGINT AS missed_windows
FROM misses
GROUP BY allowance_seconds
"""


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five minutes in which no records were received from a host."""
    return feed_health.host_silences(read_table(spark, data_dir, "log_events"))


HOST_SILENCES_SQL = """
WITH silences AS (
    SELECT host, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY host ORDER BY received_at) AS silent_until
    FROM log_events
    WHERE host IS NOT NULL
    QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 300000000
)
SELECT s.*, count(e.event_id) AS held_back
FROM silences s
LEFT JOIN log_events e ON e.host = s.host AND e.received_at >= s.silent_until
    AND e.event_time > s.silent_from AND e.event_time < s.silent_until
GROUP BY ALL
"""
