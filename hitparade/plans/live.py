"""Live and incremental jobs run against archived messages, events and files."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitparade.functions.times import timestamp_literal
from hitparade.jobs.files import IncrementalTopUrls
from hitparade.jobs.ingest import (
    MESSAGE_EVENT_SCHEMA,
    resume_consumer_group,
    start_topic_ingest,
)
from hitparade.jobs.live import LiveTopUrls
from hitparade.jobs.publish import publish_events
from hitparade.operators.ranking import RANKING_COLUMNS
from hitparade.operators.reports import parse_report_entries
from hitparade.plans import sql_parts as sql
from hitparade.plans.logs import READER_START, SOURCE_KAFKA_LINES_SQL
from hitparade.sources.appended import read_appended
from hitparade.sources.replay import Replay, assign_delivery_by_hash
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.search_index import FolderIndex
from hitparade.sources.tables import read_table, table_path
from hitparade.sources.text import stream_lines
from hitparade.sources.topics import READER_GROUP, FolderTopic
from hitparade.streaming.runner import await_queries

RESTART_TIME = datetime(2024, 3, 31, 12, tzinfo=timezone.utc)


def _build_two_batch_replay(
    spark: SparkSession, data_dir: str, cutoff: datetime, folder: str
) -> Replay:
    messages = FolderTopic(spark, table_path(data_dir, "topic_messages")).read()
    is_second_batch = col("broker_time") >= timestamp_literal(cutoff)
    return Replay(
        messages.withColumn("delivery", is_second_batch.cast("int")), f"{folder}/topic"
    )


def job_live_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job on the archived topic, print closed windows and return their documents."""
    folder = scratch_folder(spark, "live")
    topic = FolderTopic(spark, table_path(data_dir, "topic_messages"))
    index = FolderIndex(spark, f"{folder}/index")
    await_queries(*LiveTopUrls(folder, index=index).start(topic.stream(), every=None))
    return index.read().selectExpr(
        "bigint(document_id) AS window_end", "data", "create_time"
    )


JOB_LIVE_TOP10_SQL = f"""
WITH events AS {sql.short_events(sql.TOPIC_LINES)}
SELECT window_end, report AS data, make_timestamptz(window_end * 1000) AS create_time
FROM {sql.reports(sql.top(10, sql.sliding_counts("events", sql.is_closed("events"))))}
"""


def job_live_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Run the live job up to ``restart_at``, resume it, then restart it with no new data."""
    folder = scratch_folder(spark, "resume")
    replay = _build_two_batch_replay(spark, data_dir, restart_at, folder)
    job = LiveTopUrls(folder, echo=False)
    for batch_index in range(3):
        replay.deliver(batch_index)
        await_queries(*job.start(replay.stream(), every=None))
    return job.rankings(spark)


JOB_LIVE_RESUME_SQL = f"""
WITH events AS {sql.short_events(sql.TOPIC_LINES)},
early AS (FROM events WHERE broker_time < '{RESTART_TIME}')
SELECT *, 1::BIGINT AS run_no
FROM {sql.top(10, sql.sliding_counts("early", sql.is_closed("early")))}
UNION ALL
SELECT *, 2
FROM {sql.top(10, sql.sliding_counts("events", sql.is_closed("events")))}
WHERE NOT coalesce({sql.is_closed("early")}, false)
"""


def job_live_takeover(
    spark: SparkSession, data_dir: str, joined_at: datetime = READER_START
) -> DataFrame:
    """Start the live job from the stopped consumer group's offsets and return its rankings."""
    folder = scratch_folder(spark, "takeover")
    topic = FolderTopic(spark, table_path(data_dir, "topic_messages"))
    commits = read_table(spark, data_dir, "offset_commits")
    job = LiveTopUrls(folder, index=FolderIndex(spark, f"{folder}/index"))
    await_queries(
        *job.start(
            resume_consumer_group(topic, commits, READER_GROUP, joined_at, folder),
            every=None,
        )
    )
    return job.rankings(spark).select(*RANKING_COLUMNS)


JOB_LIVE_TAKEOVER_SQL = f"""
WITH delivered AS ({SOURCE_KAFKA_LINES_SQL}), events AS {sql.short_events("delivered")}
SELECT * FROM {sql.top(10, sql.sliding_counts("events", sql.is_closed("events")))}
"""


def job_events_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (events to topic to index) and return the indexed rankings."""
    folder = scratch_folder(spark, "chain")
    topic = FolderTopic(spark, f"{folder}/topic")
    index = FolderIndex(spark, f"{folder}/index")
    publish_events(
        read_table(spark, data_dir, "log_events"), topic, f"{folder}/rejects"
    )
    job = LiveTopUrls(folder, strict=True, index=index, echo=False)
    await_queries(*job.start(topic.stream(), every=None))
    documents = index.read().selectExpr(
        "bigint(document_id) AS window_end", "data AS report_text"
    )
    return parse_report_entries(documents).select(*RANKING_COLUMNS)


JOB_EVENTS_TO_INDEX_SQL = f"""
WITH events AS {sql.SERIALIZABLE_EVENTS}
SELECT * FROM {sql.top(10, sql.sliding_counts("events", sql.is_closed("events")))}
"""


def job_file_incremental(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Process the archived files in batches and return the stored hourly top five."""
    folder = scratch_folder(spark, "incremental")
    lines = read_table(spark, data_dir, "log_lines")
    batched_lines = lines.select(
        "line", assign_delivery_by_hash(num_batches, "file_name").alias("delivery")
    )
    replay = Replay(batched_lines, f"{folder}/logs", "text")
    job = IncrementalTopUrls(folder)
    for _ in replay:
        await_queries(*job.start(stream_lines(spark, replay.inbox), every=None))
    return job.rankings(spark)


JOB_FILE_INCREMENTAL_SQL = (
    f"SELECT * FROM {sql.top(5, sql.hourly_counts(sql.short_events(sql.FILE_LINES)))}"
)


def stream_ingest_events(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Ingest the topic into a typed event table, restarting the stream at ``restart_at``."""
    folder = scratch_folder(spark, "ingest")
    replay = _build_two_batch_replay(spark, data_dir, restart_at, folder)
    for _ in replay:
        await_queries(*start_topic_ingest(replay.stream(), folder))
    return read_appended(spark, f"{folder}/events", MESSAGE_EVENT_SCHEMA)


STREAM_INGEST_EVENTS_SQL = f"""
SELECT partition_id, msg_offset, ip, event_time, url, {sql.utc_date("event_time")} AS event_date
FROM {sql.short_events(sql.TOPIC_LINES)}
"""
