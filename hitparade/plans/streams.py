"""Stateful streaming queries over archived tables, run as one backlog or replayed in batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date

from hitparade.functions.times import (
    TUMBLING_HOUR,
    MINUTE,
    SLIDING_HOUR,
    Windows,
    timestamp_literal,
    utc_date,
)
from hitparade.jobs import monitors
from hitparade.jobs.totals import HeavyHitterUrls, RunningTotals
from hitparade.operators.counting import COUNT_SCHEMA
from hitparade.plans import sql_parts as sql
from hitparade.plans.live import RESTART_TIME
from hitparade.sources.appended import read_appended
from hitparade.sources.replay import Replay, assign_delivery_by_hash
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.tables import read_table, stream_table
from hitparade.streaming.runner import append_deliveries, await_queries, start_appending
from hitparade.streaming.windows import closed_counts, sessionize_visits, error_alerts


def _drain_to_table(stream: DataFrame, name: str) -> DataFrame:
    """Write all available data from a stream to a scratch table and return the table."""
    spark = stream.sparkSession
    folder = scratch_folder(spark, name)
    await_queries(start_appending(stream, folder, name))
    return read_appended(spark, f"{folder}/{name}", stream.schema)


def _build_request_replay(
    spark: SparkSession, data_dir: str, batch_key: Column, folder: str
) -> Replay:
    events = read_table(spark, data_dir, "log_events")
    return Replay(
        events.select("event_time", "url", batch_key.alias("delivery")), f"{folder}/log"
    )


def _replay_and_count(
    spark: SparkSession, data_dir: str, batch_key: Column, windows: Windows
) -> DataFrame:
    folder = scratch_folder(spark, "counts")
    replay = _build_request_replay(spark, data_dir, batch_key, folder)
    append_deliveries(closed_counts(replay.stream(), windows), replay, folder, "counts")
    return read_appended(spark, f"{folder}/counts", COUNT_SCHEMA)


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the five-minute windows closed by a watermark with a five-second delay."""
    events = stream_table(spark, data_dir, "log_events")
    return _drain_to_table(
        closed_counts(events, Windows(5 * MINUTE, 5 * MINUTE)), "counts"
    )


STREAM_WATERMARK_SQL = f"""
SELECT (ms // 300000 + 1) * 300000 AS window_end, url, count(*) AS hits
FROM {sql.URL_EVENTS}
WHERE {sql.is_closed(sql.URL_EVENTS)}
GROUP BY ALL
"""


def stream_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL and one-hour sliding window, emitting once when the window closes."""
    return _drain_to_table(
        closed_counts(stream_table(spark, data_dir, "log_events")), "counts"
    )


STREAM_SLIDING_COUNT_SQL = (
    f"SELECT * FROM {sql.sliding_counts(sql.URL_EVENTS, sql.is_closed(sql.URL_EVENTS))}"
)


def stream_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests per URL on a bounded stream, flushing open windows at end of input."""
    job = monitors.BoundedCounts(scratch_folder(spark, "bounded"))
    job.run_to_end(stream_table(spark, data_dir, "log_events"))
    return job.counts(spark)


STREAM_TUMBLING_COUNT_SQL = f"SELECT * FROM {sql.hourly_counts(sql.URL_EVENTS)}"


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window counts from daily batches, counting late data only in open windows."""
    received_day = unix_date(utc_date("received_at"))
    return _replay_and_count(spark, data_dir, received_day, SLIDING_HOUR)


STREAM_LATE_DATA_SQL = f"""
WITH events AS (
    SELECT url, ms, {sql.utc_date("received_at")} AS delivery FROM {sql.URL_EVENTS}
), watermarks AS (
    SELECT delivery, max(max(ms)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 5000 AS watermark
    FROM events
    GROUP BY delivery
), delivered AS (
    FROM events JOIN watermarks USING (delivery)
)
SELECT * FROM {sql.sliding_counts("delivered", "watermark IS NULL OR window_end > watermark")}
WHERE {sql.is_closed("events")}
"""


def stream_checkpoint_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Compute hourly counts across a restart at ``restart_at``, matching an uninterrupted run."""
    is_second_batch = coalesce(
        col("event_time") >= timestamp_literal(restart_at), lit(False)
    )
    return _replay_and_count(
        spark, data_dir, is_second_batch.cast("int"), TUMBLING_HOUR
    )


STREAM_CHECKPOINT_RESUME_SQL = f"SELECT * FROM {sql.hourly_counts(sql.URL_EVENTS)} WHERE {sql.is_closed(sql.URL_EVENTS)}"


def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per closed five-minute window from a stream of partial counts."""
    job = monitors.PartialCountRanker(scratch_folder(spark, "top-n"))
    await_queries(job.start(stream_table(spark, data_dir, "partial_counts")))
    return job.rankings(spark)


STREAM_TOP_N_SQL = f"""
WITH plausible AS (FROM {sql.PARTIALS} WHERE window_end BETWEEN 1 AND 253370764799999),
counts AS {sql.merged_partials(300000, "plausible")}
SELECT * FROM {sql.top(10, "counts")} WHERE window_end < (SELECT max(window_end) FROM counts)
"""


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests from an at-least-once stream and return hourly counts."""
    job = monitors.DeduplicatedCounts(scratch_folder(spark, "dedup"))
    await_queries(job.start(stream_table(spark, data_dir, "log_events")))
    return job.counts(spark)


STREAM_DEDUP_COUNTS_SQL = f"""
WITH requests AS (SELECT DISTINCT event_id, us, ms, url FROM {sql.URL_EVENTS})
SELECT * FROM {sql.hourly_counts("requests")} WHERE {sql.is_closed("requests")}
"""


def stream_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event whenever a URL enters or leaves the live sliding-window top ten."""
    job = monitors.RankingChanges(scratch_folder(spark, "changes"))
    await_queries(job.start(stream_table(spark, data_dir, "log_events")))
    return job.changes(spark)


STREAM_RANKING_CHANGES_SQL = f"""
WITH listed AS {sql.top(10, sql.sliding_counts(sql.URL_EVENTS))},
earlier AS (SELECT * REPLACE (window_end + 300000 AS window_end) FROM listed),
changes AS (
    SELECT *, 'entered' AS change FROM listed ANTI JOIN earlier USING (window_end, url)
    UNION ALL
    SELECT *, 'left' FROM earlier ANTI JOIN listed USING (window_end, url)
)
SELECT window_end, url, change, rank, hits FROM changes WHERE {sql.is_closed(sql.URL_EVENTS)}
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert every five minutes on hosts that hit the server error thresholds in the past hour."""
    return _drain_to_table(
        error_alerts(stream_table(spark, data_dir, "log_events")), "alerts"
    )


STREAM_ERROR_ALERTS_SQL = f"""
WITH events AS (FROM {sql.TIMED_EVENTS} WHERE host IS NOT NULL)
SELECT window_end, host, count(*) AS hits, count(*) FILTER ({sql.IS_ERROR}) AS errors,
       errors / hits AS error_rate
FROM {sql.explode_sliding_hours("events")}
WHERE {sql.is_closed("events")}
GROUP BY window_end, host
HAVING errors >= 3 AND 10 * errors >= hits
"""


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client, emitting each visit after 30 minutes of inactivity."""
    return _drain_to_table(
        sessionize_visits(stream_table(spark, data_dir, "log_events")), "visits"
    )


STREAM_VISITS_SQL = f"""
WITH requests AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY ip ORDER BY us) > 1800000000, true) AS opens
    FROM {sql.CLIENT_EVENTS}
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY us) AS visit FROM requests
)
SELECT ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS hits,
       first(url ORDER BY us, url) AS entry_url, last(url ORDER BY us, url) AS exit_url
FROM numbered
GROUP BY ip, visit
HAVING max(us) + 1805000000 <= (SELECT max(us) FROM requests)
"""


def stream_retry_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join server errors to the next success for the same client and URL within a minute."""
    job = monitors.RetryMatcher(scratch_folder(spark, "retries"))
    await_queries(job.start(stream_table(spark, data_dir, "log_events")))
    return job.matches(spark)


STREAM_RETRY_MATCHES_SQL = f"""
WITH events AS {sql.CLIENT_EVENTS},
errors AS (
    SELECT DISTINCT ip, url, event_time, us
    FROM events
    WHERE {sql.IS_ERROR} AND us + 65000000 < (SELECT max(us) FROM events)
), successes AS (
    FROM events WHERE regexp_full_match(http_status, '[23][0-9][0-9]')
)
SELECT e.ip, e.url, e.event_time AS failed_at,
       if(s.us - e.us <= 60000000, s.event_time, NULL) AS recovered_at
FROM errors e ASOF LEFT JOIN successes s ON e.ip = s.ip AND e.url = s.url AND e.us < s.us
"""


def stream_running_totals(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Maintain each URL's cumulative hits and first and last seen timestamps across batches."""
    job = RunningTotals(scratch_folder(spark, "totals"))
    replay = _build_request_replay(
        spark, data_dir, assign_delivery_by_hash(num_batches, "event_id"), job.folder
    )
    for _ in replay:
        await_queries(job.start(replay.stream()))
    return job.totals(spark)


STREAM_RUNNING_TOTALS_SQL = f"""
SELECT url, count(*) AS hits, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {sql.URL_EVENTS}
GROUP BY url
"""


def stream_approx_heavy_urls(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Track heavy-hitter URLs (at least 0.1% of all requests) across batches in constant space."""
    job = HeavyHitterUrls(scratch_folder(spark, "heavy"))
    replay = _build_request_replay(
        spark, data_dir, assign_delivery_by_hash(num_batches, "event_id"), job.folder
    )
    for _ in replay:
        await_queries(job.start(replay.stream()))
    return job.heavy_urls(spark)
