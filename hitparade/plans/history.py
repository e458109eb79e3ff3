"""Queries over tables built incrementally by the maintenance jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from hitparade.functions.times import hour_of_day
from hitparade.jobs import history, retention
from hitparade.operators.ranking import top_urls
from hitparade.plans import sql_parts as sql
from hitparade.sources.replay import daily_loads
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.tables import read_table

# 2024-04-02 00:00 UTC in epoch milliseconds.
COMPACTION_CUTOFF = 1_712_016_000_000

MAINTENANCE_DAY = date(2024, 4, 4)


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events in batches by arrival date and return the latest record for each event."""
    latest_events = history.LatestEvents(spark, scratch_folder(spark, "current-events"))
    for _, batch in daily_loads(read_table(spark, data_dir, "log_events")):
        latest_events.merge(batch)
    return latest_events.table.read()


UPSERT_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) *, min(received_at) OVER (PARTITION BY event_id) AS first_received_at
FROM log_events
ORDER BY received_at DESC
"""


def upsert_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly URL counts from daily loads, adding late events to their event-time hour."""
    counts = history.HourlyCounts(spark, scratch_folder(spark, "hourly-counts"))
    for load_date, events in daily_loads(read_table(spark, data_dir, "log_events")):
        counts.add(load_date, events)
    return counts.table.read()


UPSERT_HOURLY_COUNTS_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, url, count(*) AS hits,
       count(DISTINCT {sql.utc_date("received_at")}) AS loads,
       max({sql.utc_date("received_at")}) AS last_load
FROM {sql.URL_EVENTS}
GROUP BY ALL
"""


def backfill_late_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published sliding top ten with late events and return the corrections."""
    events = read_table(spark, data_dir, "log_events")
    rankings = history.RankingHistory(spark, scratch_folder(spark, "rankings"))
    rankings.store(history.rank_as_published(events))
    return rankings.correct(top_urls(events))


BACKFILL_LATE_RANKINGS_SQL = f"""
WITH on_time AS
    {sql.sliding_counts(sql.URL_EVENTS, "epoch_us(received_at) < (window_end + 5000) * 1000")}
SELECT whole.*, live.url AS live_url, live.hits AS live_hits
FROM {sql.top(10, sql.sliding_counts(sql.URL_EVENTS))} whole
LEFT JOIN {sql.top(10, "on_time")} live USING (window_end, rank)
WHERE live.url IS DISTINCT FROM whole.url OR live.hits != whole.hits
"""


def compact_old_counts(
    spark: SparkSession, data_dir: str, cutoff: int = COMPACTION_CUTOFF
) -> DataFrame:
    """Compact five-minute counts up to ``cutoff`` into hourly rows and return the full history."""
    counts = history.CountHistory(spark, scratch_folder(spark, "count-history"))
    counts.add("archive", read_table(spark, data_dir, "partial_counts"))
    counts.compact(cutoff)
    return counts.table.read()


COMPACT_OLD_COUNTS_SQL = f"""
WITH older AS (FROM {sql.PARTIALS} WHERE window_end <= {COMPACTION_CUTOFF}),
recent AS (FROM {sql.PARTIALS} WHERE window_end > {COMPACTION_CUTOFF})
SELECT window_end, url, 60::BIGINT AS window_minutes, hits
FROM {sql.merged_partials(3600000, "older")}
UNION ALL
SELECT window_end, url, 5, hits FROM {sql.merged_partials(300000, "recent")}
"""


def job_maintain_event_table(
    spark: SparkSession, data_dir: str, today: date = MAINTENANCE_DAY
) -> DataFrame:
    """Load three batches per day, apply five-day retention and return the event table."""
    events = read_table(spark, data_dir, "log_events")
    table = retention.EventTable(spark, scratch_folder(spark, "events"))
    hour = hour_of_day(unix_millis("received_at"))
    for start in range(0, 24, 8):
        table.append(
            f"from hour {start}", events.filter(hour.between(start, start + 7))
        )
    table.maintain(today, retention_days=5)
    return table.read()


JOB_MAINTAIN_EVENT_TABLE_SQL = f"""
SELECT *, {sql.utc_date("received_at")} AS received_date
FROM log_events
WHERE received_date >= DATE '{MAINTENANCE_DAY}' - 5
"""


def job_erase_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase clients labelled as bots and return the corrections to the stored hourly counts."""
    events = retention.EventTable(spark, scratch_folder(spark, "events"))
    counts = history.HourlyCounts(spark, scratch_folder(spark, "hourly-counts"))
    events.append("archive", read_table(spark, data_dir, "log_events"))
    counts.add(MAINTENANCE_DAY.isoformat(), events.read())
    erasure = retention.ClientErasure(
        events, counts, scratch_folder(spark, "corrections")
    )
    erasure.erase(read_table(spark, data_dir, "ip_labels").filter("is_bot"))
    return erasure.corrections(spark)


JOB_ERASE_CLIENTS_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, url, count(*) AS hits_before,
       count(*) FILTER (is_bot IS NOT TRUE) AS hits_after
FROM {sql.URL_EVENTS}
LEFT JOIN ip_labels USING (ip)
GROUP BY window_end, url
HAVING hits_after < hits_before
"""
