"""Ranking trend and traffic summary queries."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.functions.times import SLIDING_HOUR
from hitparade.operators import traffic, trends
from hitparade.operators.counting import count_by_window
from hitparade.operators.ranking import top_urls
from hitparade.plans import sql_parts as sql
from hitparade.sources.tables import read_table


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten URLs with their rank and hits from the previous hour."""
    return trends.rank_movement(
        count_by_window(read_table(spark, data_dir, "log_events"))
    )


RANK_MOVEMENT_SQL = f"""
WITH ranking AS {sql.ranked(sql.hourly_counts(sql.URL_EVENTS))}
SELECT later.*, earlier.rank AS previous_rank, coalesce(earlier.hits, 0) AS previous_hits,
       earlier.rank - later.rank AS places_gained
FROM ranking later
LEFT JOIN ranking earlier
    ON earlier.url = later.url AND earlier.window_end = later.window_end - 3600000
WHERE later.rank <= 10
"""


def ranking_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's streaks of consecutive sliding windows in the top ten."""
    ranking = top_urls(read_table(spark, data_dir, "log_events"), 10, SLIDING_HOUR)
    return trends.ranking_streaks(ranking, SLIDING_HOUR.slide)


RANKING_STREAKS_SQL = f"""
WITH listed AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY url ORDER BY window_end) AS distance
    FROM {sql.top(10, sql.sliding_counts(sql.URL_EVENTS))}
), numbered AS (
    SELECT *, count(nullif(distance, 300000)) OVER (PARTITION BY url ORDER BY window_end) AS streak
    FROM listed
)
SELECT url, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS windows,
       min(rank) AS best_rank, max(hits) AS peak_hits
FROM numbered
GROUP BY url, streak
"""


def url_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending URLs whose hourly hits far exceed their trailing 24-hour baseline."""
    spikes = trends.url_spikes(
        count_by_window(read_table(spark, data_dir, "log_events"))
    )
    return spikes.select(
        "window_end", "url", "hits", "prior_hits", "prior_hours", "baseline"
    )


URL_SPIKES_SQL = f"""
WITH counts AS {sql.hourly_counts(sql.URL_EVENTS)},
hours AS (SELECT DISTINCT window_end FROM counts),
compared AS (
    SELECT *,
        (SELECT coalesce(sum(hits), 0)::BIGINT FROM counts past WHERE past.url = c.url
            AND past.window_end BETWEEN c.window_end - 86400000 AND c.window_end - 1) AS prior_hits,
        (SELECT count(*) FROM hours past
            WHERE past.window_end BETWEEN c.window_end - 86400000 AND c.window_end - 1
        ) AS prior_hours
    FROM counts c
    WHERE hits >= 10
)
SELECT *, prior_hits / prior_hours AS baseline
FROM compared
WHERE prior_hours >= 1 AND hits * prior_hours >= 5 * prior_hits
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, errors, clients and URLs by hour and host, with daily and grand totals."""
    return traffic.traffic_rollup(read_table(spark, data_dir, "log_events"))


TRAFFIC_ROLLUP_SQL = f"""
WITH events AS (
    SELECT strftime(make_timestamp(us), '%Y-%m-%d') AS day,
           strftime(make_timestamp(us), '%Y-%m-%d %H') AS hour,
           coalesce(host, '-') AS served_by, ip, url, {sql.IS_ERROR} AS failed
    FROM {sql.TIMED_EVENTS}
)
SELECT CASE WHEN hour IS NOT NULL THEN 'hour_host' WHEN served_by IS NOT NULL THEN 'day_host'
            WHEN day IS NOT NULL THEN 'day' ELSE 'total' END AS level,
       coalesce(hour, day, 'all') AS period, coalesce(served_by, '*') AS host, count(*) AS hits,
       count(*) FILTER (failed) AS errors, count(DISTINCT ip) AS visitors,
       count(DISTINCT url) AS urls
FROM events
GROUP BY GROUPING SETS ((hour, served_by), (day, served_by), (day), ())
HAVING hits > 0
"""


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top-ten traffic share and the number of URLs covering 90% of hits."""
    return traffic.traffic_concentration(
        count_by_window(read_table(spark, data_dir, "log_events"))
    )


TRAFFIC_CONCENTRATION_SQL = f"""
WITH running AS (
    SELECT window_end, rank, hits AS n, sum(hits) OVER (PARTITION BY window_end) AS total,
           sum(hits) OVER (PARTITION BY window_end ORDER BY rank) AS so_far
    FROM {sql.ranked(sql.hourly_counts(sql.URL_EVENTS))}
)
SELECT window_end, sum(n)::BIGINT AS hits, count(*) AS urls,
       count(*) FILTER (n = 1) AS single_hit_urls,
       sum(n) FILTER (rank <= 10) / sum(n) AS top10_share,
       min(rank) FILTER (10 * so_far >= 9 * total) AS urls_for_90
FROM running
GROUP BY window_end
"""


def heavy_path_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-traffic URL path prefixes, even if their pages never rank in the top ten."""
    return traffic.heavy_path_prefixes(read_table(spark, data_dir, "log_events"))
