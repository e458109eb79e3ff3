"""Rankings over stored logs."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.functions.times import TUMBLING_HOUR, HOUR, SLIDING_HOUR
from hitparade.jobs.ingest import read_extended_events
from hitparade.operators import leaderboards
from hitparade.operators.counting import merge_partial_counts, count_by_window
from hitparade.operators.parsing import parse_access_log
from hitparade.operators.ranking import (
    RANKING_COLUMNS,
    rank_all,
    top_n,
    top_n_of_panes,
    top_urls,
)
from hitparade.plans import sql_parts as sql
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.tables import read_table

SITE_ZONE = "Europe/Berlin"


def sliding_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested URLs per one-hour window, sliding every five minutes."""
    return top_urls(read_table(spark, data_dir, "log_events"), 10, SLIDING_HOUR)


SLIDING_TOP10_SQL = f"SELECT * FROM {sql.top(10, sql.sliding_counts(sql.URL_EVENTS))}"


def tumbling_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per one-hour tumbling window."""
    return top_urls(read_table(spark, data_dir, "log_events"), 5, TUMBLING_HOUR)


TUMBLING_TOP5_SQL = f"SELECT * FROM {sql.top(5, sql.hourly_counts(sql.URL_EVENTS))}"


def sliding_top10_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sliding-window top ten from raw three-field lines, dropping malformed ones."""
    events = parse_access_log(read_table(spark, data_dir, "log_lines"), "drop")
    return top_urls(events, 10, SLIDING_HOUR)


SLIDING_TOP10_OF_LINES_SQL = (
    f"SELECT * FROM {sql.top(10, sql.sliding_counts(sql.short_events('log_lines')))}"
)


def tumbling_top5_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly top five from raw three-field lines, dropping malformed ones."""
    events = parse_access_log(read_table(spark, data_dir, "log_lines"), "drop")
    return top_urls(events, 5, TUMBLING_HOUR)


TUMBLING_TOP5_OF_LINES_SQL = (
    f"SELECT * FROM {sql.top(5, sql.hourly_counts(sql.short_events('log_lines')))}"
)


def rank_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly hits and rank for every URL, so that any page's rank can be looked up."""
    return rank_all(count_by_window(read_table(spark, data_dir, "log_events")))


RANK_IN_WINDOW_SQL = f"SELECT window_end, url, hits, rank FROM {sql.ranked(sql.hourly_counts(sql.URL_EVENTS))}"


def sort_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the edge servers' partial counts by hour and rank all URLs within each hour."""
    hourly_counts = merge_partial_counts(
        read_table(spark, data_dir, "partial_counts"), HOUR
    )
    return rank_all(hourly_counts).select(*RANKING_COLUMNS)


SORT_WINDOW_COUNTS_SQL = f"SELECT * FROM {sql.ranked(sql.merged_partials(3600000))}"


def partial_counts_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site-wide sliding-window top ten from edge servers' five-minute counts alone."""
    panes = merge_partial_counts(
        read_table(spark, data_dir, "partial_counts"), SLIDING_HOUR.slide
    )
    return top_n_of_panes(panes, 10, SLIDING_HOUR)


PARTIAL_COUNTS_TOP10_SQL = f"""
WITH spread AS (
    SELECT window_end + unnest(range(12)) * 300000 AS window_end, url, hits
    FROM {sql.merged_partials(300000)}
), counts AS (
    SELECT window_end, url, sum(hits)::BIGINT AS hits FROM spread GROUP BY ALL
)
SELECT * FROM {sql.top(10, "counts")}
"""


def per_host_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per host and hour from six-field log lines."""
    lines = read_table(spark, data_dir, "extended_log_lines")
    events = read_extended_events(lines, scratch_folder(spark, "extended"))
    return top_n(
        count_by_window(events, keys=["host", "url"]), 5, ["window_end", "host"]
    )


PER_HOST_TOP5_SQL = f"""
WITH counts AS (
    SELECT (extended_ms // 3600000 + 1) * 3600000 AS window_end,
           fields['host'] AS host, fields['url'] AS url, count(*) AS hits
    FROM {sql.extended_lines("extended_log_lines")}
    WHERE extended_ms IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM {sql.top(5, "counts", "window_end, host")}
"""


def per_field_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent IP addresses, hosts, HTTP statuses and user agents per hour."""
    return leaderboards.top_field_values(read_table(spark, data_dir, "log_events"))


PER_FIELD_TOP10_SQL = f"""
WITH field_values AS (
    SELECT {sql.HOUR_END} AS window_end,
           unnest(['ip', 'host', 'http_status', 'user_agent']) AS field,
           unnest([ip, host, http_status, user_agent]) AS field_value
    FROM {sql.TIMED_EVENTS}
), counts AS (
    SELECT window_end, field, field_value, count(*) AS hits,
           count(*) / sum(count(*)) OVER (PARTITION BY window_end, field) AS share
    FROM field_values
    WHERE field_value IS NOT NULL
    GROUP BY window_end, field, field_value
)
SELECT * FROM {sql.top(10, "counts", "window_end, field", "hits DESC, field_value DESC")}
"""


def route_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes per hour, ignoring query strings, case and numeric IDs."""
    return leaderboards.top_routes(read_table(spark, data_dir, "log_events"))


ROUTE_TOP10_SQL = f"""
WITH split AS (
    SELECT *, string_split(translate(regexp_extract(url, '^[^?#]*'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/') AS segments
    FROM {sql.URL_EVENTS}
), counts AS (
    SELECT {sql.HOUR_END} AS window_end,
           concat('/', array_to_string(
               [if(regexp_full_match(s, '[0-9]+'), '{{id}}', s) FOR s IN segments IF s != ''], '/'
           )) AS route,
           count(*) AS hits, count(DISTINCT url) AS urls
    FROM split
    GROUP BY 1, 2
)
SELECT * FROM {sql.top(10, "counts", order="hits DESC, route DESC")}
"""


def local_day_top10(
    spark: SparkSession, data_dir: str, time_zone: str = SITE_ZONE
) -> DataFrame:
    """Return the ten most requested URLs per calendar day in ``time_zone``."""
    return leaderboards.top_urls_by_local_day(
        read_table(spark, data_dir, "log_events"), time_zone
    )


LOCAL_DAY_TOP10_SQL = f"""
WITH counts AS (
    SELECT local_day, url, count(*) AS hits,
           (sum(count(*)) OVER (PARTITION BY local_day))::BIGINT AS day_hits
    FROM (SELECT timezone('{SITE_ZONE}', event_time)::DATE AS local_day, url FROM {sql.URL_EVENTS})
    GROUP BY local_day, url
)
SELECT * FROM {sql.top(10, "counts", "local_day")}
"""


def distinct_visitor_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window top ten by distinct IP count, so one client cannot skew it."""
    return leaderboards.top_urls_by_visitors(read_table(spark, data_dir, "log_events"))


DISTINCT_VISITOR_TOP10_SQL = f"""
WITH counts AS (
    SELECT window_end, url, count(DISTINCT ip) AS visitors, count(*) AS hits
    FROM {sql.explode_sliding_hours(sql.CLIENT_EVENTS)}
    GROUP BY ALL
)
SELECT * FROM {sql.top(10, "counts", order="visitors DESC, url DESC")}
"""


def failing_url_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten URLs with the most server errors per hour, with their error rates."""
    return leaderboards.top_failing_urls(read_table(spark, data_dir, "log_events"))


FAILING_URL_TOP10_SQL = f"""
WITH counts AS (
    SELECT {sql.HOUR_END} AS window_end, url, count(*) FILTER ({sql.IS_ERROR}) AS errors,
           count(*) AS hits, errors / hits AS error_rate
    FROM {sql.URL_EVENTS}
    GROUP BY 1, 2
    HAVING errors > 0
)
SELECT * FROM {sql.top(10, "counts", order="errors DESC, url DESC")}
"""
