"""Request counts per URL and window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, window

from hitparade.functions.times import TUMBLING_HOUR, SLIDING_HOUR
from hitparade.operators import counting
from hitparade.operators.ranking import paginate_rankings
from hitparade.plans import sql_parts as sql
from hitparade.sources.tables import read_table
from hitparade.streaming import windows


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL over the whole log."""
    return counting.count_by_key(read_table(spark, data_dir, "log_events"))


COUNT_BY_KEY_SQL = (
    "SELECT url, count(*) AS hits FROM log_events WHERE url IS NOT NULL GROUP BY url"
)


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL in one-hour windows that slide by five minutes."""
    return counting.count_by_window(
        read_table(spark, data_dir, "log_events"), SLIDING_HOUR
    )


SLIDING_WINDOW_COUNT_SQL = f"SELECT * FROM {sql.sliding_counts(sql.URL_EVENTS)}"


def tumbling_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL in one-hour tumbling windows."""
    return counting.count_by_window(
        read_table(spark, data_dir, "log_events"), TUMBLING_HOUR
    )


TUMBLING_WINDOW_COUNT_SQL = f"SELECT * FROM {sql.hourly_counts(sql.URL_EVENTS)}"


def window_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute counts with Spark's built-in ``window``, in the edge servers' schema."""
    events = counting.filter_countable_events(
        read_table(spark, data_dir, "log_events"), "url"
    )
    grouped = events.groupBy(window("event_time", "5 minutes"), "url")
    return windows.with_window_end(grouped.agg(count("*").alias("hits")))


WINDOW_RESULT_SQL = f"""
SELECT (ms // 300000 + 1) * 300000 AS window_end, url, count(*) AS hits
FROM {sql.URL_EVENTS}
GROUP BY ALL
"""


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the edge servers' partial counts per URL and five-minute window."""
    partials = read_table(spark, data_dir, "partial_counts")
    return counting.merge_partial_counts(partials, SLIDING_HOUR.slide)


MERGE_PARTIAL_COUNTS_SQL = f"SELECT * FROM {sql.merged_partials(300000)}"


def collect_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each hour's counts into arrays of 100 URLs per page, ordered by descending hits."""
    return paginate_rankings(tumbling_window_count(spark, data_dir)).selectExpr(
        "window_end", "page", "entries.url AS urls", "entries.hits AS hits"
    )


COLLECT_WINDOW_COUNTS_SQL = f"""
SELECT window_end, (rank - 1) // 100 + 1 AS page,
       list(url ORDER BY rank) AS urls, list(hits ORDER BY rank) AS hits
FROM {sql.ranked(sql.hourly_counts(sql.URL_EVENTS))}
GROUP BY ALL
"""
