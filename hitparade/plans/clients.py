"""Client behaviour queries: navigation paths, request bursts and scanning."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators import abuse, baskets, navigation
from hitparade.plans import sql_parts as sql
from hitparade.sources.tables import read_table


def entry_exit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, entries, exits and bounces per URL."""
    return navigation.entry_exit_urls(read_table(spark, data_dir, "log_events"))


ENTRY_EXIT_URLS_SQL = f"""
WITH marked AS (
    SELECT *, next_url IS NULL AS closes,
           lag(next_url) OVER (PARTITION BY ip ORDER BY us, url) IS NULL AS opens
    FROM {sql.REQUESTS}
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY us, url) AS visit FROM marked
)
SELECT url, count(DISTINCT (ip, visit)) AS visits, count(*) FILTER (opens) AS entries,
       count(*) FILTER (closes) AS exits, count(*) FILTER (opens AND closes) AS bounces
FROM numbered
GROUP BY url
"""


def url_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent next URLs for each URL."""
    return navigation.url_transitions(read_table(spark, data_dir, "log_events"))


URL_TRANSITIONS_SQL = f"""
WITH counts AS (
    SELECT url AS from_url, next_url AS to_url, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
    FROM {sql.REQUESTS}
    WHERE next_url IS NOT NULL
    GROUP BY url, next_url
)
SELECT * FROM {sql.top(10, "counts", "from_url", "moves DESC, to_url DESC")}
"""


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URLs by importance in the navigation graph, as an alternative to raw hits."""
    return navigation.url_importance(read_table(spark, data_dir, "log_events"))


def url_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's click depth from the home page using observed transitions."""
    return navigation.url_depth(read_table(spark, data_dir, "log_events"))


def frequent_url_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent URL itemsets across client-hours, as candidates for caching or bundling."""
    return baskets.frequent_url_sets(read_table(spark, data_dir, "log_events"))


def burst_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs that send request bursts, based on their peak count in any 60-second window."""
    return abuse.burst_ips(read_table(spark, data_dir, "log_events"))


BURST_IPS_SQL = f"""
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY ip ORDER BY us RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM (SELECT DISTINCT event_id, ip, event_time, us FROM {sql.TIMED_EVENTS} WHERE ip IS NOT NULL)
)
SELECT ip, max(recent) AS peak_hits, first(event_time ORDER BY recent DESC, us) AS peak_at,
       count(*) FILTER (recent >= 30) AS busy_requests, count(*) AS requests
FROM loads
GROUP BY ip
HAVING peak_hits >= 30
"""


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs by the nonexistent URLs they probe, so whole scan campaigns can be blocked."""
    return abuse.scanner_groups(read_table(spark, data_dir, "log_events"))
