"""Queries for funnels, visitor retention, query parameters and cache savings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitparade.operators import audience, caching
from hitparade.plans import sql_parts as sql
from hitparade.sources.tables import read_table


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily visit funnel through the home, catalogue, item and account pages."""
    url = col("url")
    stages = [
        url == "/",
        *map(url.startswith, ["/catalog/", "/catalog/item/", "/account/"]),
    ]
    return audience.visit_funnel(read_table(spark, data_dir, "log_events"), stages)


VISIT_FUNNEL_SQL = f"""
WITH paused AS (
    SELECT *, us - lag(us) OVER (PARTITION BY ip ORDER BY us) AS pause FROM {sql.CLIENT_EVENTS}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ip ORDER BY us) AS visit
    FROM paused
), first AS (
    SELECT *, min(us) FILTER (url = '/') OVER (PARTITION BY ip, visit) AS t1 FROM numbered
), second AS (
    SELECT *, min(us) FILTER (url ^@ '/catalog/' AND us > t1) OVER (PARTITION BY ip, visit) AS t2
    FROM first
), third AS (
    SELECT *, min(us) FILTER (url ^@ '/catalog/item/' AND us > t2) OVER (PARTITION BY ip, visit) t3
    FROM second
), timed AS (
    SELECT {sql.utc_date("min(event_time)")} AS visit_date,
           [0, min(t1), min(t2), min(t3), min(us) FILTER (url ^@ '/account/' AND us > t3)] AS times
    FROM third
    GROUP BY ip, visit
)
SELECT visit_date, stage, count(times[stage + 1]) AS visits,
       visits / nullif(count(times[stage]), 0) AS conversion
FROM timed, range(1, 5) stages(stage)
GROUP BY visit_date, stage
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for client cohorts defined by first-seen date."""
    return audience.visitor_retention(read_table(spark, data_dir, "log_events"))


VISITOR_RETENTION_SQL = f"""
WITH dated AS (
    SELECT ip, {sql.utc_date("event_time")} AS date, min(date) OVER (PARTITION BY ip) AS cohort_date
    FROM {sql.TIMED_EVENTS}
    WHERE ip IS NOT NULL
)
SELECT cohort_date, date - cohort_date AS days_later, count(DISTINCT ip) AS visitors, cohort_size,
       visitors / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_date, count(DISTINCT ip) cohort_size FROM dated GROUP BY 1) USING (cohort_date)
GROUP BY cohort_date, date, cohort_size
"""


def query_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and clients per decoded query parameter and value, such as a search term."""
    return audience.count_parameter_values(read_table(spark, data_dir, "log_events"))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count simulated cache hits per URL for TTLs of one second, one minute and one hour."""
    return caching.cache_savings(read_table(spark, data_dir, "log_events"))
