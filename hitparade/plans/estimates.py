"""Approximate and model-based queries, tested against error bounds and held-out accuracy."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hitparade.functions.times import TUMBLING_HOUR
from hitparade.jobs.history import VisitorSketches
from hitparade.models.anomalies import detect_anomalous_hours
from hitparade.models.forecast import forecast_day
from hitparade.models.next_url import predict_next_urls
from hitparade.models.rhythms import cluster_daily_profiles
from hitparade.models.robots import score_clients, drop_bot_events
from hitparade.models.templates import top_templates
from hitparade.operators.ranking import top_urls
from hitparade.operators.sketches import approx_top_urls, delay_percentiles
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.tables import read_table

# Models are trained on earlier data and evaluated on this day.
EVALUATION_DAY = datetime(2024, 4, 3, tzinfo=timezone.utc)


def approx_sliding_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sliding top ten URLs with bounded memory per window."""
    return approx_top_urls(read_table(spark, data_dir, "log_events"))


def approx_visitors_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct clients per URL from stored daily sketches."""
    sketches = VisitorSketches(spark, scratch_folder(spark, "visitor-sketches"))
    sketches.add("archive", read_table(spark, data_dir, "log_events"))
    return sketches.visitors()


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per host and day, and count delays over five seconds."""
    return delay_percentiles(read_table(spark, data_dir, "log_events"))


def forecast_url_hits(
    spark: SparkSession, data_dir: str, day: datetime = EVALUATION_DAY
) -> DataFrame:
    """Return predicted and actual hourly hits on ``day`` for each regularly requested URL."""
    return forecast_day(
        read_table(spark, data_dir, "log_events"), int(day.timestamp()) * 1000
    )


def cluster_url_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster URLs by daily traffic profile, such as office hours, evenings or nightly batches."""
    return cluster_daily_profiles(read_table(spark, data_dir, "log_events"))


def classify_bot_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client as bot or human using a model trained on labelled IPs."""
    labels = read_table(spark, data_dir, "ip_labels")
    return score_clients(read_table(spark, data_dir, "log_events"), labels)


def human_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten URLs, excluding clients classified as bots."""
    events = read_table(spark, data_dir, "log_events")
    return top_urls(
        drop_bot_events(events, classify_bot_ips(spark, data_dir)), 10, TUMBLING_HOUR
    )


def predict_next_url(
    spark: SparkSession, data_dir: str, cutoff: datetime = EVALUATION_DAY
) -> DataFrame:
    """Predict the client's next URL for each transition from ``cutoff`` onwards."""
    return predict_next_urls(read_table(spark, data_dir, "log_events"), cutoff)


def learn_route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten route templates, inferring ID and token segments from URLs."""
    return top_templates(read_table(spark, data_dir, "log_events"))


def detect_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with anomalous traffic volume or mix per host, with the contributing URLs."""
    return detect_anomalous_hours(read_table(spark, data_dir, "log_events"))
