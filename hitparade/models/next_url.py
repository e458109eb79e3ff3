"""Predict the next URL a client will request."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from hitparade.functions.times import timestamp_literal
from hitparade.functions.urls import route
from hitparade.operators.navigation import count_transitions, requests_with_next
from hitparade.sources.scratch import materialize


def _most_frequent_url(url_col: str) -> Column:
    return F.max(struct("moves", col(url_col).alias("url")))["url"]


def predict_next_urls(
    events: DataFrame, cutoff: datetime, min_transitions: int = 3
) -> DataFrame:
    """Train on requests before ``cutoff`` and predict every transition from then on.

    The model is a Markov chain with back-off. It predicts the URL's most frequent successor if seen
    at least ``min_transitions`` times, falling back to the route's most frequent successor and then
    to the most requested URL. Returns ``(ip, event_time, url, actual_next, predicted_next)``.
    """
    is_training = col("event_time") < timestamp_literal(cutoff)
    transition_counts = materialize(
        count_transitions(requests_with_next(events.filter(is_training)))
    )
    successor_counts = transition_counts.filter("to_url IS NOT NULL")
    has_min_support = col("moves") >= min_transitions
    url_predictions = (
        successor_counts.filter(has_min_support)
        .groupBy(col("from_url").alias("url"))
        .agg(_most_frequent_url("to_url").alias("after_url"))
    )
    route_predictions = (
        successor_counts.groupBy(route("from_url").alias("route"), "to_url")
        .agg(F.sum("moves").alias("moves"))
        .filter(has_min_support)
        .groupBy("route")
        .agg(_most_frequent_url("to_url").alias("after_route"))
    )
    most_requested_url = (
        transition_counts.groupBy("from_url")
        .agg(F.sum("moves").alias("moves"))
        .agg(_most_frequent_url("from_url"))
    )
    return (
        requests_with_next(events.filter(~is_training))
        .filter("next_url IS NOT NULL")
        .withColumn("route", route("url"))
        .join(materialize(url_predictions), "url", "left")
        .join(materialize(route_predictions), "route", "left")
        .select(
            "ip",
            "event_time",
            "url",
            col("next_url").alias("actual_next"),
            coalesce("after_url", "after_route", most_requested_url.scalar()).alias(
                "predicted_next"
            ),
        )
    )
