"""Behavior-based bot detection. The IP address itself is never used as a feature."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    sha2,
    substring,
    unix_millis,
    when,
    xxhash64,
)

from hitparade.functions.times import MINUTE, SECOND, SESSION_GAP, floor_to, hour_of_day
from hitparade.operators.ordering import with_next
from hitparade.sources.scratch import materialize, materialize_measured

# Browser user agents include a platform, e.g. "(system; device)". The pattern never backtracks.
_PLATFORM_PATTERN = "^[^(]*+[(][^;]*+;[^)]*+[)]"

# Per-request predicates. Each feature is the fraction of a client's requests that match.
_REQUEST_FEATURES = {
    "not_found": "http_status = '404'",
    "not_modified": "http_status = '304'",
    "refused": "http_status IN ('401', '403', '429')",
    "home_page": "url = '/'",
    "has_query": "contains(url, '?')",
    "numbered": "url RLIKE '/[0-9]+(/|[?]|$)'",
    "asset": "url RLIKE '[.](css|js|png|jpg|gif|svg|ico|woff2?)([?]|$)'",
    "no_agent": "coalesce(user_agent, '') IN ('', '-')",
    "no_platform": f"user_agent NOT IN ('', '-') AND NOT user_agent RLIKE '{_PLATFORM_PATTERN}'",
    "declared": "user_agent RLIKE '(?i)bot|spider|crawl|check|monitor|http'",
}

# Inter-request gap thresholds in milliseconds. The fraction of gaps below each is also a feature.
_GAP_THRESHOLDS = (SECOND, 5 * SECOND, MINUTE)

# Maximum time range of a single client that one task sorts.
_TIME_BUCKET_MILLIS = 5 * SECOND


def build_client_features(events: DataFrame) -> DataFrame:
    """Return ``(ip, hits, features)`` with volume, timing and request-type features per client.

    Timing features use the gaps between distinct request timestamps within a session.
    """
    feature_counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _REQUEST_FEATURES.items()
    ]
    timestamp_counts = (
        events.filter("ip IS NOT NULL")
        .groupBy("ip", unix_millis("event_time").alias("time"))
        .agg(
            count("*").alias("hits"),
            F.max(xxhash64("url")).alias("page"),
            *feature_counts,
        )
    )
    gap = col("next.time") - col("time")
    with_timing = with_next(
        timestamp_counts,
        "ip",
        ["time", "page"],
        floor_to(col("time"), _TIME_BUCKET_MILLIS),
    ).withColumns(
        {
            "hour": hour_of_day(col("time")),
            "pause": when(gap <= SESSION_GAP, gap),
            "same_page": col("page") == col("next.page"),
        }
    )
    behavior_conditions = [
        "hour < 5",
        "same_page",
        *(f"pause < {threshold}" for threshold in _GAP_THRESHOLDS),
    ]
    features = [
        "ln(sum(hits))",
        "ln(1 + count_if(pause IS NULL))",
        "coalesce(avg(ln(1 + pause)), 0)",
        # Regularity: close to 1 for a client that sends many evenly spaced requests.
        "coalesce(exp(-stddev_samp(ln(1 + pause))), 0) * count(pause) / (count(pause) + 2)",
        *(f"sum({name}) / (sum(hits) + 1)" for name in _REQUEST_FEATURES),
        *(
            f"count_if({condition}) / (count(*) + 1)"
            for condition in behavior_conditions
        ),
    ]
    return with_timing.groupBy("ip").agg(
        F.sum("hits").alias("hits"), expr(f"array({', '.join(features)}) AS features")
    )


def score_clients(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(ip, hits, is_bot, held_out, bot_score)`` from a logistic regression on ``labels``.

    A deterministic 25% of the labels, selected by IP hash, is ``held_out`` for evaluation. If the
    training set lacks either class, every client gets the same score.
    """
    in_test_split = substring(sha2("ip", 256), 1, 1).isin("0", "1", "2", "3")
    clients, class_counts = materialize_measured(
        build_client_features(events)
        .join(labels, "ip", "left")
        .withColumn("held_out", isnotnull("is_bot") & in_test_split),
        robots=expr("count_if(is_bot AND NOT held_out)"),
        people=expr("count_if(NOT is_bot AND NOT held_out)"),
    )
    output_columns = ("ip", "hits", "is_bot", "held_out")
    bot_count = class_counts["robots"]
    human_count = class_counts["people"]
    if not (bot_count and human_count):
        prior = (bot_count + 1) / (bot_count + human_count + 2)
        return clients.select(*output_columns, lit(prior).alias("bot_score"))
    training = clients.filter("is_bot IS NOT NULL AND NOT held_out").select(
        array_to_vector(col("features")).alias("features"),
        expr("double(is_bot) AS label"),
    )
    model = LogisticRegression(regParam=0.02, tol=1e-5).fit(training)
    # Score with SQL arithmetic to stay in codegen and avoid sending the model to executors.
    terms = [
        f"{float(weight)!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients)
    ]
    log_odds = expr(" + ".join(terms)) + model.intercept
    return clients.select(
        *output_columns, (1 / (1 + exp(-log_odds))).alias("bot_score")
    )


def drop_bot_events(
    events: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Filter out events from bots. A manual label takes precedence over the model score."""
    is_bot = coalesce("is_bot", col("bot_score") > threshold)
    return events.join(
        materialize(scores.filter(is_bot).select("ip")), "ip", "left_anti"
    )
