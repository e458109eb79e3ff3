"""Clickstream analysis of how clients navigate the site.

A *request* is a distinct IP address, time and URL, so duplicates have no effect. A client's
requests are ordered by time and then URL. A *transition* links two consecutive requests at most
``gap`` apart, and longer inactivity ends the *visit* (session). A client's requests are never
sorted in a single task, because one gateway IP can account for a large part of the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from hitparade.functions.times import MINUTE, SESSION_GAP, to_micros, period_end
from hitparade.operators.counting import filter_countable_events
from hitparade.operators.graphs import page_rank, shortest_paths
from hitparade.operators.ordering import with_next_non_null
from hitparade.operators.ranking import top_n
from hitparade.sources.scratch import materialize

# Sessionization uses time buckets of this length, and spreads a bucket's URLs over this many shards.
_TIME_BUCKET_SIZE = MINUTE
_SHARDS_PER_BUCKET = 1024


def requests_with_next(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each request with ``next_time`` and ``next_url``, both null at the end of a visit."""
    df = filter_countable_events(events, "ip", "url").select("ip", "event_time", "url")
    request = struct("event_time", "url")
    with_following = with_next_non_null(df, "ip", order=request, value=request)
    # Deduplicate: only the last duplicate of a request is not followed by an identical one.
    requests = with_following.filter(~request.eqNullSafe(col("following")))
    gap_to_next = unix_micros("following.event_time") - unix_micros("event_time")
    next_request = when(gap_to_next <= to_micros(gap), col("following"))
    return requests.select(
        "ip",
        "event_time",
        "url",
        next_request["event_time"].alias("next_time"),
        next_request["url"].alias("next_url"),
    )


def count_transitions(requests: DataFrame) -> DataFrame:
    """Count transitions as ``(from_url, to_url, moves)``; a null ``to_url`` counts visit exits."""
    pairs = requests.selectExpr("url AS from_url", "next_url AS to_url")
    return pairs.groupBy("from_url", "to_url").agg(count("*").alias("moves"))


def url_transitions(
    events: DataFrame, n: int = 10, gap: int = SESSION_GAP
) -> DataFrame:
    """Return each URL's ``n`` most frequent next URLs, with their share of its transitions."""
    transitions = count_transitions(requests_with_next(events, gap)).filter(
        "to_url IS NOT NULL"
    )
    totals = transitions.groupBy("from_url").agg(F.sum("moves").alias("total"))
    return (
        top_n(transitions, n, ["from_url"], by="moves", key="to_url")
        .join(totals, "from_url")
        .withColumn("share", expr("moves / total"))
        .drop("total")
    )


def entry_exit_urls(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count visits, entries, exits and bounces per URL.

    A time bucket shorter than ``gap`` cannot span two of a client's visits. So the log is
    aggregated by client, bucket and URL, and sessionization runs on buckets instead of requests.
    """
    event_micros = unix_micros("event_time")
    bucket_urls = (
        filter_countable_events(events, "ip", "url")
        .groupBy(
            "ip",
            period_end("event_time", min(gap, _TIME_BUCKET_SIZE)).alias("slice"),
            "url",
        )
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .withColumn("shard", pmod(xxhash64("url"), lit(_SHARDS_PER_BUCKET)))
    )
    client_window = Window.partitionBy("ip").orderBy("slice")
    gap_before = col("head.first") - lag("tail.last").over(client_window)
    gap_after = lead("head.first").over(client_window) - col("tail.last")
    buckets = (
        bucket_urls.groupBy("ip", "slice")
        .agg(
            F.min(struct("first", "url")).alias("head"),
            F.max(struct("last", "url")).alias("tail"),
            collect_set("shard").alias("shards"),
        )
        .withColumns(
            {
                "opens": coalesce(gap_before > to_micros(gap), lit(True)),
                "closes": coalesce(gap_after > to_micros(gap), lit(True)),
            }
        )
        .withColumn("visit", count_if("opens").over(client_window))
        .withColumn("shard", explode("shards"))
    )
    is_entry = expr("opens AND url = head.url")
    is_exit = expr("closes AND url = tail.url")
    return (
        bucket_urls.join(buckets, ["ip", "slice", "shard"], "left")
        .groupBy("url")
        .agg(
            count_distinct("ip", "visit").alias("visits"),
            count_if(is_entry).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_entry & is_exit & (col("first") == col("last"))).alias(
                "bounces"
            ),
        )
    )


def _build_site_graph(events: DataFrame, gap: int) -> tuple[DataFrame, DataFrame]:
    """Return requested URLs as nodes, and transitions between different URLs as weighted edges."""
    transitions = materialize(
        count_transitions(requests_with_next(events, gap)).toDF("src", "dst", "weight")
    )
    return transitions.selectExpr("src AS node").distinct(), transitions.filter(
        "src != dst"
    )


def url_importance(
    events: DataFrame, damping: float = 0.85, gap: int = SESSION_GAP
) -> DataFrame:
    """Return ``(url, steps_in, score)`` with each URL's PageRank over the observed transitions."""
    nodes, edges = _build_site_graph(events, gap)
    incoming = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("steps")
    )
    return (
        page_rank(nodes, edges, damping)
        .join(incoming, "node", "left")
        .selectExpr("node AS url", "coalesce(steps, 0) AS steps_in", "score")
    )


def url_depth(events: DataFrame, home: str = "/", gap: int = SESSION_GAP) -> DataFrame:
    """Return ``(url, depth, via)``: the minimum click depth from ``home`` and the preceding URL."""
    nodes, edges = _build_site_graph(events, gap)
    paths = shortest_paths(nodes.filter(col("node") == home), edges)
    return nodes.join(paths, "node", "left").withColumnRenamed("node", "url")
