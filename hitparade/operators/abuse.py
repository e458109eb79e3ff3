"""Detect clients that distort the rankings: request floods and scanning campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    expr,
    struct,
    unix_micros,
    when,
)

from hitparade.functions.times import MINUTE, SECOND, floor_to, to_micros
from hitparade.operators.counting import filter_countable_events
from hitparade.operators.graphs import connected_components
from hitparade.sources.scratch import materialize

# Maximum time range of a single client that one task sorts.
_TIME_BUCKET_MILLIS = 5 * SECOND


def burst_ips(
    events: DataFrame, limit: int = 30, window_millis: int = MINUTE
) -> DataFrame:
    """Return IPs with at least ``limit`` requests in any sliding window, along with their peak load.

    Each request increments its client's load and decrements it ``window_millis`` later. The running
    sum of these deltas is computed in short time buckets, each seeded with the total of all earlier
    buckets, so even a burst within one window is distributed across many tasks.
    """
    timestamp_counts = (
        filter_countable_events(events, "ip")
        .select("event_id", "ip", unix_micros("event_time").alias("time"))
        .distinct()
        .groupBy("ip", "time")
        .agg(count("*").alias("requests"))
    )
    deltas = timestamp_counts.selectExpr(
        "ip",
        f"stack(2, time, requests, time + {to_micros(window_millis)}, -requests) AS (time, change)",
    ).select(
        "*",
        floor_to(col("time"), to_micros(_TIME_BUCKET_MILLIS)).alias("slice"),
        expr("change requests"),
    )
    preceding_window = (
        Window.partitionBy("ip")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = deltas.groupBy("ip", "slice").agg(
        F.sum(F.sum("change")).over(preceding_window).alias("change")
    )
    bucket_window = Window.partitionBy("slice", "ip").orderBy(asc_nulls_first("time"))
    return (
        deltas.unionByName(seed_rows.filter("change > 0"), allowMissingColumns=True)
        .withColumn("load", F.sum("change").over(bucket_window))
        .filter("requests > 0")
        .groupBy("ip")
        .agg(
            F.max(struct("load", expr("-time AS earliness"))).alias("peak"),
            F.sum(when(col("load") >= limit, col("requests"))).alias("busy_requests"),
            F.sum("requests").alias("requests"),
        )
        .filter("busy_requests > 0")
        .selectExpr(
            "ip",
            "peak.load AS peak_hits",
            "timestamp_micros(-peak.earliness) AS peak_at",
            "busy_requests",
            "requests",
        )
    )


def scanner_groups(events: DataFrame) -> DataFrame:
    """Group IPs that are connected, directly or transitively, by requests for the same 404 URLs.

    Each IP gets an edge only to the minimum IP that probed the same URL. This yields the same
    connected components as linking all pairs, with at most one edge per probe.
    """
    not_found_events = events.filter(
        "http_status = '404' AND ip IS NOT NULL AND url IS NOT NULL"
    )
    probes = not_found_events.select("ip", "url").distinct()
    anchors = materialize(
        not_found_events.groupBy("url").agg(F.min("ip").alias("anchor"))
    )
    edges = materialize(
        probes.join(anchors, "url")
        .groupBy("ip", "anchor")
        .agg(count("*").alias("urls"))
    )
    components = connected_components(edges.selectExpr("ip AS src", "anchor AS dst"))
    members = materialize(
        edges.groupBy("ip")
        .agg(expr("sum(if(ip = anchor, urls, 0)) AS anchored_urls"))
        .join(components.withColumnRenamed("node", "ip"), "ip", "left")
        .withColumn("component", coalesce("component", "ip"))
    )
    groups = members.groupBy("component").agg(
        F.min("ip").alias("group_ip"),
        count("*").alias("group_size"),
        F.sum("anchored_urls").alias("group_urls"),
    )
    return members.join(materialize(groups), "component").drop(
        "component", "anchored_urls"
    )
