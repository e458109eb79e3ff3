"""Simulate a fixed-TTL cache to count the requests it would have served.

Whether a request is a fetch (cache miss) depends on the previous fetch, back to the URL's first
request. To avoid scanning a hot URL's history in a single task, each request timestamp is linked to
the first one at least a TTL later, which would be the next fetch. The resulting chains are resolved
by pointer doubling.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from hitparade.functions.times import SECOND, to_micros
from hitparade.operators.counting import filter_countable_events
from hitparade.operators.ordering import with_next_non_null
from hitparade.session import scale_partitions_for
from hitparade.sources.scratch import materialize, materialize_measured

_TTL_MICROS_SQL = f"lifetime_seconds * {to_micros(SECOND)}"
_NEXT_FETCH_KEY = ["lifetime_seconds", "next"]


def _aggregate_request_times(successful_events: DataFrame, row_count: int) -> DataFrame:
    """Count ``requests`` per URL and timestamp, adding an ``id`` and the preceding gap (``pause``)."""
    timestamp_counts = successful_events.groupBy(
        "url", unix_micros("event_time").alias("time")
    ).agg(count_distinct("event_id").alias("requests"))
    time = col("time")
    with_previous_time = with_next_non_null(
        timestamp_counts, "url", order=-time, value=time, size=row_count
    )
    return with_previous_time.selectExpr(
        "url",
        "time",
        "requests",
        "time - following AS pause",
        "monotonically_increasing_id() id",
    )


def _link_next_fetches(
    request_times: DataFrame, ttls: Sequence[int], row_count: int
) -> DataFrame:
    """Find the ``next`` fetch for each timestamp and TTL, assuming the timestamp is itself a fetch.

    A request after a gap of at least one TTL is always a fetch, so it starts a new chain.
    """
    ttl = explode(lit(sorted(set(ttls))).cast("array<long>"))
    expiries = request_times.withColumn("lifetime_seconds", ttl)
    is_request = isnull("lifetime_seconds")
    linked = with_next_non_null(
        expiries.unionByName(request_times, allowMissingColumns=True).drop("requests"),
        "url",
        order=struct(expr(f"time + coalesce({_TTL_MICROS_SQL}, 0)"), is_request),
        value=when(is_request, struct("id", "pause")),
        size=row_count * (1 + len(ttls)),
    )
    return linked.filter(~is_request).selectExpr(
        "lifetime_seconds",
        "id",
        f"if(pause < {_TTL_MICROS_SQL}, NULL, url) AS starts_for",
        f"if(following.pause < {_TTL_MICROS_SQL}, following.id, NULL) AS next",
        "1L AS fetches",
    )


def _resolve_fetch_chains(links: DataFrame, row_count: int) -> DataFrame:
    """Apply pointer doubling until each chain's start row holds its total ``fetches``.

    Chains merge and unreferenced links are pruned, so the data shrinks with each iteration.
    """
    is_start = isnotnull("starts_for")
    has_next = isnotnull("next")
    resolved_chains = []
    while True:
        # Size for twice the rows, since each task holds both sides of the self-join.
        with scale_partitions_for(links.sparkSession, 2 * row_count):
            links, metrics = materialize_measured(
                links, size=count("*"), unfinished=count_if(is_start & has_next)
            )
        row_count = metrics["size"]
        resolved_chains.append(links.filter(is_start & ~has_next))
        if not metrics["unfinished"]:
            return reduce(DataFrame.unionByName, resolved_chains)
        successors = links.selectExpr(
            "lifetime_seconds", "id next", "next far", "fetches more"
        )
        doubled = (
            links.filter(has_next)
            .join(successors, _NEXT_FETCH_KEY)
            .selectExpr(
                "lifetime_seconds",
                "id",
                "starts_for",
                "far AS next",
                "fetches + more AS fetches",
            )
        )
        targets = (
            doubled.filter(has_next)
            .selectExpr("lifetime_seconds", "next AS id")
            .distinct()
        )
        non_start_links = doubled.unionByName(links.filter(~has_next)).filter(~is_start)
        reachable = non_start_links.join(targets, targets.columns, "left_semi")
        links = doubled.filter(is_start).unionByName(reachable)


def cache_savings(
    events: DataFrame, lifetimes: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Return ``(url, lifetime_seconds, requests, fetches, saved)`` for distinct HTTP 200 requests.

    Assumes one unbounded cache shared by all clients, with ``lifetimes`` as the TTLs in seconds. A
    request is a fetch if it comes at least one TTL after the URL's last fetch; cache hits do not
    refresh the TTL.
    """
    if min(lifetimes) < 1:
        raise ValueError(f"lifetimes must be whole seconds from 1 on, got {lifetimes}")
    successful_events = filter_countable_events(
        events.filter("http_status = '200'"), "url"
    )
    row_count = successful_events.count()
    with scale_partitions_for(events.sparkSession, row_count):
        request_times = materialize(
            _aggregate_request_times(successful_events, row_count)
        )
    request_counts = request_times.groupBy("url").agg(
        F.sum("requests").alias("requests")
    )
    savings = (
        _resolve_fetch_chains(
            _link_next_fetches(request_times, lifetimes, row_count),
            row_count * len(lifetimes),
        )
        .groupBy(col("starts_for").alias("url"), "lifetime_seconds")
        .agg(F.sum("fetches").alias("fetches"))
        .join(request_counts, "url")
        .selectExpr(
            "url",
            "lifetime_seconds",
            "requests",
            "fetches",
            "requests - fetches AS saved",
        )
    )
    with scale_partitions_for(events.sparkSession, row_count):
        return materialize(savings)
