"""Approximate aggregations using fixed-size, mergeable sketches for high-cardinality logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    unix_millis,
    when,
    xxhash64,
)

from hitparade.functions.times import (
    SECOND,
    SLIDING_HOUR,
    Windows,
    period_end,
    utc_date,
)
from hitparade.operators.counting import filter_countable_events
from hitparade.operators.ranking import top_n_of_panes
from hitparade.operators.sliding import panes_to_spans, explode_runs
from hitparade.sources.scratch import materialize

# A frequent-items sketch with k counters has an error of at most 2.7 / k of its row count, and
# omits items with counts below twice that. Six counters per unit of precision cover both bounds.
_COUNTERS_PER_PRECISION = 6

# 2 ** 14 registers give a distinct count a standard error of 0.8%.
_REGISTER_BITS = 14

VISITOR_SKETCH_SCHEMA = "url STRING, day DATE, hits BIGINT, sketch BINARY"


def frequent_urls(precision: int) -> Column:
    """Return an aggregate expression that estimates ``(item, count)`` pairs for frequent URLs.

    Each count's error is below 1 / precision of the row count. Omitted URLs have fewer rows
    than that bound.
    """
    counters = _COUNTERS_PER_PRECISION * precision
    return call_function("approx_top_k", col("url"), lit(counters), lit(counters))


def approx_top_urls(
    events: DataFrame,
    n: int = 10,
    windows: Windows = SLIDING_HOUR,
    precision: int = 1000,
) -> DataFrame:
    """Estimate each window's top ``n``, to within 1 / ``precision`` of its ``window_hits``.

    Builds one sketch per pane and sums the pane estimates for each window. A sketch returns no
    items when all URLs are equally rare, so each pane also keeps one URL from each of a few hash
    buckets as a fallback to fill the ranking.
    """
    num_buckets = n + 6
    bucket_urls = [
        F.max(when(col("class") == i, col("url"))) for i in range(num_buckets)
    ]
    panes = materialize(
        filter_countable_events(events, "url")
        .withColumn("class", pmod(xxhash64("url"), lit(num_buckets)))
        .groupBy(period_end("event_time", windows.slide).alias("window_end"))
        .agg(
            frequent_urls(precision).alias("frequent"),
            array_compact(array(*bucket_urls)).alias("spare"),
            count("*").alias("total"),
        )
    )
    entries_expr = """inline(concat(
        frequent,
        transform(array_except(spare, frequent.item), url -> struct(url AS item, 1L AS count))
    )) AS (url, hits)"""
    ranking = top_n_of_panes(panes.selectExpr("window_end", entries_expr), n, windows)
    totals = (
        explode_runs(
            panes_to_spans(panes.select("window_end", "total"), windows), windows.slide
        )
        .groupBy("window_end")
        .agg(F.sum("total").alias("window_hits"))
    )
    return ranking.withColumnRenamed("hits", "estimated_hits").join(
        totals, "window_end"
    )


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client IPs per URL and UTC day, with exact ``hits``."""
    # Hash the IP first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ip"), _REGISTER_BITS)
    return (
        filter_countable_events(events, "ip", "url")
        .groupBy("url", utc_date("event_time").alias("day"))
        .agg(count("*").alias("hits"), sketch.alias("sketch"))
    )


def combine_sketches(
    sketches: DataFrame, keys: Sequence[str] = ("url", "day")
) -> DataFrame:
    """Merge visitor sketches and sum their ``hits``, grouped by ``keys``."""
    hits = F.sum("hits").alias("hits")
    sketch = hll_union_agg("sketch").alias("sketch")
    return sketches.groupBy(*keys).agg(hits, sketch)


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Return ``(url, period, hits, visitors)`` per day, plus an ``all`` rollup across days."""
    daily = sketches.selectExpr("url", "string(day) AS period", "hits", "sketch")
    overall = combine_sketches(sketches, ["url"]).withColumn("period", lit("all"))
    return daily.unionByName(overall).selectExpr(
        "url", "period", "hits", "least(hits, hll_sketch_estimate(sketch)) AS visitors"
    )


def delay_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate arrival delay percentiles per host and day, within 1 / ``accuracy`` rank error."""
    delay = unix_millis("received_at") - unix_millis("event_time")
    return (
        filter_countable_events(events, "host")
        .groupBy("host", utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("hits"),
            count_if(delay > 5 * SECOND).alias("over_5s"),
            F.max(delay).alias("max_ms"),
            percentile_approx(delay, [0.5, 0.95, 0.99], accuracy).alias("quantiles"),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
        )
    )
