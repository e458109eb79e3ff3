"""Top-N rankings by dimensions and metrics other than raw hits per URL and hour.

Totals are aggregated separately and joined to the few ranked rows. Computing them with a window
function would shuffle all keys of an hour into one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lag, lit, stack

from hitparade.functions.statuses import is_server_error
from hitparade.functions.times import (
    HOUR,
    SLIDING_HOUR,
    Windows,
    local_date,
    period_end,
)
from hitparade.functions.urls import route
from hitparade.operators.counting import filter_countable_events, count_by_window
from hitparade.operators.ranking import top_n, top_n_of_spans
from hitparade.operators.sliding import panes_to_spans


def top_field_values(
    events: DataFrame,
    fields: Sequence[str] = ("ip", "host", "http_status", "user_agent"),
    n: int = 10,
) -> DataFrame:
    """Return each field's most frequent values per hour, with their share of the field's rows."""
    unpivoted = stack(
        lit(len(fields)), *(arg for f in fields for arg in (lit(f), col(f)))
    )
    counts = (
        filter_countable_events(events)
        .withColumn("window_end", period_end("event_time", HOUR))
        .select("window_end", unpivoted.alias("field", "field_value"))
        .filter("field_value IS NOT NULL")
        .groupBy("window_end", "field", "field_value")
        .agg(count("*").alias("hits"))
    )
    group_cols = ["window_end", "field"]
    totals = counts.groupBy(*group_cols).agg(F.sum("hits").alias("total"))
    return (
        top_n(counts, n, group_cols, key="field_value")
        .join(totals, group_cols)
        .withColumn("share", expr("hits / total"))
        .drop("total")
    )


def top_routes(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the most requested routes per hour, each with its count of distinct ``urls``.

    URLs are aggregated first, so routes are extracted once per URL and hour, not once per request.
    """
    routes = (
        count_by_window(events)
        .groupBy("window_end", route("url").alias("route"))
        .agg(F.sum("hits").alias("hits"), count("*").alias("urls"))
    )
    return top_n(routes, n, key="route")


def top_urls_by_local_day(events: DataFrame, time_zone: str, n: int = 10) -> DataFrame:
    """Return the top URLs per calendar day in ``time_zone``, with daily totals as ``day_hits``."""
    local_day = local_date("event_time", time_zone).alias("local_day")
    counts = (
        filter_countable_events(events, "url")
        .groupBy(local_day, "url")
        .agg(count("*").alias("hits"))
    )
    totals = counts.groupBy("local_day").agg(F.sum("hits").alias("day_hits"))
    return top_n(counts, n, ["local_day"]).join(totals, "local_day")


def top_urls_by_visitors(
    events: DataFrame, n: int = 10, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Rank URLs by their exact number of distinct IP addresses in each window.

    A client's pane counts as a new visitor only in windows that do not contain its previous pane
    for that URL. That turns the distinct count into a sum, so IP addresses are never replicated
    across overlapping windows.
    """
    previous_pane = lag("window_end").over(
        Window.partitionBy("url", "ip").orderBy("window_end")
    )
    panes = (
        filter_countable_events(events, "ip", "url")
        .groupBy(
            "url", "ip", period_end("event_time", windows.slide).alias("window_end")
        )
        .agg(count("*").alias("hits"))
        .withColumn("new_from", greatest("window_end", previous_pane + windows.size))
        .groupBy("url", "window_end", "new_from")
        .agg(count("*").alias("clients"), F.sum("hits").alias("hits"))
    )
    spans = panes_to_spans(panes, windows).selectExpr(
        "url",
        "last_end",
        "stack(2, new_from, clients, 0L, first_end, 0L, hits) AS (first_end, visitors, hits)",
    )
    return top_n_of_spans(spans, n, windows.slide, by="visitors")


def top_failing_urls(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the URLs with the most server errors per hour, with their error rates."""
    counts = (
        filter_countable_events(events, "url")
        .groupBy(period_end("event_time", HOUR).alias("window_end"), "url")
        .agg(count_if(is_server_error()).alias("errors"), count("*").alias("hits"))
        .filter("errors > 0")
    )
    return top_n(counts, n, by="errors").withColumn("error_rate", expr("errors / hits"))
