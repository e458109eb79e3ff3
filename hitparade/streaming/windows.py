"""Windowed aggregations on streams.

A window closes once an event is seen that is at least ``delay`` past its end. In append mode, its
rows are then emitted in a single micro-batch and its state is evicted. A late event is excluded
from closed windows but still counts in open ones. Spark's aggregation would close a pane long
before the last window containing it, so it aggregates each window directly. URL cardinality is too
high for that when windows overlap, so those counts use a ``PaneStream``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    session_window,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    window,
)

from hitparade.functions.statuses import is_server_error
from hitparade.functions.times import (
    MAX_OUT_OF_ORDERNESS,
    TUMBLING_HOUR,
    MAX_WINDOW_END,
    SLIDING_HOUR,
    SESSION_GAP,
    Windows,
    ceil_to,
    format_interval,
)
from hitparade.operators.counting import (
    filter_countable_events,
    filter_valid_partial_counts,
)
from hitparade.streaming.panes import PaneStream


def _window(windows: Windows) -> Column:
    return window(
        "event_time", format_interval(windows.size), format_interval(windows.slide)
    )


def with_window_end(aggregated: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` struct with its exclusive end in epoch milliseconds."""
    return aggregated.select(unix_millis("window.end").alias("window_end"), "*").drop(
        "window"
    )


def with_event_watermark(
    events: DataFrame, delay: int, *required_columns: str
) -> DataFrame:
    """Filter to countable events and set a watermark ``delay`` behind the latest event time."""
    return filter_countable_events(events, *required_columns).withWatermark(
        "event_time", format_interval(delay)
    )


def _to_unit_counts(events: DataFrame) -> DataFrame:
    return filter_countable_events(
        events.selectExpr("event_time", "url", "1L AS hits"), "url"
    )


def closed_counts(
    events: DataFrame,
    windows: Windows = SLIDING_HOUR,
    delay: int = MAX_OUT_OF_ORDERNESS,
    leaders: int | None = None,
) -> DataFrame | PaneStream:
    """Return a stream of ``(window_end, url, hits)``, each emitted once when its window closes.

    If ``leaders`` is set to N, counts that cannot rank in their window's top N may be pruned.
    """
    if windows.overlap > 1:
        return PaneStream(_to_unit_counts(events), windows, delay, leaders)
    grouped = with_event_watermark(
        events.select("event_time", "url"), delay, "url"
    ).groupBy(_window(windows), "url")
    return with_window_end(grouped.agg(count("*").alias("hits")))


def closed_sums(
    panes: DataFrame,
    windows: Windows,
    delay: int = MAX_OUT_OF_ORDERNESS,
    leaders: int | None = None,
) -> DataFrame | PaneStream:
    """Like ``closed_counts``, but from each pane's ``hits`` and latest event time, ``newest``."""
    pane_counts = panes.selectExpr("newest AS event_time", "url", "hits")
    if windows.overlap > 1:
        return PaneStream(
            filter_countable_events(pane_counts, "url"), windows, delay, leaders
        )
    watermarked = with_event_watermark(pane_counts, delay, "url")
    return with_window_end(
        watermarked.groupBy(_window(windows), "url").agg(F.sum("hits").alias("hits"))
    )


def closed_counts_with_zeros(
    events: DataFrame,
    windows: Windows = SLIDING_HOUR,
    delay: int = MAX_OUT_OF_ORDERNESS,
    leaders: int | None = None,
) -> PaneStream:
    """Like ``closed_counts``, but also emit a zero count after a URL's last non-empty window.

    Otherwise, a window with no requests would close without producing any output.
    """
    return PaneStream(_to_unit_counts(events), windows, delay, leaders, with_zeros=True)


def closed_requests(
    events: DataFrame,
    windows: Windows = TUMBLING_HOUR,
    delay: int = MAX_OUT_OF_ORDERNESS,
) -> DataFrame:
    """Return a stream with one ``(window_end, url)`` per distinct request in each closed window.

    Deduplication uses an aggregation, because ``dropDuplicates`` would shuffle all duplicates of a
    record to one task without partial aggregation.
    """
    watermarked = with_event_watermark(
        events.select("event_id", "event_time", "url"), delay, "url"
    )
    requests = watermarked.groupBy(
        _window(windows), "url", "event_id", unix_micros("event_time")
    )
    return with_window_end(requests.count()).select("window_end", "url")


def closed_partials(
    partials: DataFrame, window_size: int = SLIDING_HOUR.slide
) -> DataFrame:
    """Return a stream of deduplicated partial counts, emitted once a later window is seen."""
    window_end = col("window_end")
    deduplicated = (
        filter_valid_partial_counts(partials)
        .filter(window_end.between(1, MAX_WINDOW_END))
        .withColumn(
            "event_time",
            timestamp_millis(ceil_to(window_end, window_size) - window_size),
        )
        .withWatermark("event_time", format_interval(0))
        .groupBy(_window(Windows(window_size, window_size)), "url", "partial_id")
        .agg(F.max("hits").alias("hits"))
    )
    return with_window_end(deduplicated)


def error_alerts(
    events: DataFrame,
    min_errors: int = 3,
    max_hits_per_error: int = 10,
    windows: Windows = SLIDING_HOUR,
    delay: int = MAX_OUT_OF_ORDERNESS,
) -> DataFrame:
    """Return a stream of server error alerts per host and closed window.

    An alert requires at least ``min_errors`` errors and an error rate of at least
    ``1 / max_hits_per_error``.
    """
    outcomes = events.select("event_time", "host", is_server_error().alias("failed"))
    counts = (
        with_event_watermark(outcomes, delay, "host")
        .groupBy(_window(windows), "host")
        .agg(count("*").alias("hits"), count_if("failed").alias("errors"))
    )
    errors, hits = col("errors"), col("hits")
    alerts = with_window_end(counts).filter(
        (errors >= min_errors) & (errors * max_hits_per_error >= hits)
    )
    return alerts.withColumn("error_rate", errors / hits)


def sessionize_visits(
    events: DataFrame, gap: int = SESSION_GAP, delay: int = MAX_OUT_OF_ORDERNESS
) -> DataFrame:
    """Return a stream of visits, each emitted once its client is inactive for more than ``gap``."""
    request = struct("event_time", "url")
    return (
        with_event_watermark(
            events.select("ip", "event_time", "url"), delay, "ip", "url"
        )
        .groupBy("ip", session_window("event_time", format_interval(gap)))
        .agg(
            F.min(request).alias("head"),
            F.max(request).alias("tail"),
            count("*").alias("hits"),
        )
        .selectExpr(
            "ip",
            "head.event_time AS started_at",
            "tail.event_time AS ended_at",
            "hits",
            "head.url AS entry_url",
            "tail.url AS exit_url",
        )
    )
