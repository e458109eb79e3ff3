"""Count requests per key and window.

All counts use map-side partial aggregation, so even a hot URL with a third of the log shuffles only
one row per task and window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from hitparade.functions.times import TUMBLING_HOUR, Windows, ceil_to, period_end
from hitparade.operators.sliding import (
    panes_to_spans,
    explode_runs,
    sum_spans_into_runs,
)

COUNT_SCHEMA = "window_end BIGINT, url STRING, hits BIGINT"


def filter_countable_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Keep events at or after the Unix epoch that have no nulls in ``required_columns``."""
    conditions = [f"`{name}` IS NOT NULL" for name in required_columns]
    return events.filter(
        " AND ".join(["event_time >= timestamp_micros(0)", *conditions])
    )


def count_by_key(events: DataFrame, key: str = "url") -> DataFrame:
    """Return ``(key, hits)`` over all rows with a non-null key, regardless of event time."""
    return events.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("hits"))


def count_by_pane(
    events: DataFrame, pane_millis: int, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return ``(window_end, *keys, hits)`` for tumbling panes of length ``pane_millis``."""
    return (
        filter_countable_events(events, *keys)
        .groupBy(period_end("event_time", pane_millis).alias("window_end"), *keys)
        .agg(count("*").alias("hits"))
    )


def count_by_window(
    events: DataFrame, windows: Windows = TUMBLING_HOUR, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return ``(window_end, *keys, hits)`` for each window and key with at least one request.

    Overlapping windows are summed from their shared panes, so the log is aggregated once rather
    than once per window.
    """
    return sum_panes(count_by_pane(events, windows.slide, keys), windows, keys)


def sum_panes(
    panes: DataFrame, windows: Windows, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Roll up pane counts into window counts. Each pane covers one slide interval."""
    if windows.overlap == 1:
        return panes
    return explode_runs(
        sum_spans_into_runs(panes_to_spans(panes, windows), windows.slide, keys),
        windows.slide,
    )


def aggregate_parsed_lines(
    parsed_lines: DataFrame, pane_millis: int, source_columns: Sequence[str]
) -> DataFrame:
    """Aggregate lines in one pass for both ``extract_pane_counts`` and ``extract_rejected_lines``.

    Valid lines are counted per pane of ``pane_millis``. Rejected lines keep their ``reason`` and
    ``source_columns``.
    """
    rejection = when(isnotnull("reason"), struct(*source_columns, "reason")).alias(
        "fault"
    )
    return parsed_lines.groupBy(
        period_end("event_time", pane_millis).alias("window_end"), "url", rejection
    ).agg(count("*").alias("hits"), F.max("event_time").alias("newest"))


def extract_pane_counts(aggregated_lines: DataFrame) -> DataFrame:
    """Return ``(window_end, url, hits, newest)``, where ``newest`` is the latest event time."""
    return aggregated_lines.filter("window_end IS NOT NULL").drop("fault")


def extract_rejected_lines(aggregated_lines: DataFrame) -> DataFrame:
    """Return the source columns and reason for each rejected line, including duplicates."""
    rejected_lines = aggregated_lines.filter("window_end IS NULL").selectExpr(
        "fault", "explode(sequence(1, hits))"
    )
    return rejected_lines.select("fault.*")


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``hits`` by window and URL."""
    return counts.groupBy("window_end", "url").agg(F.sum("hits").alias("hits"))


def filter_valid_partial_counts(partials: DataFrame) -> DataFrame:
    """Keep partial counts with a URL, a window and at least one hit. Does not deduplicate."""
    valid_partials = partials.filter(
        "url IS NOT NULL AND window_end IS NOT NULL AND hits >= 1"
    )
    return valid_partials.select("partial_id", "window_end", "url", "hits")


def merge_partial_counts(partials: DataFrame, window_millis: int) -> DataFrame:
    """Sum partial counts from multiple servers by URL and tumbling window of ``window_millis``.

    Redelivered partial counts are deduplicated. An unaligned ``window_end``, e.g. after a server
    shutdown, is rounded up to the next window boundary.
    """
    deduplicated = filter_valid_partial_counts(partials).distinct()
    aligned = deduplicated.withColumn(
        "window_end", ceil_to(col("window_end"), window_millis)
    )
    return sum_counts(aligned.filter("window_end IS NOT NULL"))
