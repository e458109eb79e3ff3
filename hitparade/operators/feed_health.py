"""Feed completeness and timeliness checks: consumer lag, data loss, outages, gaps and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from hitparade.functions.times import (
    DAY,
    HOUR,
    SECOND,
    SLIDING_HOUR,
    Windows,
    floor_to,
    to_micros,
    period_end,
    period_number,
)
from hitparade.operators.counting import filter_countable_events
from hitparade.operators.ordering import with_next
from hitparade.sources.scratch import materialize

# Arrival-time range that one task sorts: first for arrivals, then for the per-bucket aggregates.
_ARRIVAL_BUCKET_SIZES = (5 * SECOND, HOUR)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even if it was a rewind."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_name", "topic", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each consumer group's unread messages per partition of its topics.

    Offsets are materialized so Spark knows their actual size and can use a broadcast join when they
    are small enough, which avoids shuffling the messages.
    """
    join_keys = ["group_name", "topic", "partition_id"]
    offsets = materialize(get_committed_offsets(commits))
    is_unread = expr("next_offset IS NULL OR msg_offset >= next_offset")
    backlog = (
        messages.join(offsets.select("group_name", "topic").distinct(), "topic")
        .join(offsets, join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("messages"),
            count_if(is_unread).alias("unread"),
            F.min(when(is_unread, col("broker_time"))).alias("oldest_unread"),
        )
    )
    return offsets.join(backlog, join_keys, "full").fillna(0, ["messages", "unread"])


def partition_delays(events: DataFrame, watermark_delay: int) -> DataFrame:
    """Summarize the delay from event time to broker time, per partition and hour of broker time.

    The latest event in any partition advances the watermark for all of them, so a partition with
    many ``overdue`` messages (beyond ``watermark_delay``) is undercounted in the streaming rankings.
    """
    delay = unix_millis("broker_time") - unix_millis("event_time")
    return events.groupBy(
        period_end("broker_time", HOUR).alias("window_end"), "partition_id"
    ).agg(
        count("*").alias("messages"),
        count_if(delay > watermark_delay).alias("overdue"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )


def reconcile_lines(file_lines: DataFrame, topic_lines: DataFrame) -> DataFrame:
    """Return lines whose counts differ between the files and the topic, each with a ``verdict``."""
    tagged_lines = file_lines.selectExpr("line", "true AS filed").unionByName(
        topic_lines.selectExpr("line", "false AS filed")
    )
    mismatch_type = (
        when(expr("in_topic < in_files"), "lost")
        .when(expr("in_files = 0"), "unknown")
        .otherwise("doubled")
    )
    return (
        tagged_lines.filter("line IS NOT NULL")
        .groupBy("line")
        .agg(
            expr("count_if(filed) AS in_files"), expr("count_if(NOT filed) AS in_topic")
        )
        .filter("in_files != in_topic")
        .withColumn("verdict", mismatch_type)
    )


def find_missing_windows(
    documents: DataFrame, slide: int = SLIDING_HOUR.slide
) -> DataFrame:
    """Return the ranges of missing windows between existing windows in each index."""
    existing_windows = (
        documents.filter("report_text IS NOT NULL")
        .filter(unix_micros("create_time") % to_micros(slide) == 0)
        .select("index_name", unix_millis("create_time").alias("mark"))
        .distinct()
    )
    return (
        with_next(
            existing_windows, "index_name", ["mark"], period_number(col("mark"), DAY)
        )
        .filter(f"next.mark - mark > {slide:d}")
        .selectExpr(
            "index_name",
            f"mark + {slide:d} AS first_missing",
            f"next.mark - {slide:d} AS last_missing",
            f"(next.mark - mark) DIV {slide:d} - 1 AS missing_windows",
        )
    )


def conflicting_reports(documents: DataFrame) -> DataFrame:
    """Return windows with conflicting report texts in an index, e.g. after a replay changed counts."""
    queue_order = struct("queued_at", "report_id")
    return (
        documents.filter("report_text IS NOT NULL AND create_time IS NOT NULL")
        .groupBy("index_name", "create_time")
        .agg(
            count("*").alias("reports"),
            count_distinct("report_text").alias("versions"),
            F.min(queue_order)["report_id"].alias("first_report_id"),
            F.max(queue_order)["report_id"].alias("last_report_id"),
        )
        .filter("versions > 1")
    )


def host_silences(
    events: DataFrame, gap_threshold: int = SLIDING_HOUR.slide
) -> DataFrame:
    """Return gaps in each host's arrivals, with the number of delayed requests as ``held_back``.

    A gap longer than ``gap_threshold`` cannot fit in a bucket of that size, so only each bucket's
    first and last arrival are sorted. Requests are then joined to the few gaps overlapping their hour.
    """
    host_events = events.filter("host IS NOT NULL")
    previous_arrival = lag("last").over(Window.partitionBy("host").orderBy("period"))
    gaps = materialize(
        host_events.groupBy(
            "host", period_end("received_at", gap_threshold).alias("period")
        )
        .agg(
            F.min("received_at").alias("silent_until"),
            F.max("received_at").alias("last"),
        )
        .select("host", previous_arrival.alias("silent_from"), "silent_until")
        .filter(
            unix_micros("silent_until") - unix_micros("silent_from")
            > to_micros(gap_threshold)
        )
    )
    hours = sequence(
        period_end("silent_from", HOUR), period_end("silent_until", HOUR), lit(HOUR)
    )
    delayed_counts = (
        host_events.withColumn("hour", period_end("event_time", HOUR))
        .join(gaps.withColumn("hour", explode(hours)), ["host", "hour"])
        .filter("event_time > silent_from AND event_time < silent_until")
        .filter("received_at >= silent_until")
        .groupBy(*gaps.columns)
        .agg(count("*").alias("held_back"))
    )
    return gaps.join(delayed_counts, gaps.columns, "left").fillna(0, ["held_back"])


def _with_prior_max_event_time(
    arrivals: DataFrame, bucket_sizes: Sequence[int]
) -> DataFrame:
    """Add ``newest_before``, the maximum ``newest`` over rows with an earlier ``arrival``.

    The running maximum is computed within buckets of the first size, each seeded with the maximum
    of all earlier buckets. The seeds are computed recursively with the larger sizes, so the final
    unpartitioned window processes only one row per coarsest bucket.
    """
    preceding_window = Window.orderBy("arrival").rangeBetween(
        Window.unboundedPreceding, -1
    )
    if not bucket_sizes:
        return arrivals.withColumn(
            "newest_before", F.max("newest").over(preceding_window)
        )
    bucketed = arrivals.withColumn(
        "slice", floor_to(col("arrival"), to_micros(bucket_sizes[0]))
    )
    bucket_maxima = bucketed.groupBy(col("slice").alias("arrival")).agg(
        F.max("newest").alias("newest")
    )
    seed_rows = _with_prior_max_event_time(
        materialize(bucket_maxima), bucket_sizes[1:]
    ).selectExpr(
        "arrival AS slice", "arrival - 1 AS arrival", "newest_before AS newest"
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "newest_before", F.max("newest").over(preceding_window.partitionBy("slice"))
        )
        .filter("arrival >= slice")
        .drop("slice")
    )


def _aggregate_arrivals(events: DataFrame, slide: int) -> DataFrame:
    """Return the row count and latest event time per arrival time and pane."""
    grouped = filter_countable_events(events).groupBy(
        unix_micros("received_at").alias("arrival"),
        period_end("event_time", slide).alias("first_end"),
    )
    return grouped.agg(
        expr("unix_millis(max(event_time)) newest"), expr("count(*) events")
    )


def lateness_by_allowance(
    events: DataFrame,
    watermark_delays: Sequence[int] = (0, 5, 60, 300, 3600),
    windows: Windows = SLIDING_HOUR,
) -> DataFrame:
    """Count the late events a streaming job would drop for each watermark delay, in seconds."""

    def sum_events(weight: Column) -> Column:
        return coalesce(F.sum(col("events") * weight.cast("bigint")), lit(0))

    def build_loss_metrics(delay_seconds: int) -> Column:
        lateness = col("newest_before") - delay_seconds * SECOND - col("first_end")
        closed_windows = period_number(lateness, windows.slide) + 1
        missed_windows = least(greatest(closed_windows, lit(0)), lit(windows.overlap))
        return struct(
            lit(delay_seconds).cast("bigint").alias("allowance_seconds"),
            sum_events(lit(1)).alias("events"),
            sum_events(missed_windows.between(1, windows.overlap - 1)).alias(
                "partly_lost"
            ),
            sum_events(missed_windows == windows.overlap).alias("wholly_lost"),
            sum_events(missed_windows).alias("missed_windows"),
        )

    return (
        _with_prior_max_event_time(
            _aggregate_arrivals(events, windows.slide), _ARRIVAL_BUCKET_SIZES
        )
        .agg(array(*map(build_loss_metrics, watermark_delays)).alias("losses"))
        .select(inline("losses"))
    )
