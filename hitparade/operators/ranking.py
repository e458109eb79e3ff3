"""Rank counts within a window.

Ranks are consecutive from 1, ordered by count and then by key, both descending, so ties never share
a rank and every ranking is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from hitparade.functions.times import SLIDING_HOUR, Windows
from hitparade.operators.counting import count_by_pane
from hitparade.operators.sliding import (
    SPAN_BOUND_COLUMNS,
    panes_to_spans,
    explode_runs,
    sum_spans_into_runs,
)
from hitparade.sources.scratch import materialize

RANKING_COLUMNS = ("window_end", "rank", "url", "hits")
RANKING_SCHEMA = "window_end BIGINT, rank BIGINT, url STRING, hits BIGINT"

_MAX_PARTIAL_TOP_N = 1000
_NUM_SHARDS = 256


def top_n(
    counts: DataFrame,
    n: int,
    group: Sequence[str] = ("window_end",),
    by: str = "hits",
    key: str = "url",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with ``rank`` after the grouping columns.

    Each task keeps only its local top ``n`` per group before the shuffle, so group size does not
    matter. Spark does that for ``n`` up to 1000. For larger ``n``, groups are sharded first.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    rank_window = Window.partitionBy(*group).orderBy(desc(by), desc(key))
    if n > _MAX_PARTIAL_TOP_N:
        shard_window = rank_window.partitionBy(
            *group, pmod(xxhash64(key), lit(_NUM_SHARDS))
        )
        counts = counts.withColumn("rank", row_number().over(shard_window))
        counts = counts.filter(col("rank") <= n).drop("rank")
    other_cols = [name for name in counts.columns if name not in group]
    return (
        counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n)
        .select(*group, col("rank").cast("bigint"), *other_cols)
    )


def filter_top_n_candidates(runs: DataFrame, n: int, by: str = "hits") -> DataFrame:
    """Keep only the runs that could rank in a window's top ``n``.

    A run outranked by ``n`` others covering exactly the same windows cannot rank in any of them.
    This prunes the long tail of URLs before the runs are exploded into one row per window.
    """
    hashed = runs.withColumn("_hash", xxhash64(*SPAN_BOUND_COLUMNS))
    return top_n(hashed, n, ["_hash", *SPAN_BOUND_COLUMNS], by).drop("_hash", "rank")


def top_n_of_spans(spans: DataFrame, n: int, slide: int, by: str = "hits") -> DataFrame:
    """Return each window's top ``n`` URLs by the sum of their spans."""
    candidates = filter_top_n_candidates(sum_spans_into_runs(spans, slide), n, by)
    return top_n(explode_runs(candidates, slide), n, by=by)


def top_n_of_panes(panes: DataFrame, n: int, windows: Windows) -> DataFrame:
    """Return each window's top ``n`` URLs from their counts per pane (one slide interval)."""
    if windows.overlap == 1:
        return top_n(panes, n)
    return top_n_of_spans(panes_to_spans(panes, windows), n, windows.slide)


def top_urls(
    events: DataFrame, n: int = 10, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return ``(window_end, rank, url, hits)`` for the ``n`` most requested URLs per window."""
    return top_n_of_panes(count_by_pane(events, windows.slide), n, windows)


def rank_all(counts: DataFrame) -> DataFrame:
    """Add ``rank`` to every ``(window_end, url, hits)``, with no top-N limit.

    A window function would sort each window in one task. Instead, a range-partitioned sort spreads
    the rows evenly, regardless of window size or ties. A row's rank is its position in its
    partition plus the window's row count in earlier partitions. The partitions are materialized
    because Spark samples their boundaries, and both sides of the join must see the same ones.
    """
    sorted_counts = materialize(
        counts.orderBy("window_end", desc("hits"), desc("url")).withColumns(
            {"slice": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy("window_end").orderBy("slice")
    offsets = materialize(
        sorted_counts.groupBy("window_end", "slice")
        .agg(count("*").alias("size"), F.max("position").alias("last"))
        .select(
            "window_end",
            "slice",
            (F.sum("size").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return sorted_counts.join(offsets, ["window_end", "slice"]).select(
        *counts.columns, expr("position + shift AS rank")
    )


def paginate_rankings(counts: DataFrame, page_size: int = 100) -> DataFrame:
    """Return each window's full ranking as ``(window_end, page, entries)``, with 1-based pages.

    ``entries`` holds ``(rank, url, hits)`` in rank order. Pagination bounds the array size, however
    many URLs a window has.
    """
    return (
        rank_all(counts)
        .groupBy("window_end", expr(f"(rank - 1) DIV {page_size:d} + 1").alias("page"))
        .agg(sort_array(collect_list(struct("rank", "url", "hits"))).alias("entries"))
    )
