"""Sliding-window sums that avoid recomputing each overlapping window.

A *pane* is one slide interval, shared by several windows. A *span* is a row that contributes to
all windows from ``first_end`` to ``last_end``. Summing a key's spans gives *runs*: non-overlapping
spans over which the key's sum is constant. There are at most twice as many runs as spans,
regardless of the window size and slide interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    stack,
    try_add,
    xxhash64,
)

from hitparade.functions.times import Windows
from hitparade.session import shuffle_partitions

SPAN_BOUND_COLUMNS = ("first_end", "last_end")


def panes_to_spans(panes: DataFrame, windows: Windows) -> DataFrame:
    """Replace each pane's ``window_end`` with the span of windows that contain the pane."""
    last_end = try_add("first_end", lit(windows.size)) - windows.slide
    spans = panes.withColumnRenamed("window_end", "first_end").withColumn(
        "last_end", last_end
    )
    return spans.filter("last_end IS NOT NULL")


def sum_spans_into_runs(
    spans: DataFrame,
    slide: int,
    keys: Sequence[str] = ("url",),
    with_zeros: bool = False,
) -> DataFrame:
    """Aggregate spans into runs per key, summing all other columns. ``hits`` must be positive.

    Each span emits a positive delta at its start and a negative delta after its end, which feed
    a cumulative sum. Even for hot keys, the row count is bounded by the number of panes.
    ``with_zeros`` adds a single-window run wherever a key's sums drop to zero.
    """
    value_cols = [
        name for name in spans.columns if name not in (*keys, *SPAN_BOUND_COLUMNS)
    ]
    start_delta = [col("first_end"), *map(col, value_cols)]
    end_delta = [col("last_end") + slide, *(-col(name) for name in value_cols)]
    # Sorting by a hash first avoids most comparisons of long, similar URLs.
    deltas = spans.repartition(shuffle_partitions(spans.sparkSession), *keys).select(
        *keys,
        xxhash64(*keys).alias("_hash"),
        stack(lit(2), *start_delta, *end_delta).alias("first_end", *value_cols),
    )
    key_window = Window.partitionBy("_hash", *keys).orderBy("first_end")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        "first_end",
        (lead("first_end").over(key_window) - slide).alias("last_end"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in value_cols),
    )
    if not with_zeros:
        return runs.filter("hits > 0 AND last_end >= first_end")
    valid_runs = runs.filter("last_end IS NULL OR last_end >= first_end")
    return valid_runs.withColumn("last_end", expr("if(hits > 0, last_end, first_end)"))


def explode_runs(runs: DataFrame, slide: int) -> DataFrame:
    """Explode each run into one row per ``window_end``."""
    window_ends = explode(sequence(*SPAN_BOUND_COLUMNS, lit(slide)))
    return runs.select(window_ends.alias("window_end"), "*").drop(*SPAN_BOUND_COLUMNS)
