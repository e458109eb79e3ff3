"""Streaming sliding-window counts, with state per pane instead of per window.

Spark's built-in aggregation stores a row for each window containing a request (twelve for the
sliding hour), and builds that state for an entire backlog before emitting anything. This module
aggregates each micro-batch by pane, sums the panes into the windows that the batch closes, and
retains only open panes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, unix_millis

from hitparade.functions.times import Windows, period_end
from hitparade.operators.counting import COUNT_SCHEMA
from hitparade.operators.ranking import filter_top_n_candidates
from hitparade.operators.sliding import (
    SPAN_BOUND_COLUMNS,
    panes_to_spans,
    explode_runs,
    sum_spans_into_runs,
)
from hitparade.session import cached, scale_partitions_for
from hitparade.sources.appended import publish_batch_once
from hitparade.sources.folders import Folder

BatchHandler = Callable[[DataFrame, int], None]

_SPAN_SCHEMA = "url STRING, first_end BIGINT, last_end BIGINT, hits BIGINT"
_LAST_CLOSED = "_last_closed"


def _clip_span_starts(spans: DataFrame, min_end: int) -> DataFrame:
    overlapping = spans.filter(col("last_end") >= min_end)
    return overlapping.withColumn("first_end", greatest("first_end", lit(min_end)))


def _clip_span_ends(spans: DataFrame, max_end: int) -> DataFrame:
    overlapping = spans.filter(col("first_end") <= max_end)
    return overlapping.withColumn("last_end", least("last_end", lit(max_end)))


class _PaneState:
    """State persisted between micro-batches: spans and the end of the last closed window."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._written: set[int] = set()

    def last_closed(self, batch_id: int) -> int:
        if not batch_id:
            return 0
        marker_path = f"batch-{batch_id - 1}/{_LAST_CLOSED}"
        if not self._folder.exists(marker_path):
            raise FileNotFoundError(
                f"{self._folder.path} lacks open panes; start in a new folder"
            )
        return int(self._folder.read_text(marker_path))

    def added_to(self, spans: DataFrame, batch_id: int) -> DataFrame:
        paths = [f"{self._folder.path}/batch-{batch_id - 1}"] if batch_id else []
        return spans.unionByName(
            spans.sparkSession.read.schema(_SPAN_SCHEMA).parquet(*paths)
        )

    def keep(self, spans: DataFrame, last_closed: int, batch_id: int) -> None:
        """Persist this batch's state, retaining the previous batch's state for replay.

        The state of ``batch_id - 2`` is deleted only if this run wrote it.
        """
        if not self._folder.exists(f"batch-{batch_id}"):
            merged = spans.groupBy("url", *SPAN_BOUND_COLUMNS).agg(
                F.sum("hits").alias("hits")
            )
            publish_batch_once(merged, self._folder.path, batch_id)
            self._written.add(batch_id)
        self._folder.write_text(f"batch-{batch_id}/{_LAST_CLOSED}", str(last_closed))
        if batch_id - 2 in self._written:
            self._written.remove(batch_id - 2)
            self._folder.delete(f"batch-{batch_id - 2}")


@dataclass(frozen=True)
class PaneStream:
    """A stream of ``(window_end, url, hits)`` for closed windows, started through ``runner``.

    ``arrivals`` is the input stream of ``(event_time, url, hits)``. If ``leaders`` is set to N,
    counts that cannot rank in their window's top N may be pruned. ``with_zeros`` adds a zero count
    in the window following a URL's last non-empty window.
    """

    arrivals: DataFrame
    windows: Windows
    delay: int
    leaders: int | None = None
    with_zeros: bool = False

    schema = COUNT_SCHEMA

    def __post_init__(self) -> None:
        if self.delay < 0:
            raise ValueError(f"delay must not be negative, got {self.delay}")

    @property
    def sparkSession(self) -> SparkSession:
        return self.arrivals.sparkSession

    def feeding(self, handler: BatchHandler, state_path: str) -> BatchHandler:
        """Return a batch handler for ``arrivals`` that passes closed windows to ``handler``.

        State is persisted under ``state_path``.
        """
        state = _PaneState(Folder(self.sparkSession, state_path))
        slide = self.windows.slide

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            prev_closed_end = state.last_closed(batch_id)
            with cached(self._panes(batch)) as panes:
                (max_event_ms,) = panes.agg(F.max("newest")).first()
                closed_end = max(
                    prev_closed_end, ((max_event_ms or 0) - self.delay) // slide * slide
                )
                new_spans = panes_to_spans(panes.drop("newest"), self.windows)
                spans = state.added_to(
                    _clip_span_starts(new_spans, prev_closed_end + slide), batch_id
                )
                if closed_end > prev_closed_end:
                    # Each span adds two rows to the sort: an increment and a decrement.
                    with scale_partitions_for(batch.sparkSession, 2 * spans.count()):
                        handler(
                            self._counts(spans, prev_closed_end + slide, closed_end),
                            batch_id,
                        )
                # Retain spans that have just ended, since their zero counts are not yet emitted.
                state.keep(_clip_span_starts(spans, closed_end), closed_end, batch_id)

        return process_batch

    def _panes(self, batch: DataFrame) -> DataFrame:
        pane_end = period_end("event_time", self.windows.slide).alias("window_end")
        return batch.groupBy(pane_end, "url").agg(
            F.sum("hits").alias("hits"),
            unix_millis(F.max("event_time")).alias("newest"),
        )

    def _counts(self, spans: DataFrame, first_end: int, last_end: int) -> DataFrame:
        runs = sum_spans_into_runs(
            spans, self.windows.slide, with_zeros=self.with_zeros
        )
        closed_runs = _clip_span_ends(_clip_span_starts(runs, first_end), last_end)
        if self.leaders is not None:
            closed_runs = filter_top_n_candidates(closed_runs, self.leaders)
        return explode_runs(closed_runs, self.windows.slide)
