"""Streaming jobs over typed events and pre-aggregated counts.

Each job stores its output, checkpoint and cross-batch state in one ``folder``. On restart with the
same folder, it resumes without duplicating rows. ``start`` processes the available input and
stops, unless ``every`` specifies a trigger interval in milliseconds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros
from pyspark.sql.streaming import StreamingQuery

from hitparade.functions.times import (
    MAX_OUT_OF_ORDERNESS,
    TUMBLING_HOUR,
    MINUTE,
    SLIDING_HOUR,
    Windows,
    to_micros,
)
from hitparade.operators.counting import COUNT_SCHEMA, sum_counts
from hitparade.operators.ranking import RANKING_SCHEMA, top_n
from hitparade.operators.retries import (
    MATCH_SCHEMA,
    OUTCOME_SCHEMA,
    match_retries,
    get_request_outcomes,
)
from hitparade.operators.trends import ranking_changes
from hitparade.session import cached
from hitparade.sources.appended import append_once, read_appended
from hitparade.sources.stored import StoredTable
from hitparade.streaming.end_of_input import EndOfInput
from hitparade.streaming.runner import await_queries, start_appending, start_batches
from hitparade.streaming.windows import (
    closed_counts,
    closed_counts_with_zeros,
    closed_partials,
    closed_requests,
)


@dataclass(frozen=True)
class BoundedCounts:
    """Counts hits per URL and window on a bounded stream, including the final windows."""

    folder: str
    windows: Windows = TUMBLING_HOUR
    delay: int = MAX_OUT_OF_ORDERNESS

    def start(self, events: DataFrame, every: int | None = None) -> StreamingQuery:
        bounded_events = self._end_of_input(events.sparkSession).attach(events)
        counts = closed_counts(bounded_events, self.windows, self.delay)
        return start_appending(counts, self.folder, "counts", every)

    def run_to_end(self, events: DataFrame) -> None:
        """Process the remaining input, then close all open windows."""
        await_queries(self.start(events))
        self._end_of_input(events.sparkSession).signal()
        await_queries(self.start(events))

    def counts(self, spark: SparkSession) -> DataFrame:
        return read_appended(spark, f"{self.folder}/counts", COUNT_SCHEMA)

    def _end_of_input(self, spark: SparkSession) -> EndOfInput:
        return EndOfInput(spark, f"{self.folder}/control")


@dataclass(frozen=True)
class DeduplicatedCounts:
    """Counts hits per URL and window after deduplicating redelivered requests."""

    folder: str
    windows: Windows = TUMBLING_HOUR
    delay: int = MAX_OUT_OF_ORDERNESS

    def start(self, events: DataFrame, every: int | None = None) -> StreamingQuery:
        requests = closed_requests(events, self.windows, self.delay)
        return start_batches(requests, self._append, self.folder, "counts", every)

    def counts(self, spark: SparkSession) -> DataFrame:
        return read_appended(spark, f"{self.folder}/counts", COUNT_SCHEMA)

    def _append(self, requests: DataFrame, batch_id: int) -> None:
        counts = requests.groupBy("window_end", "url").agg(count("*").alias("hits"))
        append_once(counts, f"{self.folder}/counts", batch_id)


@dataclass(frozen=True)
class PartialCountRanker:
    """Ranks the top ``n`` URLs per window from a stream of edge servers' partial counts.

    State is keyed by partial count rather than by window, so no task holds an entire window.
    """

    folder: str
    length: int = SLIDING_HOUR.slide
    n: int = 10

    def start(
        self, partial_counts: DataFrame, every: int | None = None
    ) -> StreamingQuery:
        finalized_partials = closed_partials(partial_counts, self.length)
        return start_batches(
            finalized_partials, self._append, self.folder, "rankings", every
        )

    def rankings(self, spark: SparkSession) -> DataFrame:
        return read_appended(spark, f"{self.folder}/rankings", RANKING_SCHEMA)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            top_n(sum_counts(batch_df), self.n), f"{self.folder}/rankings", batch_id
        )


@dataclass(frozen=True)
class RankingChanges:
    """Emits a notification when a URL enters or leaves the top ``n``.

    The last published ranking is persisted, so the next window is compared with exactly what was
    published, even after a restart.
    """

    folder: str
    windows: Windows = SLIDING_HOUR
    n: int = 10
    delay: int = MAX_OUT_OF_ORDERNESS

    def start(self, events: DataFrame, every: int | None = None) -> StreamingQuery:
        counts = closed_counts_with_zeros(
            events, self.windows, self.delay, leaders=self.n
        )
        return start_batches(counts, self._announce, self.folder, "changes", every)

    def changes(self, spark: SparkSession) -> DataFrame:
        schema = (
            "window_end BIGINT, url STRING, change STRING, rank BIGINT, hits BIGINT"
        )
        return read_appended(spark, f"{self.folder}/changes", schema)

    def _announce(self, counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        last_ranking = StoredTable(spark, f"{self.folder}/last_ranking", RANKING_SCHEMA)
        with cached(top_n(counts, self.n)) as ranking:
            min_end, max_end = ranking.agg(
                F.min("window_end"), F.max("window_end")
            ).first()
            if max_end is None or last_ranking.has_batch(batch_id):
                return
            top_urls = ranking.filter("hits > 0")
            changes = ranking_changes(
                top_urls.unionByName(last_ranking.read()), self.windows.slide
            )
            end = col("window_end")
            append_once(
                changes.filter(end.between(min_end, max_end)),
                f"{self.folder}/changes",
                batch_id,
            )
            last_ranking.replace(
                ["all"], top_urls.filter(end == max_end), {"batch_id": batch_id}
            )


@dataclass(frozen=True)
class RetryMatcher:
    """Matches each server error with the client's next successful request for the same URL.

    Results are emitted once the ``patience`` timeout has elapsed.

    A stream-stream join would pair every error from a busy client with every nearby success.
    Instead, each micro-batch is matched together with ``folder/pending``, which buffers outcomes
    from the last ``patience`` plus ``delay``. Older events are dropped as late data.
    """

    folder: str
    patience: int = MINUTE
    delay: int = MAX_OUT_OF_ORDERNESS

    def start(self, events: DataFrame, every: int | None = None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as new_outcomes:
                self._settle(new_outcomes, batch_id)

        return start_batches(
            get_request_outcomes(events), process_batch, self.folder, "matches", every
        )

    def matches(self, spark: SparkSession) -> DataFrame:
        return read_appended(spark, f"{self.folder}/matches", MATCH_SCHEMA)

    def _settle(self, new_outcomes: DataFrame, batch_id: int) -> None:
        spark = new_outcomes.sparkSession
        pending = StoredTable(spark, f"{self.folder}/pending", OUTCOME_SCHEMA)
        (max_event_time,) = new_outcomes.agg(F.max("time")).first()
        if max_event_time is None or pending.has_batch(batch_id):
            return
        previous_cutoff = pending.progress.get("settled_before", 0)
        cutoff = max(
            previous_cutoff, max_event_time - to_micros(self.patience + self.delay)
        )
        event_time = col("time")
        outcomes = pending.read().unionByName(
            new_outcomes.filter(event_time >= previous_cutoff)
        )
        matches = match_retries(outcomes, self.patience).filter(
            unix_micros("failed_at") < cutoff
        )
        append_once(matches, f"{self.folder}/matches", batch_id)
        progress = {"batch_id": batch_id, "settled_before": cutoff}
        pending.replace(
            ["all"], outcomes.filter(event_time >= cutoff).distinct(), progress
        )
