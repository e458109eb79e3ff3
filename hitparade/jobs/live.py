"""Streaming job that reads the access-log topic and publishes each closed window's top URLs."""

from dataclasses import dataclass
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hitparade.functions.times import (
    MAX_OUT_OF_ORDERNESS,
    SECOND,
    SLIDING_HOUR,
    Windows,
)
from hitparade.jobs.ingest import MESSAGE_ORIGIN, parse_message_events
from hitparade.operators.counting import (
    COUNT_SCHEMA,
    extract_rejected_lines,
    extract_pane_counts,
    aggregate_parsed_lines,
)
from hitparade.operators.ranking import RANKING_SCHEMA, top_n
from hitparade.operators.reports import (
    REPORT_INDEX,
    render_reports,
    build_window_documents,
)
from hitparade.session import cached
from hitparade.sources.appended import (
    append_once,
    publish_batch_once,
    read_appended,
    stream_published_batches,
)
from hitparade.sources.console import print_reports
from hitparade.sources.folders import Folder
from hitparade.sources.search_index import SearchIndex
from hitparade.streaming.runner import await_queries, start_batches
from hitparade.streaming.windows import closed_counts, closed_sums

CHECKPOINT_INTERVAL = 5 * SECOND

_PANES = f"{COUNT_SCHEMA}, newest TIMESTAMP"


@dataclass(frozen=True)
class LiveTopUrls:
    """Ranks URLs from a stream of log messages, storing all state and output in ``folder``.

    Each closed window is appended to ``folder/rankings``, printed if ``echo`` is set, and written
    to ``index`` if configured. Malformed messages go to ``folder/quarantine``, or fail the job in
    ``strict`` mode. On restart with the same folder, the job resumes from its checkpointed offsets
    and open windows. Only console output can be duplicated, and only after a crash.

    The topic is read and parsed once. In non-strict mode, one query quarantines malformed messages
    and pre-aggregates the rest into per-slide counts in ``folder/panes``. A second query sums
    those panes into windows.

    A single line with a far-future timestamp closes every window up to that time. Set
    ``max_ahead`` to treat lines that are further ahead of the broker's clock as malformed.
    """

    folder: str
    windows: Windows = SLIDING_HOUR
    n: int = 10
    delay: int = MAX_OUT_OF_ORDERNESS
    max_ahead: int | None = None
    strict: bool = False
    index: SearchIndex | None = None
    index_name: str = REPORT_INDEX
    zone: str = "UTC"
    echo: bool = True
    out: TextIO | None = None

    def start(
        self, messages: DataFrame, every: int | None = CHECKPOINT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the streaming queries. With ``every=None``, process the backlog and stop."""
        run_no = self._register_run(messages.sparkSession)
        if self.strict:
            queries = []
            events = parse_message_events(messages, "fail", self.max_ahead)
            counts = closed_counts(events, self.windows, self.delay, leaders=self.n)
        else:
            queries = [self._start_tally(messages, every)]
            if every is None:
                await_queries(*queries)
            panes = stream_published_batches(
                messages.sparkSession, f"{self.folder}/panes", _PANES
            )
            counts = closed_sums(panes, self.windows, self.delay, leaders=self.n)

        def publish_rankings(window_counts: DataFrame, batch_id: int) -> None:
            with cached(top_n(window_counts, self.n)) as ranking:
                if ranking.count():
                    output_df = ranking.withColumn("run_no", lit(run_no).cast("bigint"))
                    append_once(output_df, f"{self.folder}/rankings", batch_id)
                    self._report(ranking)

        return [
            *queries,
            start_batches(counts, publish_rankings, self.folder, "rankings", every),
        ]

    def rankings(self, spark: SparkSession) -> DataFrame:
        """Return all published rankings, each with the number of the run that closed its window."""
        return read_appended(
            spark, f"{self.folder}/rankings", f"{RANKING_SCHEMA}, run_no BIGINT"
        )

    def _start_tally(self, messages: DataFrame, every: int | None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = parse_message_events(batch_df, "flag", self.max_ahead)
            with cached(
                aggregate_parsed_lines(parsed_df, self.windows.slide, MESSAGE_ORIGIN)
            ) as agg_df:
                append_once(
                    extract_rejected_lines(agg_df),
                    f"{self.folder}/quarantine",
                    batch_id,
                )
                publish_batch_once(
                    extract_pane_counts(agg_df), f"{self.folder}/panes", batch_id
                )

        return start_batches(messages, process_batch, self.folder, "panes", every)

    def _register_run(self, spark: SparkSession) -> int:
        runs_folder = Folder(spark, f"{self.folder}/runs")
        run_no = len(runs_folder.names()) + 1
        runs_folder.publish_text(
            f"{run_no:06d}", f"{spark.sparkContext.applicationId}\n"
        )
        return run_no

    def _report(self, ranking: DataFrame) -> None:
        with cached(render_reports(ranking, self.zone)) as reports:
            if self.index is not None:
                self.index.upsert(build_window_documents(reports, self.index_name))
            if self.echo:
                print_reports(reports, self.out)
