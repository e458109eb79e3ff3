"""Batch and incremental jobs that rank the URLs in plain-text log files."""

from dataclasses import dataclass
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hitparade.functions.times import (
    TUMBLING_HOUR,
    HOUR,
    MINUTE,
    Windows,
    period_number,
)
from hitparade.operators.counting import (
    COUNT_SCHEMA,
    sum_counts,
    sum_panes,
    extract_rejected_lines,
    extract_pane_counts,
    aggregate_parsed_lines,
)
from hitparade.operators.parsing import parse_access_log
from hitparade.operators.ranking import RANKING_SCHEMA, top_n, top_n_of_panes, top_urls
from hitparade.operators.reports import render_reports
from hitparade.session import cached
from hitparade.sources.appended import append_once
from hitparade.sources.console import print_reports
from hitparade.sources.scratch import materialize
from hitparade.sources.stored import LayeredTable
from hitparade.sources.text import read_lines
from hitparade.streaming.runner import start_batches

CHECKPOINT_INTERVAL = MINUTE


def _parse_and_aggregate_lines(lines: DataFrame, windows: Windows) -> DataFrame:
    return aggregate_parsed_lines(
        parse_access_log(lines, "flag"), windows.slide, lines.columns
    )


def report_log_files(
    spark: SparkSession,
    path: str,
    windows: Windows = TUMBLING_HOUR,
    n: int = 5,
    quarantine: str | None = None,
    zone: str = "UTC",
    out: TextIO | None = None,
) -> DataFrame:
    """Print and return a report of the top ``n`` URLs per window for the files at ``path``.

    Malformed lines are appended to the ``quarantine`` table with a reason. If no quarantine is
    given, the job fails on the first malformed line. In both cases the files are read once.
    """
    lines = read_lines(spark, path)
    if quarantine:
        aggregated = materialize(_parse_and_aggregate_lines(lines, windows))
        extract_rejected_lines(aggregated).write.mode("append").parquet(quarantine)
        ranking = top_n_of_panes(
            extract_pane_counts(aggregated).drop("newest"), n, windows
        )
    else:
        ranking = top_urls(parse_access_log(lines, "fail"), n, windows)
    reports = materialize(render_reports(ranking, zone, footer=True))
    print_reports(reports, out)
    return reports


@dataclass(frozen=True)
class IncrementalTopUrls:
    """Incrementally updates a stored ranking as log files arrive, with no limit on lateness.

    All counts are kept in ``folder/counts``, because late data can move any URL into the top N.
    Each micro-batch appends its counts and re-ranks only the affected hours. An hour's counts are
    compacted only once it reaches ``max_layers`` layers. Malformed lines are written to
    ``folder/quarantine``.
    """

    folder: str
    windows: Windows = TUMBLING_HOUR
    n: int = 5
    max_layers: int = 16

    def start(
        self, lines: DataFrame, every: int | None = CHECKPOINT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the streaming query. With ``every=None``, process the available files and stop."""
        return [start_batches(lines, self.absorb, self.folder, "rankings", every)]

    def absorb(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The counts table records its id, so a replay only re-ranks."""
        counts = self._table(lines.sparkSession, "counts", COUNT_SCHEMA)
        rankings = self._table(lines.sparkSession, "rankings", RANKING_SCHEMA)
        with cached(_parse_and_aggregate_lines(lines, self.windows)) as aggregated:
            append_once(
                extract_rejected_lines(aggregated),
                f"{self.folder}/quarantine",
                batch_id,
            )
            batch_counts = sum_panes(
                extract_pane_counts(aggregated).drop("newest"), self.windows
            )
            affected_hours = counts.periods_of(batch_counts)
            if affected_hours and not counts.has_batch(batch_id):
                counts.add(counts.regrouped(batch_counts), {"batch_id": batch_id})
        if hours_to_compact := [
            hour
            for hour, layers in counts.layers().items()
            if len(layers) >= self.max_layers
        ]:
            compacted = sum_counts(counts.read(counts.layers_of(hours_to_compact)))
            counts.add(counts.regrouped(compacted), instead_of=hours_to_compact)
        if affected_hours:
            ranking = top_n(
                sum_counts(counts.read(counts.layers_of(affected_hours))), self.n
            )
            rankings.add(ranking, instead_of=affected_hours)

    def rankings(self, spark: SparkSession) -> DataFrame:
        """Read the stored rankings for all windows."""
        return self._table(spark, "rankings", RANKING_SCHEMA).read()

    def _table(self, spark: SparkSession, name: str, schema: str) -> LayeredTable:
        hour = period_number(col("window_end") - 1, HOUR)
        return LayeredTable(spark, f"{self.folder}/{name}", schema, hour)
