"""Console sink for reports."""

from typing import TextIO

from pyspark.sql import DataFrame


def print_reports(reports: DataFrame, out: TextIO | None = None) -> None:
    """Print every report in window order, to standard output unless ``out`` is given.

    There is one short report per window regardless of log size, and the driver fetches them one
    partition at a time.
    """
    for row in reports.orderBy("window_end").select("report").toLocalIterator(True):
        print(row.report, file=out, flush=True)
