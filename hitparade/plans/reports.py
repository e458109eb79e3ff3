"""Text reports and the search indexes that store them."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitparade.functions import times
from hitparade.jobs.files import report_log_files
from hitparade.jobs.ingest import recover_rankings
from hitparade.operators import reports
from hitparade.operators.counting import filter_countable_events, merge_partial_counts
from hitparade.operators.ranking import top_n, top_urls
from hitparade.plans import sql_parts as sql
from hitparade.plans.rankings import SITE_ZONE
from hitparade.sources.console import print_reports
from hitparade.sources.scratch import materialize, scratch_folder
from hitparade.sources.search_index import FolderIndex
from hitparade.sources.tables import read_table
from hitparade.sources.text import write_lines

LOAD_TIME = datetime(2024, 4, 5, tzinfo=timezone.utc)


def job_file_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file job on the archived lines, printing and returning hourly top-five reports."""
    folder = scratch_folder(spark, "file-job")
    write_lines(read_table(spark, data_dir, "log_lines"), f"{folder}/logs")
    return report_log_files(spark, f"{folder}/logs", quarantine=f"{folder}/quarantine")


JOB_FILE_TOP5_SQL = f"""
SELECT window_end, report || repeat('=', 29) AS report
FROM {sql.reports(sql.top(5, sql.hourly_counts(sql.short_events(sql.FILE_LINES))))}
"""


def render_report(
    spark: SparkSession, data_dir: str, time_zone: str = SITE_ZONE
) -> DataFrame:
    """Render hourly top-ten reports from the edge servers' counts, with times in ``time_zone``."""
    partial_counts = read_table(spark, data_dir, "partial_counts")
    in_range_counts = partial_counts.filter(
        col("window_end").between(0, times.MAX_WINDOW_END)
    )
    return reports.render_reports(
        top_n(merge_partial_counts(in_range_counts, times.HOUR), 10), time_zone
    )


RENDER_REPORT_SQL = f"""
WITH printable AS (FROM {sql.PARTIALS} WHERE window_end BETWEEN 0 AND 253370764799999)
SELECT * FROM {sql.reports(sql.top(10, sql.merged_partials(3600000, "printable")), SITE_ZONE)}
"""


def format_window_time(
    spark: SparkSession, data_dir: str, time_zone: str = SITE_ZONE
) -> DataFrame:
    """Format the end of each non-empty five-minute window for reports, in UTC and local time."""
    window_end = times.period_end("event_time", times.SLIDING_HOUR.slide).alias(
        "window_end"
    )
    windows = (
        filter_countable_events(read_table(spark, data_dir, "log_events"))
        .select(window_end)
        .distinct()
    )
    return windows.withColumns(
        {
            "utc_time": times.format_window_time(windows.window_end),
            "local_time": times.format_window_time(windows.window_end, time_zone),
        }
    )


FORMAT_WINDOW_TIME_SQL = f"""
SELECT window_end, {sql.format_header_time("window_end")} AS utc_time,
       {sql.format_header_time("window_end", SITE_ZONE)} AS local_time
FROM (SELECT DISTINCT (ms // 300000 + 1) * 300000 AS window_end FROM {sql.TIMED_EVENTS})
"""


def sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the top-ten report for each one-hour tumbling window in the event table."""
    ranking = top_urls(
        read_table(spark, data_dir, "log_events"), 10, times.TUMBLING_HOUR
    )
    rendered_reports = materialize(reports.render_reports(ranking))
    print_reports(rendered_reports)
    return rendered_reports


SINK_CONSOLE_SQL = (
    f"SELECT * FROM {sql.reports(sql.top(10, sql.hourly_counts(sql.URL_EVENTS)))}"
)


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document for each one-hour sliding window in the event table, for reindexing."""
    ranking = top_urls(read_table(spark, data_dir, "log_events"))
    documents = reports.build_window_documents(reports.render_reports(ranking))
    return documents.select("document_id", "data", "create_time")


INDEX_DOCUMENTS_SQL = f"""
SELECT window_end::VARCHAR AS document_id, report AS data,
       make_timestamptz(window_end * 1000) AS create_time
FROM {sql.reports(sql.top(10, sql.sliding_counts(sql.URL_EVENTS)))}
"""


def default_create_time(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Return the queued documents, filling null creation times with the load time."""
    documents = reports.default_create_time(
        read_table(spark, data_dir, "report_documents"), now
    )
    return documents.selectExpr(
        "report_id", "index_name", "report_text AS data", "create_time", "defaulted"
    )


DEFAULT_CREATE_TIME_SQL = f"""
SELECT report_id, index_name, report_text AS data,
       coalesce(create_time, TIMESTAMPTZ '{LOAD_TIME}') AS create_time,
       report_documents.create_time IS NULL AS defaulted
FROM report_documents
"""


def sink_search_index(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the queued documents into their indexes using stable IDs and read them back."""
    index = FolderIndex(spark, scratch_folder(spark, "index"))
    index.upsert(
        reports.build_queued_documents(
            read_table(spark, data_dir, "report_documents"), now
        )
    )
    return index.read()


SINK_SEARCH_INDEX_SQL = f"""
WITH identified AS (
    SELECT *, epoch_us(create_time) AS us,
           coalesce(((us - (us % 1000 + 1000) % 1000) // 1000)::VARCHAR, 'r' || report_id)
               AS document_id
    FROM report_documents
)
SELECT DISTINCT ON (index_name, document_id)
       index_name, document_id, 'url' AS doc_type, report_text AS data,
       coalesce(create_time, TIMESTAMPTZ '{LOAD_TIME}') AS create_time
FROM identified
ORDER BY queued_at DESC, report_id DESC
"""


def parse_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text reports into ranked rows so that indexed history can be queried."""
    documents = read_table(spark, data_dir, "report_documents")
    entries = recover_rankings(documents, scratch_folder(spark, "quarantine"))
    return entries.select(
        "report_id", "rank", "index_name", "header_time", "url", "hits"
    )


PARSE_REPORT_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT *, string_split(report_text, chr(10)) AS lines
    FROM report_documents
    WHERE regexp_matches(report_text, '^时间：\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d\n')
      AND ends_with(report_text, chr(10))
), entries AS (
    SELECT report_id, index_name, lines[1][4:] AS header_time,
           unnest(range(1, len(lines) - 1)) AS rank,
           regexp_extract(unnest(lines[2:-2]), '^NO(\d+): URL=(.*) 访问量=(\d{1,18})$',
               ['number', 'url', 'hits']) AS entry
    FROM texts
)
SELECT report_id, rank, index_name, header_time, entry.url, try_cast(entry.hits AS BIGINT) AS hits
FROM entries
QUALIFY bool_and(entry.number = rank::VARCHAR) OVER (PARTITION BY report_id)
"""
