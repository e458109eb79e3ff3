"""Render, validate and parse text reports of rankings, and build their index documents.

Reports use the following format, with a line feed after every line::

    时间：2024-01-01 01:00:00.0
    NO1: URL=/a 访问量=3
    NO2: URL=/b 访问量=2
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    element_at,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_millis,
    transform,
    unix_micros,
    unix_millis,
    when,
)

from hitparade.functions.times import format_window_time, timestamp_literal
from hitparade.operators.parsing import prevent_inlining

# Downstream consumers depend on this format. 时间 means "time" and 访问量 "visits".
HEADER = "时间：%s\n"
ENTRY = "NO%d: URL=%s 访问量=%d\n"
FOOTER = "=" * 29

# Regexes for the same format, each matching one line.
_HEADER_PATTERN = (
    r"\A时间：([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9])\z"
)
_ENTRY_PATTERN = r"(?s)\ANO([0-9]+): URL=(.*) 访问量=([0-9]{1,18})\z"

# Index name and document type for reports.
REPORT_INDEX = "url_hours_count"
DOCUMENT_TYPE = "url"


def render_reports(
    ranking: DataFrame, time_zone: str = "UTC", footer: bool = False
) -> DataFrame:
    """Render one ``(window_end, report)`` per window of a top-N ranking, in ``time_zone``."""
    entry = struct("rank", format_string(ENTRY, "rank", "url", "hits").alias("text"))
    report = concat(
        format_string(HEADER, format_window_time(col("window_end"), time_zone)),
        array_join(sort_array(collect_list(entry))["text"], ""),
        lit(FOOTER if footer else ""),
    )
    return ranking.groupBy("window_end").agg(report.alias("report"))


def validate_reports(documents: DataFrame) -> DataFrame:
    """Add a ``reason`` to documents whose ``report_text`` is missing, truncated or malformed."""
    lines = col("_lines")
    entries = F.slice(lines, 2, size(lines) - 2)
    rank_matches = transform(
        entries,
        lambda line, i: regexp_extract(line, _ENTRY_PATTERN, 1)
        == (i + 1).cast("string"),
    )
    reason = (
        when(lines.isNull(), "missing_text")
        .when(~lines[0].rlike(_HEADER_PATTERN), "bad_header")
        .when(element_at(lines, -1) != "", "cut_off")
        .when(size(lines) < 3, "no_entries")
        .when(array_contains(rank_matches, False), "bad_entry")
    )
    with_lines = documents.withColumn(
        "_lines", prevent_inlining(split("report_text", "\n"))
    )
    return with_lines.withColumn("reason", reason).drop("_lines")


def parse_report_entries(valid_reports: DataFrame) -> DataFrame:
    """Explode valid reports into entries: ``rank``, ``header_time``, ``url`` and ``hits``."""
    other_cols = [name for name in valid_reports.columns if name != "report_text"]
    header = substring_index("report_text", "\n", 1)
    return (
        valid_reports.withColumn(
            "header_time", regexp_extract(header, _HEADER_PATTERN, 1)
        )
        .select("*", posexplode(split("report_text", "\n")).alias("rank", "entry"))
        .filter("rank > 0 AND entry != ''")
        .select(
            *other_cols,
            col("rank").cast("bigint"),
            "header_time",
            regexp_extract("entry", _ENTRY_PATTERN, 2).alias("url"),
            regexp_extract("entry", _ENTRY_PATTERN, 3).try_cast("bigint").alias("hits"),
        )
    )


def default_create_time(documents: DataFrame, now: datetime | None = None) -> DataFrame:
    """Fill a null or absent ``create_time`` with ``now``, by default the current time.

    The added column ``defaulted`` flags the rows that were filled.
    """
    create_time = (
        col("create_time") if "create_time" in documents.columns else lit(None)
    )
    fallback = timestamp_literal(now) if now else current_timestamp()
    return documents.withColumns(
        {
            "create_time": coalesce(create_time, fallback),
            "defaulted": create_time.isNull(),
        }
    )


def build_window_documents(
    reports: DataFrame, index_name: str = REPORT_INDEX
) -> DataFrame:
    """Wrap reports as index documents whose ID and ``create_time`` are the window's end."""
    return reports.select(
        lit(index_name).alias("index_name"),
        col("window_end").cast("string").alias("document_id"),
        lit(DOCUMENT_TYPE).alias("doc_type"),
        col("report").alias("data"),
        timestamp_millis("window_end").alias("create_time"),
        expr("0L AS version"),
        expr("0L AS sequence"),
    )


def build_queued_documents(queue: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert queued reports to index documents, keyed so that a replayed window is upserted.

    The ID is the window's end. A report with no ``create_time`` is keyed by its ``report_id`` and
    timestamped with ``now``. The later a report was queued, the higher its version.
    """
    window_id = unix_millis("create_time").cast("string")
    fallback_id = format_string("r%d", "report_id")
    return default_create_time(queue, now).select(
        "index_name",
        when(col("defaulted"), fallback_id).otherwise(window_id).alias("document_id"),
        lit(DOCUMENT_TYPE).alias("doc_type"),
        col("report_text").alias("data"),
        "create_time",
        unix_micros("queued_at").alias("version"),
        col("report_id").alias("sequence"),
    )
