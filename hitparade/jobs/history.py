"""History table maintenance: merge daily loads, correct rankings and compact old counts.

Every table is partitioned by day, and a job rewrites only the affected partitions. All jobs are
safe to rerun after an interruption.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    lit,
    max_by,
    struct,
    unix_date,
    unix_millis,
    when,
)

from hitparade.functions.times import (
    MAX_OUT_OF_ORDERNESS,
    DAY,
    HOUR,
    MINUTE,
    SLIDING_HOUR,
    Windows,
    ceil_to,
    floor_to,
    period_end,
    period_number,
)
from hitparade.operators.counting import (
    COUNT_SCHEMA,
    filter_countable_events,
    merge_partial_counts,
    count_by_window,
)
from hitparade.operators.parsing import EVENT_FIELDS
from hitparade.operators.ranking import RANKING_SCHEMA, top_n_of_spans
from hitparade.operators.sketches import (
    VISITOR_SKETCH_SCHEMA,
    combine_sketches,
    daily_visitor_sketches,
    estimate_visitors,
)
from hitparade.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from hitparade.sources.stored import StoredTable
from hitparade.sources.tables import SCHEMAS


def create_window_table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Return a stored table partitioned by the day of each window's last millisecond."""
    return StoredTable(spark, path, schema, period_number(col("window_end") - 1, DAY))


def _day_partition(timestamp_col: str) -> Column:
    return period_number(unix_millis(timestamp_col), DAY).cast("string")


class LatestEvents:
    """The latest record for each request, with the time it was first received.

    Rows are partitioned by the day they first arrived. Corrections follow within a day or two, so
    a merge rewrites only those partitions rather than the full history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['log_events']}, first_received_at TIMESTAMP"
        self.table = StoredTable(
            spark, path, schema, _day_partition("first_received_at")
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch by ``event_id``. Merges are idempotent and order-independent."""
        existing_ids, affected_days = self._locate(batch)
        stored = self.table.read(affected_days)
        merged = (
            batch.withColumn("first_received_at", col("received_at"))
            .unionByName(stored.join(existing_ids, "event_id", "left_semi"))
            .groupBy("event_id")
            .agg(
                max_by(struct(*EVENT_FIELDS, "received_at"), "received_at").alias(
                    "latest"
                ),
                F.min("first_received_at").alias("first_received_at"),
            )
            .select("event_id", "latest.*", "first_received_at")
        )
        self.table.replace(
            affected_days,
            merged.unionByName(stored.join(existing_ids, "event_id", "left_anti")),
        )

    def _locate(self, batch: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return the batch's already stored ids and the day partitions affected by the merge.

        When ids increase over time, the range filter skips nearly all of the history. There are
        usually few existing ids, so the other rows in those partitions are copied without a shuffle.
        """
        min_id, max_id, batch_days = batch.agg(
            F.min("event_id"),
            F.max("event_id"),
            collect_set(_day_partition("received_at")),
        ).first()
        candidates = self.table.read().filter(col("event_id").between(min_id, max_id))
        matches = candidates.join(
            batch.select("event_id").distinct(), "event_id", "left_semi"
        )
        existing_ids, metrics = materialize_measured(
            matches.select("event_id", "first_received_at"),
            days=collect_set(_day_partition("first_received_at")),
        )
        return existing_ids, {*batch_days, *metrics["days"]}


class HourlyCounts:
    """Hourly URL counts built incrementally from daily loads, each applied exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = create_window_table(
            spark, path, f"{COUNT_SCHEMA}, loads BIGINT, last_load DATE"
        )

    def add(self, load_date: str, events: DataFrame) -> None:
        """Add the events received on ``load_date`` (yyyy-MM-dd), unless already loaded."""
        if load_date not in self.table.progress:
            audit_cols = {"loads": lit(1), "last_load": lit(load_date).cast("date")}
            self.table.merge(
                count_by_window(events).withColumns(audit_cols),
                self._sum,
                {load_date: 1},
            )

    @staticmethod
    def _sum(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_end", "url").agg(
            F.sum("hits").alias("hits"),
            F.sum("loads").alias("loads"),
            F.max("last_load").alias("last_load"),
        )


class CountHistory:
    """Five-minute URL counts whose older windows can be rolled up into hourly counts."""

    _DETAIL = 5 * MINUTE

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "window_end BIGINT, url STRING, window_minutes BIGINT, hits BIGINT"
        self.table = create_window_table(spark, path, schema)

    def add(self, load_id: str, partial_counts: DataFrame) -> None:
        """Add the edge servers' partial counts, unless ``load_id`` is already committed.

        Duplicates of a partial count must be in the same load, e.g. split loads by ``sent_at``.
        """
        if load_id not in self.table.progress:
            counts = merge_partial_counts(partial_counts, self._DETAIL)
            detail_counts = counts.withColumn(
                "window_minutes", lit(self._DETAIL // MINUTE)
            )
            self.table.merge(detail_counts, self._sum, {load_id: 1})

    def compact(self, cutoff: int) -> None:
        """Roll up windows ending at or before the hour-aligned ``cutoff`` into hourly counts."""
        if cutoff % HOUR:
            raise ValueError(
                f"cutoff must be a full hour in epoch milliseconds, got {cutoff}"
            )
        end = col("window_end")
        minutes = col("window_minutes")
        needs_rollup = (end <= cutoff) & (minutes < HOUR // MINUTE)
        if affected_days := self.table.partitions_of(
            self.table.read().filter(needs_rollup)
        ):
            rollup_cols = {
                "window_end": when(needs_rollup, ceil_to(end, HOUR)).otherwise(end),
                "window_minutes": when(needs_rollup, HOUR // MINUTE).otherwise(minutes),
            }
            self.table.replace(
                affected_days,
                self._sum(self.table.read(affected_days).withColumns(rollup_cols)),
            )

    @staticmethod
    def _sum(counts: DataFrame) -> DataFrame:
        grouped = counts.groupBy("window_end", "url", "window_minutes")
        return grouped.agg(F.sum("hits").alias("hits"))


class VisitorSketches:
    """Client IP sketches per URL and day, for estimating unique visitors over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, VISITOR_SKETCH_SCHEMA, unix_date("day"))

    def add(self, load_id: str, events: DataFrame) -> None:
        """Merge events into the daily sketches, unless ``load_id`` is already committed."""
        if load_id not in self.table.progress:
            self.table.merge(
                daily_visitor_sketches(events), combine_sketches, {load_id: 1}
            )

    def visitors(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Estimate unique visitors per day and over the whole range, without scanning the log."""
        sketches = self.table.read()
        if first_day:
            sketches = sketches.filter(col("day") >= first_day.isoformat())
        if last_day:
            sketches = sketches.filter(col("day") <= last_day.isoformat())
        return estimate_visitors(sketches)


def rank_as_published(
    events: DataFrame,
    n: int = 10,
    windows: Windows = SLIDING_HOUR,
    delay: int = MAX_OUT_OF_ORDERNESS,
) -> DataFrame:
    """Return each window's top ``n`` URLs from events received before its end plus ``delay``."""
    pane_end = period_end("event_time", windows.slide)
    first_open_end = (
        floor_to(unix_millis("received_at") - delay, windows.slide) + windows.slide
    )
    first_end = greatest(pane_end, first_open_end).alias("first_end")
    last_end = (pane_end + (windows.size - windows.slide)).alias("last_end")
    spans = (
        filter_countable_events(events, "url")
        .groupBy("url", first_end, last_end)
        .agg(count("*").alias("hits"))
    )
    return top_n_of_spans(spans.filter("first_end <= last_end"), n, windows.slide)


class RankingHistory:
    """Stored top-N rankings that can be corrected after late events arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = create_window_table(spark, path, RANKING_SCHEMA)

    def store(self, ranking: DataFrame) -> None:
        """Upsert whole windows from ``ranking``, leaving other windows unchanged."""
        affected_days = (
            self.table.partitions_of(ranking) if self.table.partitions else set()
        )
        unchanged = self.table.read(affected_days).join(
            ranking, "window_end", "left_anti"
        )
        self.table.replace(
            affected_days, ranking.unionByName(unchanged) if affected_days else ranking
        )

    def correct(self, ranking: DataFrame) -> DataFrame:
        """Overwrite only the windows in which ``ranking`` differs from the table.

        Returns the entries that were wrong or missing, with the previously stored values as
        ``live_url`` and ``live_hits``.
        """
        ranking = materialize(ranking)
        published = self.table.read().toDF(
            "window_end", "rank", "live_url", "live_hits"
        )
        corrections, correction_count = materialize_counted(
            ranking.join(published, ["window_end", "rank"], "left").filter(
                "NOT (url <=> live_url AND hits <=> live_hits)"
            )
        )
        if correction_count:
            self.store(ranking.join(corrections, "window_end", "left_semi"))
        return corrections
