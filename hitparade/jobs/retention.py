"""Event table maintenance (retention and small-file compaction) and client data erasure.

Both jobs are safe to rerun after an interruption. They delete superseded files written by the
current run, and return the folders of those from earlier runs for the table owner to clean up.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, isnull, some, unix_date

from hitparade.functions.times import HOUR, period_end, utc_date
from hitparade.jobs.history import HourlyCounts
from hitparade.operators.counting import filter_countable_events
from hitparade.sources.scratch import materialize, materialize_counted
from hitparade.sources.stored import LayeredTable, StoredTable
from hitparade.sources.tables import SCHEMAS

TARGET_FILE_BYTES = 256 << 20

_COUNT_KEY = ["window_end", "url"]
_CORRECTION_SCHEMA = (
    "window_end BIGINT, url STRING, hits_before BIGINT, hits_after BIGINT"
)


class EventTable:
    """Raw request records, partitioned by UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        received_day = unix_date(utc_date("received_at"))
        self.table = LayeredTable(spark, path, SCHEMAS["log_events"], received_day)

    def append(self, delivery_id: str, events: DataFrame) -> None:
        """Append all rows, unless ``delivery_id`` has already been ingested."""
        if delivery_id not in self.table.progress:
            self.table.add(events, {delivery_id: 1})

    def read(self) -> DataFrame:
        """Return the stored rows with a ``received_date`` column."""
        return self.table.read().withColumn("received_date", utc_date("received_at"))

    def maintain(
        self,
        today: date,
        retention_days: int,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> list[str]:
        """Drop partitions older than ``retention_days`` and compact small files.

        A partition is rewritten, without a shuffle, only if it has at least twice as many files
        as its size requires.
        """
        table = self.table
        cutoff_day = (today - date(1970, 1, 1)).days - retention_days
        if expired_days := [day for day in table.layers() if day < cutoff_day]:
            table.add(table.read([]), instead_of=expired_days)
        for day, layers in table.layers().items():
            file_sizes = table.file_sizes(layers)
            target_file_count = 1 + sum(file_sizes) // target_file_bytes
            if len(file_sizes) >= 2 * target_file_count:
                table.add(
                    table.read(layers).coalesce(target_file_count), instead_of=[day]
                )
        table.free_space()
        return table.superseded_folders()


@dataclass(frozen=True)
class ClientErasure:
    """Erases clients from an event table and its hourly counts, with an audit log in ``folder``."""

    events: EventTable
    counts: HourlyCounts
    folder: str

    def erase(self, clients: DataFrame) -> list[str]:
        """Delete every row whose ``ip`` is in ``clients``, rewriting only affected partitions.

        Events are deleted last, so a resumed run either finds the same work or is a no-op.
        """
        table = self.events.table
        ips_to_erase = materialize(
            clients.selectExpr("ip", "true AS is_listed").distinct()
        )
        if days := table.periods_of(table.read().join(ips_to_erase, "ip", "left_semi")):
            self._correct_counts(ips_to_erase)
            retained_df = table.read(table.layers_of(days)).join(
                ips_to_erase, "ip", "left_anti"
            )
            table.add(retained_df, instead_of=days)
        table.free_space()
        return table.superseded_folders()

    def corrections(self, spark: SparkSession) -> DataFrame:
        """Return the old and new value of each count reduced by erasure, without IP addresses."""
        return self._record(spark).read()

    def _record(self, spark: SparkSession) -> StoredTable:
        return StoredTable(spark, self.folder, _CORRECTION_SCHEMA)

    def _correct_counts(self, ips_to_erase: DataFrame) -> None:
        """Recompute affected counts instead of decrementing them, so reruns are idempotent."""
        counts_table = self.counts.table
        remaining_counts = (
            filter_countable_events(self.events.read(), "url")
            .join(ips_to_erase, "ip", "left")
            .groupBy(period_end("event_time", HOUR).alias("window_end"), "url")
            .agg(
                count_if(isnull("is_listed")).alias("hits_after"),
                some("is_listed").alias("hit"),
            )
            .filter("hit")
        )
        corrections, num_corrections = materialize_counted(
            remaining_counts.join(counts_table.read(), _COUNT_KEY)
            .filter("hits != hits_after")
            .selectExpr(*_COUNT_KEY, "hits AS hits_before", "hits_after")
        )
        if num_corrections:
            partition = str(counts_table.version)
            self._record(ips_to_erase.sparkSession).replace(
                [partition], corrections, into=partition
            )
            days = counts_table.partitions_of(corrections)
            stored_df = counts_table.read(days)
            corrected_df = stored_df.join(corrections, _COUNT_KEY, "left").withColumn(
                "hits", coalesce("hits_after", "hits")
            )
            counts_table.replace(
                days, corrected_df.filter("hits > 0").select(stored_df.columns)
            )
