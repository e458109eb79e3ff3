"""Streaming all-time aggregates per URL, either exact or approximated in constant space."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hitparade.operators.counting import filter_countable_events
from hitparade.operators.sketches import frequent_urls
from hitparade.session import cached
from hitparade.sources.stored import StoredTable
from hitparade.streaming.runner import start_batches


@dataclass(frozen=True)
class RunningTotals:
    """Maintains a table of each URL's hit count and first-seen and last-seen timestamps.

    Each micro-batch upserts only the changed URLs, as a layer that supersedes their earlier rows.
    The cost of a full rewrite per batch would grow with the number of URLs ever seen. Once there
    are ``max_layers`` layers, the next upsert compacts them into one.
    """

    folder: str
    max_layers: int = 16

    def start(self, events: DataFrame, every: int | None = None) -> StreamingQuery:
        totals = (
            filter_countable_events(events, "url")
            .groupBy("url")
            .agg(
                count("*").alias("hits"),
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
            )
        )
        return start_batches(
            totals, self.upsert, self.folder, "totals", every, "update"
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the totals of changed URLs. Totals are absolute, so replays are idempotent."""
        table = self._table(updates.sparkSession)
        layer = updates.withColumn("layer", lit(batch_id).cast("bigint"))
        if len(table.partitions) < self.max_layers and not table.has_batch(batch_id):
            table.replace([str(batch_id)], layer, {"batch_id": batch_id})
        else:
            compacted = self._newest(table.read().unionByName(layer))
            compacted = compacted.withColumn("layer", lit(batch_id).cast("bigint"))
            table.replace(
                table.partitions, compacted, {"batch_id": batch_id}, into=str(batch_id)
            )

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return the latest ``(url, hits, first_seen, last_seen)`` row for each URL."""
        return self._newest(self._table(spark).read())

    def _table(self, spark: SparkSession) -> StoredTable:
        schema = "url STRING, hits BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, layer BIGINT"
        return StoredTable(spark, f"{self.folder}/totals", schema, col("layer"))

    @staticmethod
    def _newest(layers: DataFrame) -> DataFrame:
        metric_cols = ("hits", "first_seen", "last_seen")
        return layers.groupBy("url").agg(
            *(max_by(c, "layer").alias(c) for c in metric_cols)
        )


@dataclass(frozen=True)
class HeavyHitterUrls:
    """Uses sketches to track URLs that account for at least ``1 / one_in`` of all requests so far.

    URLs are hash-partitioned into ``shards``, whose sketches are the only streaming state and are
    merged by separate tasks. The estimation error is under a quarter of the threshold, so a cutoff
    at three quarters of the threshold reports every heavy hitter and no URL below half the
    threshold.
    """

    folder: str
    one_in: int = 1000
    shards: int = 64

    def start(self, events: DataFrame, every: int | None = None) -> StreamingQuery:
        summaries = (
            events.filter("url IS NOT NULL")
            .groupBy(pmod(xxhash64("url"), lit(self.shards)).alias("shard"))
            .agg(
                frequent_urls(4 * self.one_in).alias("frequent"),
                count("*").alias("hits"),
            )
        )
        return start_batches(
            summaries, self._publish, self.folder, "heavy", every, "complete"
        )

    def heavy_urls(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> StoredTable:
        schema = "url STRING, estimated_hits BIGINT, total_hits BIGINT"
        return StoredTable(spark, f"{self.folder}/heavy", schema)

    def _publish(self, summaries: DataFrame, batch_id: int) -> None:
        with cached(summaries):
            total_hits = summaries.agg(F.sum("hits")).first()[0] or 0
            estimates = summaries.selectExpr(
                "inline(frequent) AS (url, estimated_hits)",
                f"{total_hits:d}L AS total_hits",
            )
            heavy_hitters = estimates.filter(
                f"estimated_hits * {4 * self.one_in:d} >= 3 * total_hits"
            )
            self._table(summaries.sparkSession).replace(
                ["all"], heavy_hitters, {"batch_id": batch_id}
            )
