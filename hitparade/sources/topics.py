"""Message topics backed by Kafka or, when no broker is available, by Parquet files.

Both backends return ``(topic, partition_id, msg_offset, msg_key, msg_value, broker_time)`` and
accept ``(key, value)``, so a job runs unchanged on either.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from hitparade.functions.lines import decode_utf8
from hitparade.functions.times import timestamp_literal
from hitparade.sources.appended import read_appended
from hitparade.sources.folders import Folder
from hitparade.sources.tables import SCHEMAS, stream_parquet

# Topic and consumer group names used by the deployed access-log pipeline.
ACCESS_TOPIC = "test-top10"
READER_GROUP = "consumer-group"

_MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

# Sentinel that tells Spark's Kafka source to start a partition at its latest offset.
_LATEST_OFFSET = -1


class Topic(Protocol):
    """Interface for consuming from and publishing to a named topic."""

    name: str

    def stream(self) -> DataFrame:
        """Stream the topic's messages."""

    def stream_from(self, offsets: Mapping[int, int], joined_at: datetime) -> DataFrame:
        """Stream from per-partition ``offsets``; partitions without one start at ``joined_at``."""

    def publish(self, records: DataFrame) -> None:
        """Append a batch of ``(key, value)`` records with at-least-once delivery."""


def encode_records(lines: DataFrame, key_col: str | None = None) -> DataFrame:
    """Encode the ``line`` column as UTF-8 records, optionally keyed by ``key_col``."""
    key_expr = col(key_col) if key_col else lit(None)
    return lines.select(
        key_expr.cast("string").cast("binary").alias("key"),
        col("line").cast("binary").alias("value"),
    )


def decode_lines(messages: DataFrame) -> DataFrame:
    """Decode each message's value into a ``line`` string column, without trimming."""
    return messages.withColumn("line", decode_utf8(col("msg_value")))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the common message schema."""
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS broker_time",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster; requires the ``spark-sql-kafka-0-10`` package.

    ``start`` applies to a job's first run only: ``latest``, ``earliest`` or offsets as JSON.
    Later runs resume from the job's checkpoint. ``options`` are passed through to the connector.
    ``partitions`` is required only if the starting offsets omit the highest-numbered partitions.
    """

    spark: SparkSession
    servers: str
    name: str = ACCESS_TOPIC
    start: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def starting_at(self, offsets: Mapping[int, int]) -> "KafkaTopic":
        """Return a copy whose first run starts at ``offsets``, or latest for other partitions."""
        num_partitions = max(self.partitions, 1 + max(offsets, default=0))
        start_offsets = {
            part: offsets.get(part, _LATEST_OFFSET) for part in range(num_partitions)
        }
        return replace(
            self, start=json.dumps({self.name: start_offsets}) if offsets else "latest"
        )

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "groupIdPrefix": READER_GROUP,
            # Split a hot partition's backlog across several tasks.
            "maxRecordsPerPartition": "5000000",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(reader.load())

    def stream_from(self, offsets: Mapping[int, int], joined_at: datetime) -> DataFrame:
        return self.starting_at(offsets).stream()

    def publish(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self.write_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for archives, tests and deployments without a broker.

    Several topics may share ``path``, but only one publisher may write to it at a time.
    """

    spark: SparkSession
    path: str
    name: str = ACCESS_TOPIC
    partitions: int = 8

    def read(self) -> DataFrame:
        """Read the messages published so far."""
        return read_appended(self.spark, self.path, _MESSAGE_SCHEMA).filter(
            col("topic") == self.name
        )

    def stream(self) -> DataFrame:
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            folder.create()
        return stream_parquet(self.spark, self.path, _MESSAGE_SCHEMA).filter(
            col("topic") == self.name
        )

    def stream_from(self, offsets: Mapping[int, int], joined_at: datetime) -> DataFrame:
        """Stream from ``offsets``; simple comparisons are pushed down to skip older row groups."""
        filters = [
            f"partition_id = {p:d} AND msg_offset >= {off:d}"
            for p, off in offsets.items()
        ]
        is_new = col("broker_time") >= timestamp_literal(joined_at)
        has_offset = col("partition_id").isin(list(offsets))
        return self.stream().filter(
            expr(" OR ".join(["false", *filters])) | (~has_offset & is_new)
        )

    def publish(self, records: DataFrame) -> None:
        """Append records without a shuffle. Equal keys share a partition; offsets have gaps.

        A metadata file stores the next offset. It is empty while records are being written, so the
        topic is scanned for its maximum offset only on the first publish and after a crash.
        """
        folder = Folder(self.spark, self.path)
        offset_file = f"_next-offset-{self.name}"
        if folder.exists(offset_file) and (
            content := folder.read_text(offset_file)
        ).endswith("\n"):
            base_offset = int(content)
        else:
            (base_offset,) = (
                self.read().agg(expr("coalesce(max(msg_offset) + 1, 0)")).first()
            )
        folder.write_text(offset_file, "")
        observation = Observation()
        offset = base_offset + monotonically_increasing_id()
        records_with_offsets = records.withColumn("msg_offset", offset).observe(
            observation, expr(f"coalesce(max(msg_offset) + 1, {base_offset}) AS next")
        )
        hash_value = when(isnull("key"), xxhash64("msg_offset")).otherwise(
            xxhash64("key")
        )
        records_with_offsets.select(
            lit(self.name).alias("topic"),
            pmod(hash_value, lit(self.partitions)).alias("partition_id"),
            "msg_offset",
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            current_timestamp().alias("broker_time"),
        ).write.mode("append").parquet(self.path)
        folder.write_text(offset_file, f"{observation.get['next']}\n")
