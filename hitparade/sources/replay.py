"""Replay an archived table into a job, one batch at a time."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from hitparade.functions.times import utc_date
from hitparade.sources.folders import Folder
from hitparade.sources.scratch import scratch_folder
from hitparade.sources.tables import stream_parquet


class Replay:
    """Replays rows unchanged into a watched directory, ordered by integer batch ID (``delivery``).

    The rows are partitioned in one pass. Each iteration then moves the next batch into ``inbox``
    and yields its ID.
    """

    def __init__(
        self, df: DataFrame, work_dir: str, file_format: str = "parquet"
    ) -> None:
        self.inbox = f"{work_dir}/inbox"
        self._spark = df.sparkSession
        self._schema = df.drop("delivery").schema
        self._folder = Folder(self._spark, work_dir)
        self._folder.create("inbox")
        df.write.partitionBy("delivery").format(file_format).save(f"{work_dir}/waiting")

    def __iter__(self) -> Iterator[int]:
        for delivery_id in self.waiting():
            self.deliver(delivery_id)
            yield delivery_id

    def waiting(self) -> list[int]:
        """Return the sorted IDs of the pending batches."""
        return sorted(
            int(name.removeprefix("delivery="))
            for name in self._folder.names("waiting")
        )

    def deliver(self, delivery_id: int) -> None:
        """Move one batch into ``inbox``, if it has any rows."""
        if self._folder.exists(f"waiting/delivery={delivery_id}"):
            self._folder.move(f"waiting/delivery={delivery_id}", f"inbox/{delivery_id}")

    def stream(self) -> DataFrame:
        """Stream the delivered Parquet batches using the schema of the replayed rows."""
        return stream_parquet(self._spark, f"{self.inbox}/*", self._schema)


def assign_delivery_by_hash(num_deliveries: int, key_col: str) -> Column:
    """Assign delivery IDs by hashing ``key_col``, so rows with the same key share a batch."""
    return pmod(xxhash64(key_col), lit(num_deliveries))


def daily_loads(events: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(load_date, DataFrame)`` for each UTC date of ``received_at``, oldest first.

    The table is partitioned in one pass regardless of row order, so each load scans only its own
    partition.
    """
    spark = events.sparkSession
    scratch_dir = Folder(spark, scratch_folder(spark, "loads"))
    dated_events = events.withColumn("load_date", utc_date("received_at"))
    dated_events.write.mode("append").partitionBy("load_date").parquet(scratch_dir.path)
    for name in scratch_dir.names():
        daily_events = spark.read.schema(events.schema).parquet(
            f"{scratch_dir.path}/{name}"
        )
        yield name.removeprefix("load_date="), daily_events
