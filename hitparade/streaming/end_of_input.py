"""End-of-input signal that closes a stream's remaining windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from hitparade.sources.folders import Folder

# Close to Spark's maximum timestamp, in epoch milliseconds.
_END_OF_INPUT_TIMESTAMP = 9_000_000_000_000_000


class EndOfInput:
    """A control channel that advances a stream's watermark past every event.

    Spark has no final watermark: when a bounded input is exhausted, open windows stay open. The
    signal is a sentinel event with a far-future timestamp. Its own window never closes, so it
    never appears in the output.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._folder.create()

    def attach(self, events: DataFrame) -> DataFrame:
        """Union the events' ``event_time`` and ``url`` with the stream of sentinel events."""
        signals = self._spark.readStream.text(self._folder.path).select(
            timestamp_millis(col("value").cast("bigint")).alias("event_time"),
            lit("").alias("url"),
        )
        return events.select("event_time", "url").unionByName(signals)

    def signal(self) -> None:
        """Permanently mark the end of the input. Any subsequent events are treated as late.

        Each call writes a new input file, so a stream that failed while closing can still finish.
        """
        self._folder.publish_text(
            f"end-{len(self._folder.names())}", f"{_END_OF_INPUT_TIMESTAMP}\n"
        )
