"""Helpers for Spark session creation, temporary config overrides and scoped caching."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting or grouping this many narrow rows takes about 100 MB per task.
_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect query results.

    Omit ``master`` under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("hitparade")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE must not, or cannot, coalesce."""
    key = "spark.sql.shuffle.partitions"
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    if configured_count := initial_count or spark.conf.get(key, None):
        return int(configured_count)
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else int(spark.conf.get(key))
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` temporarily and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def partition_count_for(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed to cap the rows per task."""
    return max(shuffle_partitions(spark), 1 + rows // _ROWS_PER_TASK)


def scale_partitions_for(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily scale scan and shuffle parallelism with the row count to limit task size."""
    if rows < _ROWS_PER_TASK:
        return configured(spark, {})
    num_partitions = str(partition_count_for(spark, rows))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        # Prevent AQE from coalescing the partitions again.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return configured(spark, settings)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame used by several writes, such as a stateful micro-batch."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
