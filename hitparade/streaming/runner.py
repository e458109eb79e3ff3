"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitparade.functions.times import format_interval
from hitparade.session import configured, is_local, shuffle_partitions
from hitparade.sources.appended import append_once
from hitparade.sources.folders import Folder
from hitparade.sources.replay import Replay
from hitparade.streaming.panes import PaneStream

# Use RocksDB on a cluster, where state can exceed the executors' heap memory.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
_PLAIN_RENAMES = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

_ADAPTIVE = "spark.sql.adaptive.enabled"

# Whether a no-data micro-batch follows new input, to emit the windows that the input closed.
_CLOSING_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

# Unless this is disabled, Spark filters late events using the previous micro-batch's watermark.
_LAGGING_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return streaming defaults for the config keys that the session has not set."""
    defaults = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        # Merge a high-volume client's requests into sessions before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        **({} if is_local(spark) else _STATE_ON_DISK),
        **(_PLAIN_RENAMES if Folder(spark, checkpoint).is_on_local_disk() else {}),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    every: int | None,
) -> StreamingQuery:
    checkpoint = f"{folder}/checkpoints/{name}"
    # A new checkpoint restarts batch IDs at 0, so new batches would be treated as already written.
    if Folder(spark, folder).exists(name) and not Folder(spark, checkpoint).exists():
        raise FileNotFoundError(
            f"{folder}/{name} has lost its checkpoint; start in a new folder"
        )
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    with configured(spark, _stream_settings(spark, checkpoint)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_appending(
    stream: DataFrame | PaneStream,
    folder: str,
    name: str,
    every: int | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet table ``folder/name`` with exactly-once semantics.

    ``every`` is the trigger interval in milliseconds. If it is ``None``, the query processes all
    available input and stops. The checkpoint is kept in ``folder/checkpoints/name`` for restarts.
    """
    if isinstance(stream, PaneStream):

        def append_batch(counts: DataFrame, batch_id: int) -> None:
            append_once(counts, f"{folder}/{name}", batch_id, partition_by)

        return start_batches(stream, append_batch, folder, name, every)
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/{name}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(stream.sparkSession, writer, folder, name, every)


def start_batches(
    stream: DataFrame | PaneStream,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    every: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like ``start_appending``, but pass each micro-batch and its ID to ``handler``.

    Spark replays the same batch after a failure, so ``handler`` must be idempotent.
    """
    if isinstance(stream, PaneStream):
        handler = stream.feeding(handler, f"{folder}/checkpoints/{name}/open_panes")
        stream = stream.arrivals
    aqe_settings = {
        _ADAPTIVE: stream.sparkSession.conf.get(_ADAPTIVE),
        # Let small cached results coalesce to one partition instead of one per state partition.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }

    def handle_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the handler runs batch queries.
        with configured(batch.sparkSession, aqe_settings):
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_with_aqe)
    return _start(stream.sparkSession, writer, folder, name, every)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def append_deliveries(
    stream: DataFrame | PaneStream, replay: Replay, folder: str, name: str
) -> None:
    """Run a windowed aggregation after each delivery of a replay, reusing the same checkpoint.

    A delivery is late for exactly the windows that earlier deliveries closed. Those windows are
    emitted no later than that delivery, so only the last one needs a no-data micro-batch.
    """
    for _ in replay:
        is_last = not replay.waiting()
        settings = {_LAGGING_WATERMARK: "false", _CLOSING_BATCHES: str(is_last).lower()}
        with configured(stream.sparkSession, settings):
            await_queries(start_appending(stream, folder, name))
