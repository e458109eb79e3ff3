"""Exactly-once micro-batch appends to plain Parquet tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitparade.sources.folders import Folder


def _move_files(table: Folder, source_dir: str, partition_prefix: str = "") -> None:
    for name in table.names(source_dir):
        if "=" in name:
            table.create(f"{partition_prefix}{name}")
            _move_files(table, f"{source_dir}/{name}", f"{partition_prefix}{name}/")
        else:
            table.move(f"{source_dir}/{name}", f"{partition_prefix}{name}")


def append_once(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch idempotently.

    Rows are written to a staging directory, a commit marker records its path, and the files are
    then moved into the table. A retry that finds the marker only moves the remaining files.
    """
    table = Folder(df.sparkSession, path)
    commit_markers = Folder(df.sparkSession, f"{path}/_receipts")
    if commit_markers.exists(str(batch_id)):
        # A stateful stream commits its state only if the whole batch is computed.
        df.write.format("noop").mode("append").save()
    else:
        staging_dir = f"_attempts/{batch_id}-{uuid4().hex}"
        df.write.partitionBy(list(partition_by)).parquet(f"{path}/{staging_dir}")
        commit_markers.publish_text(str(batch_id), staging_dir)
    _move_files(table, commit_markers.read_text(str(batch_id)))


def publish_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Atomically publish a micro-batch as a directory under ``path`` for downstream streams."""
    output_dir = Folder(df.sparkSession, path)
    if not output_dir.exists(f"batch-{batch_id}"):
        staging_dir = f"_attempts/{batch_id}-{uuid4().hex}"
        df.write.parquet(f"{path}/{staging_dir}")
        output_dir.move(staging_dir, f"batch-{batch_id}")


def stream_published_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the batches that ``publish_batch_once`` writes to ``path``."""
    Folder(spark, path).create()
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .parquet(f"{path}/batch-*")
    )


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the rows appended so far, or return an empty DataFrame if nothing has been written."""
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths)
