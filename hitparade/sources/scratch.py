"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hitparade.session import configured, is_local
from hitparade.sources.folders import Folder

# Without eager cleanup, shuffle files accumulate on disk until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return "file://" + tempfile.gettempdir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is accessible to all executors and deleted on exit."""
    return Folder(spark, _shared_root(spark)).create_temporary(f"hitparade-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    This truncates the lineage in a way that survives executor loss. It also makes an aggregate
    safe to join on a skewed key: Spark sees its actual size and broadcasts it only if it is small.
    Otherwise Spark can split the skewed partition, which it cannot do right after an aggregation.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    return table


def drop_materialized(table: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize``; a no-op for other DataFrames."""
    if path := _MATERIALIZED_PATHS.pop(table, None):
        parent, name = Folder(table.sparkSession, path).split()
        parent.delete(name)


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    table, metrics = materialize_measured(rows, rows_written=count("*"))
    return table, metrics["rows_written"]
