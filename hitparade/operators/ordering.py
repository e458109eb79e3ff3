"""Next-row lookups in time order, for skewed keys that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    last,
    lead,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from hitparade.session import scale_partitions_for, partition_count_for
from hitparade.sources.scratch import materialize


def with_next(
    df: DataFrame, key: str, order: Sequence[str], time_bucket: Column
) -> DataFrame:
    """Add ``next``, a struct of the ``order`` columns of the key's following row, or null.

    This is a two-stage ``lead`` over a key. The first stage runs within each ``time_bucket``,
    which must be non-decreasing in ``order``. The second runs over the first and last rows of all
    the key's buckets to link across boundaries. ``order`` must be unique within a key.
    """
    bucket_window = Window.partitionBy("_slice", key).orderBy(*order)
    next_row = lead(struct(*order)).over(bucket_window)
    is_interior = (row_number().over(bucket_window) > 1) & next_row.isNotNull()
    return (
        df.withColumn("_slice", time_bucket)
        .withColumns({"next": next_row, "_is_inside": is_interior})
        .withColumn("_slice", when(col("_is_inside"), col("_slice")))
        .withColumn("next", coalesce("next", next_row))
        .drop("_slice", "_is_inside")
    )


def with_next_non_null(
    df: DataFrame, key: str, order: Column, value: Column, size: int | None = None
) -> DataFrame:
    """Add ``following``: the first non-null ``value`` among the key's later rows, or null.

    Unlike ``with_next`` this needs no time buckets, so it handles a key whose rows all share one
    timestamp. Rows are range-partitioned evenly, and each partition gets the key's first value
    from later partitions. The partitions are materialized because Spark samples their boundaries.
    Within a key, rows that have a value must be unique in ``order`` or be duplicates, which are
    treated as consecutive. Duplicates from different input partitions can land in different ranges.

    The partition count is derived from ``size``, an approximate row count (default ``df.count()``).
    """
    spark = df.sparkSession
    size = df.count() if size is None else size
    num_partitions = partition_count_for(spark, size)
    with_origin = df.withColumn("_origin", spark_partition_id())
    ranges = with_origin.repartitionByRange(num_partitions, key, order, "_origin").drop(
        "_origin"
    )
    with scale_partitions_for(spark, size):
        partitioned = materialize(ranges.withColumn("_slice", spark_partition_id()))

    def next_non_null(column: Column, desc_window: WindowSpec) -> Column:
        return last(column, True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_window = Window.partitionBy(key).orderBy(desc("_slice"))
    first_in_partition = min_by(value, when(value.isNotNull(), order))
    first_after_partition = next_non_null(first_in_partition, partition_window)
    boundaries = partitioned.groupBy("_slice", key).agg(
        first_after_partition.alias("_beyond")
    )
    with scale_partitions_for(spark, size):
        boundary_rows = materialize(boundaries.filter("_beyond IS NOT NULL"))
    is_input_row = isnull("_beyond")
    row_window = Window.partitionBy(key, "_slice").orderBy(is_input_row, order.desc())
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .repartitionById(num_partitions, "_slice")
        .withColumn("following", next_non_null(coalesce("_beyond", value), row_window))
        .filter(is_input_row)
        .select(key, *df.drop(key).columns, "following")
    )
