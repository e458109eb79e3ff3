"""Test that the task count scales with input size while rows per task stay bounded."""

from pyspark.sql.functions import col, spark_partition_id

from hitparade import session
from hitparade.operators.caching import cache_savings
from hitparade.operators.ordering import with_next_non_null
from tests.building import make_event, events, collect_sorted


def test_with_next_non_null_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 200)
    df = spark.range(8000).withColumn("key", col("id") % 1000)
    result_df = with_next_non_null(df, "key", order=col("id"), value=col("id"))
    assert (
        max(
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < 500
    )
    expected = [(n % 1000, n, n + 1000 if n < 7000 else None) for n in range(8000)]
    assert collect_sorted(result_df) == sorted(expected)


def test_higher_task_count_preserves_cache_savings_and_session_conf(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 4)
    conf_before = spark.conf.getAll
    savings_df = cache_savings(
        events(spark, [make_event(500 * n) for n in range(8)]), (1, 60)
    )
    assert collect_sorted(savings_df) == [("/a", 1, 8, 4, 4), ("/a", 60, 8, 1, 7)]
    assert spark.conf.getAll == conf_before
