"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from hitparade.plans.catalog import all_queries

# Queries whose main computation is visible in the plan of the returned DataFrame.
DECLARATIVE_QUERIES = [
    *[
        "sliding_top10",
        "tumbling_top5",
        "sliding_top10_of_lines",
        "sliding_window_count",
    ],
    *["partial_counts_top10", "per_field_top10", "route_top10", "local_day_top10"],
    *[
        "distinct_visitor_top10",
        "failing_url_top10",
        "render_report",
        "ranking_streaks",
    ],
    *["url_spikes", "traffic_rollup", "traffic_concentration", "entry_exit_urls"],
    *["visit_funnel", "visitor_retention", "query_parameter_values"],
    *["url_transitions", "burst_ips", "find_report_gaps", "reconcile_topic_with_files"],
]


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        all_queries()[name](session, data_dirs["small"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udf_cartesian_product_broadcast_or_single_partition(
    plan_of, name
):
    forbidden_pattern = "Python|InPandas|InArrow|Cartesian|Broadcast|SinglePartition"
    assert not re.findall(forbidden_pattern, plan_of(name))


def test_sliding_top_ten_prunes_columns_and_reduces_rows_before_shuffle(plan_of):
    plan = plan_of("sliding_top10")
    assert "ReadSchema: struct<event_time:timestamp,url:string>" in plan
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_time", plan)
    operators = re.findall(r"FileScan|partial_count|Exchange|(?<=, 10, )Partial", plan)
    assert " ".join(reversed(operators)) == (
        "FileScan partial_count Exchange Exchange Partial Exchange Partial Exchange"
    )


def test_each_line_is_split_and_validated_once(plan_of):
    plan = plan_of("tumbling_top5_of_lines")
    assert plan.count("split(") == plan.count("RLIKE") == 1
