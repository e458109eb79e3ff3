"""Tests that every catalog query with reference SQL returns exactly the same result as that SQL."""

import pytest

from hitparade.plans.catalog import all_queries, get_reference_sql
from tests.comparing import assert_same_table, connect

SQL_STATEMENTS = {
    name: sql
    for name, query in all_queries().items()
    if (sql := get_reference_sql(query))
}


@pytest.mark.parametrize("data", ["odd", "small"])
@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(result, query, data, data_dirs):
    expected = connect(data_dirs[data]).sql(SQL_STATEMENTS[query]).to_arrow_table()
    assert_same_table(result, expected)
    assert (
        result.num_rows or data == "small"
    ), "the odd tables must exercise every query"
