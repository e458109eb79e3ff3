"""Test exact deduplication against brute force, with real and deliberately colliding hashes."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length

from hitparade.llm import queries
from hitparade.llm.corpus import hash128
from hitparade.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.building import collect_sorted
from tests.comparing import assert_same_table
from tests.llm.building import EDGE_CASE_ROWS, documents

ROWS = [
    *EDGE_CASE_ROWS,
    (7, "ab"),
    (9, "ab"),
    (None, "ab"),
    (8, "aB"),
    (6, "ab "),
    (10, "é"),
    (11, "é"),
]
CASES = pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [("smallest", min, hash128), ("largest", max, length)],
)


def expected_rows(choose):
    for doc_id, text in ROWS:
        ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id


@CASES
def test_groups_byte_identical_texts(spark, keep, choose, content_hash):
    result_df = exact_duplicates(documents(spark, ROWS), keep, content_hash)
    assert Counter(row[:4] for row in collect_sorted(result_df)) == Counter(
        expected_rows(choose)
    )


@CASES
def test_keeps_one_unchanged_row_per_text(spark, keep, choose, content_hash):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(input_df, keep, content_hash)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = {
        row for row, (*_, is_kept) in zip(ROWS, expected_rows(choose)) if is_kept
    }
    assert Counter(row[:2] for row in collect_sorted(deduplicated_df)) == Counter(
        expected
    )


def test_query_matches_reference_sql(spark, data_dirs):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dirs['medium']}/documents.parquet").to_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(
        queries.exact_duplicates(spark, data_dirs["medium"]).toArrow(), expected
    )


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_handles_empty_input(spark, operator):
    assert collect_sorted(operator(documents(spark, []))) == []
