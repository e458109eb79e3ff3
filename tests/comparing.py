"""Helpers for comparing Spark results with DuckDB results."""

import duckdb
import pyarrow as pa

from hitparade.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def to_hashable_rows(table: pa.Table) -> list[tuple]:
    """Convert rows to hashable tuples, with timestamps in epoch microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*(column.to_pylist() for column in columns))
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    connection = duckdb.connect()
    got = connection.from_arrow(actual)
    wanted = connection.from_arrow(expected)
    assert (
        got.columns == wanted.columns
    ), f"columns {got.columns}, expected {wanted.columns}"
    assert got.types == wanted.types, f"types {got.types}, expected {wanted.types}"
    unexpected = connection.sql("FROM got EXCEPT ALL FROM wanted").to_arrow_table()
    missing = connection.sql("FROM wanted EXCEPT ALL FROM got").to_arrow_table()
    assert not unexpected.num_rows and not missing.num_rows, (
        f"{unexpected.num_rows} surplus rows such as {to_hashable_rows(unexpected[:3])}, "
        f"{missing.num_rows} missing rows such as {to_hashable_rows(missing[:3])}"
    )
