"""Corpus table schemas and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from hitparade.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a folder of Parquet tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def or_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid clashes with output columns."""
    return documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def hash128(value: Column) -> Column:
    """Return the 16-byte MD5 digest of ``value``."""
    return unhex(md5(value))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a row key that tolerates null or duplicate ids."""
    return hash128(concat(or_empty("doc_id"), lit(" "), or_empty("text")))


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% holdout split used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample close to ``max_rows`` rows by a hash of ``keys``, or all rows if within that limit.

    Rows are filtered within each partition first, so the amount of data collected does not grow
    with the number of partitions.
    """
    key_hash = xxhash64(*keys)
    sampled_df = df.filter(pmod(key_hash, lit(max(1, df.count()))) < max_rows)
    return sampled_df.orderBy(key_hash).limit(max_rows)
