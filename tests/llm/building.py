"""Builders for small test corpora. All texts in these tests are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

_SYLLABLES = "ba de ki lo mu na pe ri sö tu ve wa ché".split()

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = """
    a.b bucket candidates content copies count digest first ids key label length node offset
    others path pos row score scores start term toxic value weight word
""".split()


def prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, "A text without an id."),
    (4, "The same row twice."),
    (4, "The same row twice."),
    (5, "One id for this text,"),
    (5, "and for another: 日本語 😀 İß \x00 <|endoftext|>\r\n"),
    (-(2**63), prose(0, 30_000)),
    (2**63 - 1, "x" * 100_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id BIGINT, text STRING", list(rows)).coalesce(3)
    )


def pages(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "page_id BIGINT, url STRING, html STRING", rows).coalesce(3)
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
