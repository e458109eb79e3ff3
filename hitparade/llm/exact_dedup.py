"""Exact deduplication by 128-bit content hash, verified by byte comparison.

Rows are grouped by hash and then by text, so two texts are duplicates only if both their hashes
and their bytes match. Map-side aggregation combines duplicates before the shuffle, so even a
heavily duplicated text is shuffled only once per task.

Texts are compared without normalisation or truncation, and null text equals the empty string. A
null ``doc_id`` is kept only if its group has no non-null id. Empty input produces empty output.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, min_by, sha2, struct, when

from hitparade.llm.corpus import quoted_column, hash128, select_id_and_text, or_empty
from hitparade.sources.scratch import materialize, materialize_counted

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def _group_duplicates(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    agg_fn = {"smallest": F.min, "largest": F.max}[keep]
    return df.groupBy("digest", "text").agg(
        agg_fn("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = hash128,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``documents``.

    ``keep_id`` is the smallest or largest id among rows with the same text. Duplicate rows are
    each counted and produce identical output rows. Other columns are ignored.

    Texts are shuffled once for comparison. Rows are then joined to their group on the hash alone,
    except for hash collisions, which are joined on both hash and text.
    """
    hashed_df = select_id_and_text(documents).withColumns(
        {"digest": content_hash(col("text")), "text_sha256": sha2("text", 256)}
    )
    groups = materialize(_group_duplicates(hashed_df, keep).drop("text"))
    collisions, num_collisions = materialize_counted(
        groups.groupBy("digest").count().filter("count > 1")
    )
    if num_collisions:
        groups = materialize(groups.join(collisions, "digest", "left_anti"))
    matched_df = hashed_df.drop("text").join(groups, "digest")
    if num_collisions:
        colliding_df = materialize(hashed_df.join(collisions, "digest", "left_semi"))
        resolved_df = colliding_df.join(
            materialize(_group_duplicates(colliding_df, keep)), ["digest", "text"]
        )
        matched_df = matched_df.unionByName(resolved_df.drop("text"))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return matched_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = hash128,
) -> DataFrame:
    """Deduplicate by text in a single shuffle, keeping one complete, unchanged row per text.

    Ties on ``doc_id`` are broken arbitrarily.
    """
    doc_id = col("doc_id").cast("long")
    text = or_empty("text")
    sort_key = struct(
        doc_id.isNull(), {"smallest": doc_id, "largest": bitwise_not(doc_id)}[keep]
    )
    other_cols = struct(
        *(quoted_column(name) for name in documents.columns if name != "text")
    )
    payload = struct(
        other_cols.alias("others"), col("text").isNotNull().alias("has_text")
    )
    deduped_df = documents.groupBy(
        content_hash(text).alias("digest"), text.alias("content")
    ).agg(min_by(payload, sort_key).alias("first"))
    original_text = when(col("first.has_text"), col("content"))
    output_cols = [
        (original_text if name == "text" else col("first.others")[name]).alias(name)
        for name in documents.columns
    ]
    return deduped_df.select(output_cols)
