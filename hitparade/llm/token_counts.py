"""Exact token counts for a corpus, stored as a histogram of document lengths.

The corpus is encoded once. Totals, quantiles and truncation losses for any context limit are then
computed from suffix sums over the histogram, without rescanning the texts.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
)

from hitparade.llm.batches import Batches, split_batches_by_size
from hitparade.llm.corpus import or_empty
from hitparade.llm.tokenizing import ENCODE_BATCH_BYTES, broadcast_encoder
from hitparade.sources.scratch import materialize_measured

# Lengths per pre-aggregated block, so the single-partition window sees only one row per block.
_BLOCK_SIZE = 128


def _count_documents_by_length(
    documents: DataFrame, tokenizer_path: str | None
) -> DataFrame:
    encoder_factory = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            lengths = encoder.encode(batch["text"]).value_lengths()
            yield pa.record_batch({"n_tokens": lengths.cast(pa.int64())})

    lengths = documents.select(or_empty("text").alias("text")).mapInArrow(
        count_tokens, "n_tokens LONG"
    )
    return lengths.groupBy("n_tokens").agg(count("*").alias("documents"))


def _tokens_after_truncation(limit: Column) -> Column:
    """Count tokens left after truncation, evaluated at the shortest length >= ``limit``."""
    capped_tokens = least(limit, col("n_tokens")) * col("documents_at_least")
    return col("total_tokens") - col("tokens_at_least") + capped_tokens


def compute_length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row for each distinct token length ``n_tokens`` of the ``text`` column.

    ``documents`` counts documents of that length. ``documents_at_least`` counts those of that
    length or longer, and ``tokens_at_least`` sums their tokens. ``quantile`` is the fraction of
    documents of that length or shorter, and ``truncated_tokens`` is the token total after
    truncating all documents to it. ``previous_length`` is the next shorter length, or -1.
    ``total_documents`` and ``total_tokens`` are the same in all rows.

    All rows are counted, including duplicates, and texts are encoded in full without special
    tokens. Null and empty texts have length 0. Other columns are ignored. Empty input produces an
    empty result.
    """
    counts, totals = materialize_measured(
        _count_documents_by_length(documents, tokenizer_path).selectExpr(
            "*",
            "n_tokens * documents AS tokens",
            f"n_tokens DIV {_BLOCK_SIZE} AS block",
        ),
        total_documents=F.sum("documents"),
        total_tokens=F.sum("tokens"),
    )
    global_window = Window.orderBy(desc("block"))
    longer_blocks = global_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(
        coalesce(F.sum(F.sum("documents")).over(longer_blocks), lit(0)).alias(
            "documents_beyond"
        ),
        coalesce(F.sum(F.sum("tokens")).over(longer_blocks), lit(0)).alias(
            "tokens_beyond"
        ),
        lead(F.max("n_tokens"), 1, -1).over(global_window).alias("length_before"),
    )
    block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = counts.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.sum("documents").over(block_window) + col("documents_beyond")).alias(
            "documents_at_least"
        ),
        (F.sum("tokens").over(block_window) + col("tokens_beyond")).alias(
            "tokens_at_least"
        ),
        coalesce(lead("n_tokens").over(block_window), "length_before").alias(
            "previous_length"
        ),
        *(lit(totals[name]).cast("long").alias(name) for name in sorted(totals)),
    )
    cumulative_count = expr("total_documents - documents_at_least + documents")
    return suffix_sums.withColumns(
        {
            "quantile": cumulative_count / col("total_documents"),
            "truncated_tokens": _tokens_after_truncation(col("n_tokens")),
        }
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, tokens_kept, tokens_lost, documents_cut)`` for each limit >= 0."""
    limit = col("context_limit")
    is_longest = col("documents") == col("documents_at_least")
    exploded_limits = explode(lit(list(limits)).cast("array<long>"))
    with_limits = histogram.withColumn("context_limit", exploded_limits)
    truncated_count = col("documents_at_least") - expr(
        "if(context_limit < n_tokens, 0, documents)"
    )
    return with_limits.filter(
        (limit > col("previous_length")) & ((limit <= col("n_tokens")) | is_longest)
    ).select(
        limit,
        _tokens_after_truncation(limit).alias("tokens_kept"),
        (col("total_tokens") - _tokens_after_truncation(limit)).alias("tokens_lost"),
        truncated_count.alias("documents_cut"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``(share, n_tokens)``: the nearest-rank length quantile for each probability."""
    decimal_probs = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    rank = expr("greatest(1, ceil(share * total_documents))")
    shorter_count = col("total_documents") - col("documents_at_least")
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter((rank > shorter_count) & (rank <= shorter_count + col("documents")))
        .select(col("share").cast("double"), "n_tokens")
    )
