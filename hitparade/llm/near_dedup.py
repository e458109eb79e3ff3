"""Near-duplicate clustering using DartMinHash LSH, with exact verification of every edge.

Texts with identical shingles collapse into one node, and nodes that match in a band share a bucket.
Rather than enumerating all pairs in a bucket, each member is compared with a single pivot. This
resolves a group of near-duplicates of any size with one comparison per member.

Buckets that still contain multiple clusters are searched exhaustively so that no edge is missed.
Oversized buckets are first pruned of nodes that share too few shingles with other clusters to reach
the threshold, which eliminates buckets caused by a frequently quoted passage. The remaining nodes
are compared in bounded-size blocks, skipping pairs within a bucket's largest cluster, and only
edges that connect two clusters are emitted.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from hitparade.llm.batches import Batches, split_batches_by_size
from hitparade.llm.corpus import select_id_and_text, row_key
from hitparade.llm.dart_minhash import (
    InvertedSetIndex,
    WeightedSet,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from hitparade.operators.graphs import connected_components
from hitparade.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Bytes of text per shingling batch, and the equivalent cost of the darts for one signature.
_SHINGLING_BYTES = 1 << 20
_SIGNATURE_BYTES = 4096

# Target nodes per block. Blocks hold fewer if their total shingle weight would exceed the limit.
_BLOCK_NODES = 256
_BLOCK_WEIGHT = 500_000

# Floating-point tolerance for weight sums, so a similarity exactly at the threshold still matches.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and LSH settings for candidate generation.

    Texts are compared by the weighted Jaccard similarity of their word shingles. A shingle that
    occurs ``n`` times has weight ``1 + repeat_weight * log(n)``, so ``repeat_weight=0`` compares
    unweighted sets. With 25 bands of 5 rows, the false negative rate is 1 in 20,000 at similarity
    0.8 and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    repeat_weight: float = 1.0
    bands: int = 25
    band_rows: int = 5

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_rows)
        if not 0 < self.threshold <= 1 or self.repeat_weight < 0 or min(sizes) < 1:
            raise ValueError(f"texts cannot be compared with {self}")

    def sets(self, texts: pa.Array) -> list[WeightedSet]:
        return build_shingle_sets(texts, self.shingle_words, self.repeat_weight)

    def is_reached_by(self, score: np.ndarray | Column) -> np.ndarray | Column:
        return score >= self.threshold - _ROUNDING


def sketch_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute the hash, total weight and band keys of each document's shingle set.

    Returns ``(doc_id, row, content, weight, buckets)``.
    """

    def compute_sketches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(
            batches, "text", _SHINGLING_BYTES, _SIGNATURE_BYTES
        ):
            shingle_sets = similarity.sets(batch["text"])
            num_bands = similarity.bands
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, num_bands * similarity.band_rows),
                num_bands,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row": batch["row"],
                    "content": [s.digest() for s in shingle_sets],
                    "weight": [s.weights.sum() for s in shingle_sets],
                    "buckets": pa.array(list(band_keys), pa.list_(pa.int64())),
                }
            )

    schema = (
        "doc_id LONG, row BINARY, content BINARY, weight DOUBLE, buckets ARRAY<LONG>"
    )
    return (
        select_id_and_text(documents)
        .withColumn("row", row_key())
        .mapInArrow(compute_sketches, schema)
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(src, dst)`` edges for members that are near-duplicates of their bucket's pivot."""

    def verify_candidates(batches: Batches) -> Batches:
        for outer_batch in split_batches_by_size(batches, "a", _SHINGLING_BYTES):
            for batch in split_batches_by_size([outer_batch], "b", _SHINGLING_BYTES):
                encoded_texts = pa.concat_arrays(
                    [batch["a"], batch["b"]]
                ).dictionary_encode()
                shingle_sets = similarity.sets(encoded_texts.dictionary)
                pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
                scores = np.array(
                    [shingle_sets[a].similarity(shingle_sets[b]) for a, b in pairs]
                )
                yield batch.select(["src", "dst"]).filter(
                    similarity.is_reached_by(scores)
                )

    candidates = members.selectExpr("node AS src", "pivot AS dst").distinct()
    text_pairs = candidates.join(texts.toDF("dst", "b"), "dst").join(
        texts.toDF("src", "a"), "src"
    )
    return text_pairs.mapInArrow(verify_candidates, "src LONG, dst LONG")


def _relabel(rows: DataFrame, merged: DataFrame) -> DataFrame:
    joined = rows.join(merged.toDF("label", "new_label"), "label", "left")
    return joined.withColumn("label", coalesce("new_label", "label")).drop("new_label")


def _filter_mixed_buckets(members: DataFrame) -> tuple[DataFrame, dict]:
    """Return the members of multi-cluster buckets, with ``all`` and ``crowded`` row counts.

    Adds each bucket's node count (``size``), total weight (``bulk``) and largest cluster
    (``main``). ``crowded`` flags oversized buckets.
    """
    members = members.select("bucket", "node", "label", "weight")
    cluster_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"), F.sum("weight").alias("bulk")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.sum("bulk").alias("bulk"),
        F.max(struct("size", "label", "bulk")).alias("main"),
    )
    mixed_buckets = bucket_stats.filter("main.size < size").withColumn(
        "crowded", col("size") > _BLOCK_NODES
    )
    return materialize_measured(
        members.join(materialize(mixed_buckets), "bucket"),
        all=count("*"),
        crowded=count_if("crowded"),
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingle weight with other clusters to reach the threshold."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _SHINGLING_BYTES):
            shingle_sets = similarity.sets(batch["text"])
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), [len(s.elements) for s in shingle_sets]
            )
            shingle_hashes = np.concatenate([s.elements for s in shingle_sets]).view(
                np.int64
            )
            weight_fractions = np.concatenate(
                [s.weights / s.weights.sum() for s in shingle_sets]
            )
            rows = batch.select(["node", "label"]).take(row_indices)
            yield rows.append_column("shingle", shingle_hashes).append_column(
                "share", weight_fractions
            )

    labelled_texts = texts.join(members.select("node", "label").distinct(), "node")
    shingles = labelled_texts.mapInArrow(
        explode_shingles, "node LONG, label LONG, shingle LONG, share DOUBLE"
    )
    shingle_overlap = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("crosses")
    )
    node_flags = (
        shingles.join(
            materialize(shingle_overlap.filter("crosses")), "shingle", "left_semi"
        )
        .groupBy("node")
        .agg(similarity.is_reached_by(F.sum("share")).alias("is_linkable"))
    )
    return materialize(
        members.join(node_flags.filter("is_linkable"), "node", "left_semi")
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member once per ``(low, high)`` block pair (tile) in which it is compared.

    Blocks of a bucket's largest cluster are numbered last and are never paired with each other.
    """

    def block_count_sql(size: str, weight: str) -> str:
        return (
            f"ceil(greatest(({size}) / {_BLOCK_NODES}, ({weight}) / {_BLOCK_WEIGHT}))"
        )

    other_blocks = block_count_sql("size - main.size", "bulk - main.bulk")
    main_blocks = block_count_sql("main.size", "main.bulk")
    is_main = "label = main.label"
    node_hash = "xxhash64(node)"
    return members.selectExpr(
        "*",
        f"if({is_main}, {other_blocks} + pmod({node_hash}, {main_blocks}), pmod({node_hash}, {other_blocks})) AS block",
        f"explode(sequence(0, {other_blocks} + if({is_main}, 0, {main_blocks}) - 1)) AS met",
    ).selectExpr(
        "bucket",
        "node",
        "label",
        "block",
        "least(block, met) low",
        "greatest(block, met) high",
    )


def _tile_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a minimal set of ``(src, dst)`` edges connecting matching clusters in each tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = similarity.sets(tile["text"].combine_chunks())
        blocks = tile["block"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        low_rows, high_rows = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        index = InvertedSetIndex([shingle_sets[i] for i in high_rows])
        edges = []
        for low_row in low_rows:
            matches = high_rows[
                similarity.is_reached_by(index.similarities(shingle_sets[low_row]))
            ]
            for other_label in set(labels[matches]) - {labels[low_row]}:
                edges.append((labels[low_row], other_label))
                labels[labels == other_label] = labels[low_row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    by_tile = tiles.join(texts, "node").groupBy("bucket", "low", "high")
    return by_tile.applyInArrow(find_spanning_edges, "src LONG, dst LONG")


def _compute_label_merges(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return label mappings that, applied in order, map node ids to their final cluster labels."""
    banded = nodes.selectExpr("node", "weight", "explode(buckets) AS bucket")
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    members, num_members = materialize_counted(
        banded.join(materialize(buckets.filter("size > 1")), "bucket").filter(
            "node != pivot"
        )
    )
    if not num_members:
        return []
    candidate_nodes = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    texts = materialize(
        select_id_and_text(documents)
        .select(row_key().alias("row"), "text")
        .dropDuplicates(["row"])
        .join(nodes.join(candidate_nodes, "node", "left_semi"), "row")
        .select("node", "text")
    )
    pivot_merges = materialize(
        connected_components(_find_pivot_edges(members, texts, similarity))
    )
    members, counts = _filter_mixed_buckets(
        _relabel(members.selectExpr("*", "node label"), pivot_merges)
    )
    if counts["crowded"]:
        pruned_members = _filter_linkable_members(
            members.filter("crowded"), texts, similarity
        )
        members, counts = _filter_mixed_buckets(
            members.filter("NOT crowded").unionByName(pruned_members)
        )
    if not counts["all"]:
        return [pivot_merges]
    return [
        pivot_merges,
        connected_components(
            _tile_links(_assign_block_pairs(members), texts, similarity)
        ),
    ]


def _assign_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, row, label)`` per row, and ``class_size`` and ``leader`` per cluster."""
    sketches = materialize(sketch_documents(documents, similarity))
    nodes = materialize(
        sketches.groupBy("content")
        .agg(
            F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "row")).alias(
                "leader"
            ),
            count("*").alias("copies"),
            first("weight").alias("weight"),
            first("buckets").alias("buckets"),
        )
        .withColumns({"node": monotonically_increasing_id(), "row": col("leader.row")})
    )
    initial_labels = nodes.selectExpr("content", "leader", "copies", "node AS label")
    final_labels = materialize(
        reduce(
            _relabel,
            _compute_label_merges(documents, nodes, similarity),
            initial_labels,
        )
    )
    clusters = final_labels.groupBy("label").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("class_size")
    )
    return sketches.join(final_labels, "content").select(
        "doc_id", "row", "label"
    ), materialize(clusters)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every row of ``documents``.

    A cluster is a connected component of near-duplicate texts. Its ``class_id`` is its smallest
    ``doc_id``, and that row is marked ``kept``; a null id is chosen only if there is no other id.

    Full texts are compared, ignoring case and whitespace differences. Texts shorter than a shingle
    match only if their words are identical, and null, empty and blank texts form one cluster.
    Duplicate rows are each counted and get the same result. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    rows, clusters = _assign_duplicate_classes(documents, similarity)
    return rows.join(clusters, "label").selectExpr(
        "doc_id", "leader.doc_id AS class_id", "class_size", "row = leader.row AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's representative row exactly once, with all its columns unchanged."""
    _, clusters = _assign_duplicate_classes(documents, similarity)
    return (
        documents.select(row_key().alias("row"), struct("*").alias("document"))
        .dropDuplicates(["row"])
        .join(clusters.select("leader.row"), "row", "left_semi")
        .select("document.*")
    )
