"""Test that signatures estimate weighted similarity and clusters match an all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from hitparade.llm import near_dedup
from hitparade.llm.dart_minhash import WeightedSet, compute_signatures
from hitparade.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.brute_force import components
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, documents, prose


def weights(text: str) -> Counter:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return Counter({shingle: 1 + log(count) for shingle, count in counts.items()})


def expected_clusters(texts: list[str]) -> set[frozenset]:
    pairs = combinations(enumerate(map(weights, texts)), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if 5 * (a & b).total() >= 4 * (a | b).total()
    ]
    return components(edges)


def actual_clusters(
    spark, texts: list[str], config: SimilarityConfig = SimilarityConfig()
) -> set[frozenset]:
    clusters = defaultdict(set)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), config)
    for doc_id, cluster_id, size, is_kept in collect_sorted(result_df):
        assert is_kept == (doc_id == cluster_id)
        clusters[cluster_id, size].add(doc_id)
    assert all(key == (min(members), len(members)) for key, members in clusters.items())
    assert sum(map(len, clusters.values())) == len(texts)
    return {frozenset(members) for members in clusters.values() if len(members) > 1}


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 40, 50_000])
def test_signature_match_rate_approximates_weighted_similarity(size):
    rng = np.random.default_rng(size)
    a, b = (
        WeightedSet(
            np.arange(start, start + size, dtype=np.uint64), rng.uniform(0.1, 4, size)
        )
        for start in (0, size // 4)
    )
    signatures = compute_signatures([a, b], 4096)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        a.similarity(b), abs=0.03
    )
    assert (
        np.array_equal(compute_signatures([b], 4096)[0], signatures[1])
        and signatures.all()
    )


@pytest.mark.parametrize("block_nodes", [3, 256])
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", block_nodes)
    near_threshold = [
        apply_random_edits(prose(n % 3, 120), n, 1 + n % 4) for n in range(90)
    ]
    words = prose(7, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    shared_prefix_texts = [f"{prose(8, 80)} {prose(100 + n, 4 + n)}" for n in range(30)]
    boundary_cases = [
        "a b c d e f g h",
        "A b c d e f g\nh i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    texts = [
        *near_threshold,
        *chain,
        *shared_prefix_texts,
        *boundary_cases,
        "too short",
        "too small",
    ]
    assert actual_clusters(spark, texts) == expected_clusters(texts)


def test_repeated_shingles_affect_similarity_unless_repeat_weight_is_zero(spark):
    texts = ["one two three four five " * 2, "one two three four five " * 90]
    assert actual_clusters(spark, texts) == set()
    assert actual_clusters(spark, texts, SimilarityConfig(repeat_weight=0)) == {
        frozenset({0, 1})
    }


def test_large_clusters_and_shared_prefix_need_few_comparisons(spark, monkeypatch):
    row_counts = []

    def track_row_counts(func):
        return lambda df, *args: row_counts.append(df.count()) or func(df, *args)

    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", 8)
    monkeypatch.setattr(
        near_dedup, "_tile_links", track_row_counts(near_dedup._tile_links)
    )
    near_duplicates = [apply_random_edits(prose(1, 200), n, 1) for n in range(1000)]
    shared_prefix_texts = [f"{prose(2, 70)} {prose(100 + n, 30)}" for n in range(1000)]
    clusters = actual_clusters(
        spark, [*near_duplicates, *[prose(3)] * 1000, *shared_prefix_texts]
    )
    assert clusters == {frozenset(range(1000)), frozenset(range(1000, 2000))}
    assert sum(row_counts) < 2000


def test_handles_edge_case_rows(spark):
    actual = Counter(
        collect_sorted(find_near_duplicates(documents(spark, EDGE_CASE_ROWS)))
    )
    blank_cluster = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (None, 5, 5, -(2**63), 2**63 - 1)
    ]
    assert actual == Counter([*blank_cluster, *singletons, *[(4, 4, 2, True)] * 2])


def test_keeps_one_unchanged_row_per_cluster(spark):
    input_df = documents(
        spark, [*EDGE_CASE_ROWS, (6, apply_random_edits(EDGE_CASE_ROWS[-2][1], 1, 100))]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(row[:2] for row in collect_sorted(deduplicated_df)) == Counter(
        {*EDGE_CASE_ROWS} - {*EDGE_CASE_ROWS[1:3]}
    )


def test_handles_empty_input(spark):
    assert collect_sorted(find_near_duplicates(documents(spark, []))) == []
