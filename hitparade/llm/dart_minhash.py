"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020), for a batch of texts.

Each element has a weight-rank plane divided into unit areas. A hash of the element and the area
determines the number and positions of the darts (random points) in that area. A dart hits a set if
it lies below the set's weight for that element, so two sets share a dart with probability equal to
their weighted Jaccard similarity. Each dart maps to one signature coordinate, which keeps the dart
of minimum rank. This takes about ``n + k log k`` hashes for ``n`` elements, instead of ``n k``.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import e, factorial, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hitparade.llm.batches import expand_run_lengths, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Poisson(1) CDF scaled to 64 bits. A hash that exceeds the first n bounds yields n darts.
_POISSON_BOUNDS = (
    np.cumsum([1 / e / factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _derive_hashes(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the hash at the given index of each seed's SplitMix64 sequence."""
    return _mix_bits(seeds + (indices + 1).astype(np.uint64) * _SPLITMIX_INCREMENT)


@dataclass(frozen=True)
class WeightedSet:
    """The sorted hashes of a text's distinct shingles, and their weights."""

    elements: np.ndarray
    weights: np.ndarray

    def digest(self) -> bytes:
        return xxhash.xxh3_128_digest(
            self.elements.tobytes() + self.weights.astype("f4").tobytes()
        )

    def similarity(self, other: "WeightedSet") -> float:
        """Return the weighted Jaccard similarity: sum of min weights over sum of max weights."""
        indices = np.searchsorted(other.elements, self.elements).clip(
            max=len(other.elements) - 1
        )
        is_common = other.elements[indices] == self.elements
        intersection = np.minimum(self.weights, other.weights[indices])[is_common].sum()
        return intersection / (self.weights.sum() + other.weights.sum() - intersection)


class InvertedSetIndex:
    """An inverted index from element to sets, for comparing a query set with all sets at once."""

    def __init__(self, sets: list[WeightedSet]) -> None:
        set_ids, elements, weights = _flatten_sets(sets)
        order = np.argsort(elements)
        self._owners = set_ids[order]
        self._elements = elements[order]
        self._weights = weights[order]
        self._totals = np.bincount(set_ids, weights, len(sets))

    def similarities(self, query: WeightedSet) -> np.ndarray:
        start, end = (
            self._elements.searchsorted(query.elements, side)
            for side in ("left", "right")
        )
        element_idx, offsets = expand_run_lengths(end - start)
        posting_idx = start[element_idx] + offsets
        min_weights = np.minimum(self._weights[posting_idx], query.weights[element_idx])
        intersection = np.bincount(
            self._owners[posting_idx], min_weights, len(self._totals)
        )
        return intersection / (self._totals + query.weights.sum() - intersection)


def _flatten_sets(sets: list[WeightedSet]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of each element's set index, hash and weight."""
    set_ids = np.repeat(
        np.arange(len(sets)), np.fromiter((len(s.elements) for s in sets), int)
    )
    elements = np.concatenate([np.empty(0, np.uint64), *(s.elements for s in sets)])
    return set_ids, elements, np.concatenate([[], *(s.weights for s in sets)])


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, repeat_weight: float
) -> list[WeightedSet]:
    """Build each text's lowercase word shingles, weighted by ``1 + repeat_weight * log(count)``.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices
    ]
    sets = []
    for start, end in pairwise(
        lengths_to_offsets(words.value_lengths().to_numpy()).tolist()
    ):
        width = min(shingle_size, end - start)
        shingles = np.zeros(end - start - width + 1, np.uint64)
        for offset in range(start, start + width):
            shingles = (
                shingles * _SPLITMIX_INCREMENT
                + word_hashes[offset : offset + len(shingles)]
            )
        elements, counts = np.unique(shingles, return_counts=True)
        sets.append(WeightedSet(elements, 1 + repeat_weight * np.log(counts)))
    return sets


def _generate_darts(
    sets: list[WeightedSet], expected_darts: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return set indices, hashes and ranks for about ``expected_darts`` min-rank hits per set."""
    set_ids, elements, weights = _flatten_sets(sets)
    max_rank = expected_darts / np.bincount(set_ids, weights)

    element_idx, weight_bin = expand_run_lengths(np.ceil(weights).astype(int))
    set_ids = set_ids[element_idx]
    residual_weight = weights[element_idx] - weight_bin
    col_idx, rank_bin = expand_run_lengths(np.ceil(max_rank).astype(int)[set_ids])
    area_hashes = _derive_hashes(
        _derive_hashes(elements[element_idx], weight_bin)[col_idx], rank_bin
    )
    area_idx, dart_idx = expand_run_lengths(
        np.searchsorted(_POISSON_BOUNDS, area_hashes)
    )
    darts = _derive_hashes(area_hashes[area_idx], dart_idx)
    col_idx = col_idx[area_idx]

    ranks = rank_bin[area_idx] + (darts >> 20) / 2.0**44
    set_ids = set_ids[col_idx]
    is_hit = (ranks < max_rank[set_ids]) & (
        (darts & (2**20 - 1)) / 2.0**20 < residual_weight[col_idx]
    )
    return set_ids[is_hit], darts[is_hit], ranks[is_hit]


def compute_signatures(sets: list[WeightedSet], num_hashes: int) -> np.ndarray:
    """Return one signature row per set, holding the minimum-rank dart's hash per coordinate."""
    signatures = np.zeros((len(sets), num_hashes), np.uint64)
    pending, expected_darts = np.arange(len(sets)), num_hashes * (log(num_hashes) + 2)
    while len(pending):
        set_ids, darts, ranks = _generate_darts(
            [sets[i] for i in pending], expected_darts
        )
        slots = pending[set_ids] * num_hashes + (_mix_bits(darts) % num_hashes).astype(
            int
        )
        min_ranks = np.full(signatures.size, np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        is_min = ranks == min_ranks[slots]
        signatures.flat[slots[is_min]] = darts[is_min]
        has_empty_slot = np.isinf(min_ranks.reshape(signatures.shape)[pending]).any(
            axis=1
        )
        pending, expected_darts = pending[has_empty_slot], 2 * expected_darts
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Keys of different bands do not collide."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    return _mix_bits(banded).sum(axis=2, dtype=np.uint64).view(np.int64)
