"""Main-text extraction using a conditional random field (CRF) over a page's HTML tree.

Each node is classified as boilerplate (``FURNITURE``), content, or a wrapper around both. A
pairwise potential scores the states of each parent and child from the child's features. Sum-product
belief propagation gives each block's exact probability of being content. Context therefore matters:
a one-word paragraph inside an article is kept, while a long comment inside a thread is dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hitparade.llm.batches import (
    Batches,
    split_batches_by_size,
    expand_run_lengths,
    lengths_to_offsets,
)
from hitparade.llm.corpus import bounded_sample, or_empty
from hitparade.llm.descent import minimise_with_adam
from hitparade.llm.html_tree import Node, extract_node_features, parse

FURNITURE, CONTENT, WRAPPER = range(3)
_NUM_STATES = 3
_PARSE_BATCH_BYTES = 1 << 20

_TREE_SCHEMA = pa.schema(
    {
        "parents": pa.list_(pa.int32()),
        "depths": pa.list_(pa.int32()),
        "features": pa.list_(pa.string()),
        "states": pa.list_(pa.int32()),
        "key": pa.int64(),
    }
)


@dataclass(frozen=True)
class MainTextModel:
    """CRF weights: each feature's contribution to the log potential of each parent/child state."""

    features: tuple[str, ...]
    weights: np.ndarray


def compute_pairwise_marginals(
    parents: np.ndarray, depths: np.ndarray, log_potentials: np.ndarray
) -> np.ndarray:
    """Compute ``P(parent state, node state)`` for every node in a forest from log potentials.

    Message passing is vectorised by depth. Each root has a virtual parent in the wrapper state.
    """
    order = np.argsort(depths, kind="stable")
    levels = [
        order[start:end]
        for start, end in pairwise(lengths_to_offsets(np.bincount(depths)))
    ]
    upward_messages = np.zeros((len(parents) + 1, _NUM_STATES))
    marginals = np.empty_like(log_potentials)
    for level in reversed(levels):
        scores = log_potentials[level] + upward_messages[level, None, :]
        max_scores = np.maximum.reduce(list(scores.T)).T
        exp_scores = np.exp(scores - max_scores[:, :, None])
        normaliser = exp_scores @ np.ones(_NUM_STATES)
        marginals[level] = exp_scores / normaliser[:, :, None]
        np.add.at(upward_messages, parents[level], max_scores + np.log(normaliser))
    beliefs = np.zeros_like(upward_messages)
    beliefs[-1, WRAPPER] = 1
    for level in levels:
        marginals[level] *= beliefs[parents[level], :, None]
        beliefs[level] = np.ones(_NUM_STATES) @ marginals[level]
    return marginals


class _Forest:
    """A batch of page trees as flat arrays. Nodes with identical features share a ``kind`` id."""

    def __init__(
        self, trees: pa.RecordBatch, features: Sequence[str] | None = None
    ) -> None:
        sizes = trees["parents"].value_lengths().to_numpy()
        parents = trees["parents"].flatten().to_numpy()
        self._parents = np.where(
            parents < 0,
            -1,
            parents + lengths_to_offsets(sizes)[expand_run_lengths(sizes)[0]],
        )
        self._depths = trees["depths"].flatten().to_numpy()
        kinds = trees["features"].flatten().dictionary_encode()
        feature_lists = pc.split_pattern(kinds.dictionary, " ")
        self.features = (
            sorted(feature_lists.flatten().unique().tolist())
            if features is None
            else features
        )
        feature_ids = pc.index_in(
            feature_lists.flatten(), pa.array(self.features, pa.string())
        )
        self._kind_of = kinds.indices.to_numpy()
        self._kinds = len(feature_lists)
        self._use_kind = (
            feature_lists.value_parent_indices()
            .filter(feature_ids.is_valid())
            .to_numpy()
        )
        self._use_feature = feature_ids.drop_null().to_numpy()

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        log_potentials = _sum_by_group(
            self._use_kind, weights[self._use_feature], self._kinds
        )
        return compute_pairwise_marginals(
            self._parents, self._depths, log_potentials[self._kind_of]
        )

    def pairs_of(self, states: np.ndarray) -> np.ndarray:
        """Return one-hot pairwise marginals for the given states."""
        one_hot = np.eye(_NUM_STATES)[np.append(states, WRAPPER)]
        return one_hot[self._parents, :, None] * one_hot[:-1, None, :]

    def by_feature(self, matrices: np.ndarray) -> np.ndarray:
        """For each feature, sum the matrices of the nodes that have it."""
        kind_totals = _sum_by_group(self._kind_of, matrices, self._kinds)
        return _sum_by_group(
            self._use_feature, kind_totals[self._use_kind], len(self.features)
        )


def _sum_by_group(
    group_ids: np.ndarray, matrices: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = [
        np.bincount(group_ids, values, num_groups)
        for values in matrices.reshape(-1, _NUM_STATES**2).T
    ]
    return (
        np.stack(sums, axis=1)
        .reshape(num_groups, _NUM_STATES, _NUM_STATES)
        .astype(float)
    )


def _build_tree_record(nodes: list[Node]) -> dict:
    return {
        "parents": [node.parent for node in nodes],
        "depths": [node.depth for node in nodes],
        "features": extract_node_features(nodes),
    }


def _label_node_states(nodes: list[Node], text: str) -> list[int]:
    """Label as content every node from the smallest element enclosing ``text`` down to its lines.

    Lines are matched in reverse order because pages often repeat the title above the article.
    """
    lines = [" ".join(words) for line in text.split("\n") if (words := line.split())]
    block_texts = {node.text for node in nodes}
    pending_lines = [line for line in lines if line in block_texts]
    match_counts = [0] * (len(nodes) + 1)
    for index in reversed(range(len(nodes))):
        if pending_lines and nodes[index].text == pending_lines[-1]:
            match_counts[index] = 1
            pending_lines.pop()
        match_counts[nodes[index].parent] += match_counts[index]
    states = [CONTENT if count else FURNITURE for count in match_counts[:-1]]
    for node, count in zip(nodes[1:], match_counts[1:]):
        if count == match_counts[0] > 0 and not node.text:
            states[node.parent] = WRAPPER
    return states


def train_main_text_model(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    l2_penalty: float = 0.3,
    steps: int = 120,
) -> MainTextModel:
    """Train on up to ``max_pages`` rows of ``(html, text)``, with one ``text`` line per block.

    Parsing and label alignment run on the executors; only the features are collected. Training
    maximises the likelihood of the states with L2 regularisation. Nulls are treated as empty.
    """

    def build_labelled_trees(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", _PARSE_BATCH_BYTES):
            parsed_pages = ((parse(page["html"]), page) for page in batch.to_pylist())
            trees = [
                _build_tree_record(nodes)
                | {
                    "states": _label_node_states(nodes, page["text"]),
                    "key": page["key"],
                }
                for nodes, page in parsed_pages
            ]
            yield pa.RecordBatch.from_pylist(trees, _TREE_SCHEMA)

    texts = labelled_pages.select(
        or_empty("html").alias("html"), or_empty("text").alias("text")
    )
    sample = (
        bounded_sample(
            texts.withColumn("key", xxhash64("html", "text")), max_pages, "key"
        )
        .mapInArrow(build_labelled_trees, from_arrow_schema(_TREE_SCHEMA))
        .toArrow()
    )
    if not len(sample):
        raise ValueError("there are no labelled pages to learn from")
    (trees,) = sample.sort_by("key").combine_chunks().to_batches()
    forest = _Forest(trees)
    states = trees["states"].flatten().to_numpy()
    observed_counts = forest.by_feature(forest.pairs_of(states))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            forest.by_feature(forest.marginals(weights))
            - observed_counts
            + l2_penalty * weights
        )

    return MainTextModel(
        tuple(forest.features),
        minimise_with_adam(compute_gradient, np.zeros_like(observed_counts), steps),
    )


def extract_main_text(
    pages: DataFrame, model: MainTextModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, confidence)`` for each page, without a shuffle.

    ``text`` has one line per block whose content probability exceeds ``threshold``, in document
    order, with character references decoded and whitespace collapsed. ``confidence`` is the
    fraction of the page's characters that the model expects to have classified correctly.

    Pages are parsed in full, however long, deeply nested or malformed. A null or empty page yields
    empty text with a confidence of 1. Null ids and URLs are passed through, duplicate rows each get
    a result, and other columns are ignored. Empty input returns an empty DataFrame.
    """

    def select_content(
        nodes: list[Node], content_probs: list[float]
    ) -> tuple[str, float]:
        blocks = [
            (node.text, prob) for node, prob in zip(nodes, content_probs) if node.text
        ]
        expected_errors = sum(
            len(text) * (1 - p if p > threshold else p) for text, p in blocks
        )
        content_lines = (text for text, prob in blocks if prob > threshold)
        return "\n".join(content_lines), 1 - expected_errors / max(1, nodes[0].size)

    def extract_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", _PARSE_BATCH_BYTES):
            parsed_pages = list(map(parse, batch["html"].tolist()))
            trees = pa.RecordBatch.from_pylist(
                list(map(_build_tree_record, parsed_pages)), _TREE_SCHEMA
            )
            marginals = _Forest(trees, model.features).marginals(model.weights)
            page_offsets = trees["parents"].offsets[1:-1].tolist()
            content_probs = np.split(marginals[:, :, CONTENT].sum(axis=1), page_offsets)
            texts, confidences = zip(
                *map(
                    select_content, parsed_pages, map(np.ndarray.tolist, content_probs)
                )
            )
            yield (
                batch.drop_columns("html")
                .append_column("text", pa.array(texts, pa.string()))
                .append_column("confidence", pa.array(confidences, pa.float64()))
            )

    return (
        pages.selectExpr(
            "bigint(page_id)", "string(url)", "coalesce(string(html), '') AS html"
        )
        .mapInArrow(
            extract_partition,
            "page_id LONG, url STRING, text STRING, confidence DOUBLE",
        )
        .selectExpr(
            "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
        )
    )
