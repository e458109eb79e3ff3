"""Toxicity classification with multiple-instance learning: document labels, sentence scores.

A sentence's log-odds are a bias plus the weights of its terms (words and word prefixes). A document
is toxic if any sentence is, so its score is the noisy-OR ``1 - prod(1 - p)``. Training through that
product identifies toxic sentences without sentence-level labels.

Sentence scores are independent of document length, so surrounding text cannot dilute a toxic
sentence. Weights are non-negative, and each sentence is scored relative to a baseline with no
matching terms, so text without matches never increases the document score.
"""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from hitparade.llm.batches import Batches, split_batches_by_size
from hitparade.llm.corpus import bounded_sample, hash128, select_id_and_text, or_empty
from hitparade.llm.descent import minimise_with_adam, sigmoid, softplus
from hitparade.sources.scratch import materialize_measured

_SENTENCE_END_PATTERN = re.compile(r"[.!?…]\s+|[。！？\n]\s*")
_NON_WORD_PATTERN = re.compile(r"[^\w ]")
_PREFIX_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 64
_COUNT_BATCH_BYTES = 4 << 20

# Minimum lift (toxic vs. clean document frequency) and G statistic for a candidate term.
_MIN_LIFT = 4
_MIN_EVIDENCE = 7.0

_INITIAL_BIAS = -4.0

_BAG_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "toxic": pa.bool_(),
        "sentences": pa.list_(pa.list_(pa.int32())),
    }
)
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "score": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, sentence bias and noisy-OR leak (log-odds of a document with no matches)."""

    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = _INITIAL_BIAS
    leak: float = _INITIAL_BIAS


def _normalise_text(text: str) -> str:
    """Lowercase, replace non-word characters with spaces and pad, shifting offsets by one."""
    return f" {_NON_WORD_PATTERN.sub(' ', text.replace('İ', 'I').lower())} "


def _extract_terms(text: str) -> set[str]:
    words = set(_normalise_text(text).split())
    prefixes = {
        f" {word[:n]}" for word in words for n in _PREFIX_LENGTHS if len(word) >= n
    }
    return prefixes | {f" {word} " for word in words if len(word) <= _MAX_TERM_LENGTH}


class _TermMatcher:
    """Aho-Corasick matcher that finds all terms in a single pass over a text."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(terms):
            self._automaton.add_word(term, (term_id, len(term)))
        self._automaton.make_automaton()

    def by_sentence(self, text: str) -> dict[tuple[int, int], list[int]]:
        """Map the ``(start, end)`` span of each matching sentence to its distinct term IDs."""
        matches = (
            list(self._automaton.iter(_normalise_text(text)))
            if len(self._automaton)
            else []
        )
        if not matches:
            return {}
        bounds = [
            0,
            *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text)),
            len(text),
        ]
        sentences = defaultdict(set)
        for match_end, (term_id, length) in matches:
            bound_idx = bisect_right(bounds, match_end - length + 1)
            sentences[bounds[bound_idx - 1], bounds[bound_idx]].add(term_id)
        return {span: sorted(term_ids) for span, term_ids in sentences.items()}


def _hazard(weight_sums: np.ndarray, bias: float) -> np.ndarray:
    """Return ``-log(1 - p)`` per sentence, which turns the noisy-OR into a sum."""
    return softplus(bias + weight_sums) - softplus(bias)


def _count_terms(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", _COUNT_BATCH_BYTES):
        counts = {False: Counter(), True: Counter()}
        for text, is_toxic in zip(batch["text"].tolist(), batch["toxic"].tolist()):
            counts[is_toxic].update(_extract_terms(text))
        terms = list(counts[False].keys() | counts[True].keys())
        yield pa.record_batch(
            {
                "term": pa.array(terms, pa.string()),
                "clean": pa.array(map(counts[False].get, terms), pa.int64()).fill_null(
                    0
                ),
                "toxic": pa.array(map(counts[True].get, terms), pa.int64()).fill_null(
                    0
                ),
            }
        )


def _select_candidate_terms(
    sample: DataFrame, toxic_share: float, max_terms: int
) -> dict[str, float]:
    """Return the terms most associated with toxic documents, mapped to their G statistics."""

    def g_component(count_col: str, class_share: float) -> Column:
        expected = (col("clean") + col("toxic")) * class_share
        return coalesce(
            2 * col(count_col) * log(try_divide(count_col, expected)), lit(0.0)
        )

    counts = (
        sample.mapInArrow(_count_terms, "term STRING, clean LONG, toxic LONG")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            g_component("toxic", toxic_share) + g_component("clean", 1 - toxic_share),
        )
    )
    has_min_lift = (
        col("toxic") * (1 - toxic_share) >= _MIN_LIFT * col("clean") * toxic_share
    )
    candidates = counts.where(has_min_lift & (col("evidence") >= _MIN_EVIDENCE))
    ranked_terms = candidates.orderBy(desc("evidence"), "term").select(
        "term", "evidence"
    )
    return dict(ranked_terms.take(max_terms))


def _build_sentence_bags(sample: DataFrame, terms: list[str]) -> pa.Table:
    """Encode each sampled document as its label and the term IDs of its matching sentences."""

    def encode_batches(batches: Batches) -> Batches:
        matcher = _TermMatcher(terms)
        for batch in batches:
            sentences = [
                list(matcher.by_sentence(text.as_py()).values())
                for text in batch["text"]
            ]
            yield pa.record_batch(
                [batch["key"], batch["toxic"], sentences], _BAG_SCHEMA
            )

    return (
        sample.mapInArrow(encode_batches, from_arrow_schema(_BAG_SCHEMA))
        .toArrow()
        .sort_by("key")
    )


def _fit(bags: pa.Table, terms: dict[str, float], penalty: float) -> ToxicityModel:
    is_toxic = bags["toxic"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    doc_idx = pc.list_parent_indices(sentences).to_numpy()
    sentence_idx = pc.list_parent_indices(sentences.flatten()).to_numpy()
    term_ids = sentences.flatten().flatten().to_numpy()
    penalties = penalty / np.square(list(terms.values()))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-2]
        bias = parameters[-2]
        leak = parameters[-1]
        weight_sums = np.bincount(sentence_idx, weights[term_ids], len(doc_idx))
        hazard = softplus(leak) + np.bincount(
            doc_idx, _hazard(weight_sums, bias), len(is_toxic)
        )
        doc_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        sentence_grad = doc_grad[doc_idx] * sigmoid(bias + weight_sums)
        weight_grad = (
            np.bincount(term_ids, sentence_grad[sentence_idx], len(terms))
            + penalties * weights
        )
        bias_grad = sentence_grad.sum() - doc_grad[doc_idx].sum() * sigmoid(bias)
        prior_grad = parameters[-2:] - _INITIAL_BIAS
        return np.append(
            weight_grad, prior_grad + [bias_grad, doc_grad.sum() * sigmoid(leak)]
        )

    initial = np.append(np.zeros(len(terms)), [_INITIAL_BIAS] * 2)
    *weights, bias, leak = minimise_with_adam(
        compute_gradient, initial, floor=np.where(initial, -np.inf, 0)
    ).tolist()
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights) if weight > 0
    }
    return ToxicityModel(
        tuple(nonzero_weights), tuple(nonzero_weights.values()), bias, leak
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 20_000,
    penalty: float = 300.0,
) -> ToxicityModel:
    """Train on a hash-based sample of at most ``max_documents`` ``(doc_id, toxic)`` labels.

    Spark counts terms in the sample and selects up to ``max_terms`` that are over-represented in
    toxic documents. Only their occurrences are collected to the driver for fitting. The L2
    ``penalty`` is divided by each term's squared G statistic, favouring a common stem over its
    rare variants.

    Null labels and IDs are ignored. Identical texts are deduplicated and count as toxic if any of
    their labels is. With no labels, or no toxic labels, the model classifies nothing as toxic.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sampled_labels = (
        bounded_sample(valid_labels, max_documents, "doc_id")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sample, metrics = materialize_measured(
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(hash128(col("text")).alias("key"), "text")
        .agg(F.max("toxic").alias("toxic")),
        toxic_share=avg(col("toxic").cast("int")),
    )
    if not metrics["toxic_share"]:
        return ToxicityModel()
    terms = _select_candidate_terms(sample, metrics["toxic_share"], max_terms)
    return _fit(_build_sentence_bags(sample, list(terms)), terms, penalty)


def _predict_toxicity(text: Column, model: ToxicityModel, threshold: float) -> Column:
    def score_document(matcher: _TermMatcher, content: str) -> dict:
        matches = matcher.by_sentence(content)
        weight_sums = np.array(
            [sum(model.weights[i] for i in term_ids) for term_ids in matches.values()]
        )
        hazards = _hazard(weight_sums, model.bias)
        doc_score = -np.expm1(-softplus(model.leak) - hazards.sum())
        sentence_scores = -np.expm1(-hazards)
        cutoff = (
            min(threshold, sentence_scores.max(initial=0))
            if doc_score >= threshold
            else threshold
        )
        offending = [
            (start, end - start, p)
            for (start, end), p in zip(matches, sentence_scores.tolist())
            if p >= cutoff
        ]
        return {"score": doc_score, "offending": offending}

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _TermMatcher(model.terms)
        for texts in batches:
            yield pa.array(
                [score_document(matcher, content.as_py()) for content in texts],
                _PREDICTION_TYPE,
            )

    return toxicity(text)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, score, predicted, offending)`` for each row, based only on its full text.

    ``predicted`` is 1 when the score is at least ``threshold``. ``offending`` lists the zero-based
    ``start``, ``length`` (both in code points) and ``score`` of sentences that meet the threshold.
    If only the document meets it, the highest-scoring sentence is listed, including ties.

    Null and empty texts score the same as a document with no matching terms. Duplicate rows are
    each scored, other columns are ignored, and empty input produces an empty result.
    """
    prediction = _predict_toxicity(col("text"), model, threshold).alias("verdict")
    return (
        select_id_and_text(documents)
        .select("doc_id", prediction)
        .select(
            "doc_id",
            "verdict.score",
            (col("verdict.score") >= threshold).cast("int").alias("predicted"),
            "verdict.offending",
        )
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.where(
        _predict_toxicity(or_empty("text"), model, threshold)["score"] < threshold
    )
