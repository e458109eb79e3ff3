"""Test that I-Match fingerprints depend only on the terms in the lexicon."""

from collections import Counter
from itertools import combinations
from math import log

import pytest
from pyspark.sql.functions import col

from hitparade.llm import fingerprints
from hitparade.llm.fingerprints import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.building import make_df, collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, documents, get_query_plan, prose

CORPUS = [f"the {prose(n, 200)} slip{n}" for n in range(60)]
BAND = (1.0, 3.5)


def unique_words(text: str) -> set[str]:
    return set(text.lower().replace(".", " ").split())


def similarity_to_first(spark, lexicon, texts) -> list[float]:
    first, *others = collect_sorted(
        fingerprint_texts(documents(spark, enumerate(texts)), lexicon)
    )
    pairs = make_df(
        spark, "a STRING, b STRING", [(first[1], other[1]) for other in others]
    )
    return [
        row[0]
        for row in pairs.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(CORPUS)), *BAND)


@pytest.fixture
def prints_of(spark, lexicon):
    return lambda texts: [
        row[1]
        for row in collect_sorted(
            fingerprint_texts(documents(spark, enumerate(texts)), lexicon)
        )
    ]


def test_fingerprints_match_iff_terms_in_idf_band_match(lexicon, prints_of):
    doc_freqs = Counter(word for text in CORPUS for word in unique_words(text))
    band_terms = {
        word
        for word, n in doc_freqs.items()
        if BAND[0] <= log(len(CORPUS) / n) <= BAND[1]
    }
    assert lexicon.size == len(band_terms)
    reordered = " ".join(reversed(CORPUS[0].upper().split()[1:-1] * 2))
    new_term = min(band_terms - unique_words(CORPUS[0]))
    texts = [*CORPUS, reordered, f"{CORPUS[0]} unseen", f"{CORPUS[0]} {new_term}"]
    digests = prints_of(texts)
    assert digests[0] == digests[-3] == digests[-2] != digests[-1]
    for (a, digest_a), (b, digest_b) in combinations(zip(texts, digests), 2):
        assert (digest_a == digest_b) == (
            unique_words(a) & band_terms == unique_words(b) & band_terms
        )


def test_similarity_decreases_as_more_words_are_replaced(spark, prints_of):
    base_words = CORPUS[0].split()
    other_words = CORPUS[1].split()
    digests = prints_of(
        [" ".join(other_words[:n] + base_words[n:]) for n in (0, 6, 40, 100, 202)]
    )
    pairs = make_df(
        spark,
        "a STRING, b STRING",
        [(digests[0], digest) for digest in [*digests, None]],
    )
    *scores, null_score = [
        row[0]
        for row in pairs.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ]
    assert scores == sorted(set(scores), reverse=True) and null_score is None
    assert scores[0] == 1 and scores[1] > 0.7 and scores[-1] < 0.1


def test_duplicates_do_not_change_lexicon(spark, lexicon):
    skewed_lexicon = build_lexicon(
        documents(spark, enumerate(CORPUS + CORPUS[:1] * 60)), *BAND
    )
    assert collect_sorted(skewed_lexicon.terms) == collect_sorted(lexicon.terms)


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_heavily_duplicated_text_is_similar_to_its_edits(spark, ending):
    base_words = [f"own{n}" for n in range(100)]
    text = " ".join(base_words)
    corpus = CORPUS + [text + ending.format(n) for n in range(30)]
    skewed_lexicon = build_lexicon(documents(spark, enumerate(corpus)))
    half_replaced = " ".join(base_words[:50] + CORPUS[1].split()[:50])
    variants = [text, text.upper(), " ".join(base_words[1:]), half_replaced, CORPUS[1]]
    recased, shortened, half, unrelated = similarity_to_first(
        spark, skewed_lexicon, variants
    )
    assert 1 == recased > shortened > 0.8 > half > 0.1 > unrelated


@pytest.mark.parametrize("words, known", [(20, 0), (20, 3), (200, 6)])
def test_falls_back_to_all_terms_when_few_are_in_idf_band(spark, words, known):
    rare_lexicon = build_lexicon(documents(spark, ((n, f"rare{n}") for n in range(10))))
    base, other = (
        " ".join(f"{stem}{n}" for n in range(words)) for stem in ("own", "other")
    )
    shared = " ".join(f"rare{n}" for n in range(known))
    texts = [
        f"{base} {shared}",
        f"{shared} {base}".upper(),
        f"{base} slip",
        f"{other} {shared}",
    ]
    recased, edited, unrelated = similarity_to_first(spark, rare_lexicon, texts)
    assert 1 == recased > edited > 0.5 and unrelated < 0.2


def test_handles_edge_case_rows_with_and_without_broadcast(
    spark, lexicon, monkeypatch, capsys
):
    broadcast_df = fingerprint_texts(
        documents(spark, EDGE_CASE_ROWS), lexicon, ["doc_id", "term", "a.b"]
    )
    rows = collect_sorted(broadcast_df)
    assert Counter(row[0] for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert len({row[-1] for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert "Python" not in get_query_plan(broadcast_df, capsys)
    monkeypatch.setattr(fingerprints, "_MAX_BROADCAST_TERMS", 0)
    shuffled_df = fingerprint_texts(
        documents(spark, EDGE_CASE_ROWS), lexicon, broadcast_df.columns[:3]
    )
    assert collect_sorted(shuffled_df) == rows


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).isEmpty()
