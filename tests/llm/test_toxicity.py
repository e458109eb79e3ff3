"""Tests a toxicity model trained only on document-level labels. The insults are nonsense words."""

from random import Random

import pytest

from hitparade.llm import queries
from hitparade.llm.corpus import is_held_out, read_corpus
from hitparade.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.building import make_df, collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, documents, prose

INSULTS = ["zorgling", "quxhead", "flürp"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_text(doc_id: int) -> str:
    addressee = "friend" if doc_id % 5 else Random(doc_id).choice(INSULTS)
    return f"{prose(doc_id, 30)}. You {addressee}! {prose(-doc_id - 999, doc_id)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EDGE_CASE_ROWS, *((n, make_text(n)) for n in range(10, 300))]
    labels = [(n, int(n % 5 == 0)) for n in range(10, 300)]
    edge_case_labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (999, 1),
        (-(2**63), 0),
    ]
    return train_toxicity(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def test_classifies_unseen_documents(spark, model):
    scores = score_toxicity(
        documents(spark, ((n, make_text(n)) for n in range(300, 400))), model
    )
    expected = [(n, int(n % 5 == 0)) for n in range(300, 400)]
    assert collect_sorted(scores.select("doc_id", "predicted")) == expected


def test_locates_offending_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "İ 😀 ba de.\nWhat a ZORGLING, ba! Ki lo? flürp"
    [(_, baseline_score, _, _), (_, score, _, offending)] = sorted(
        score_toxicity(documents(spark, enumerate(["", text])), model).collect()
    )
    sentences = [text[start : start + length] for start, length, _ in offending]
    assert sentences == ["What a ZORGLING, ba! ", "flürp"]
    first_score, second_score = (sentence.score for sentence in offending)
    assert 1 - score == pytest.approx(
        (1 - baseline_score) * (1 - first_score) * (1 - second_score)
    )


def test_classifies_long_clean_and_toxic_documents(spark, model):
    long_text = prose(5, 20_000)
    scores = score_toxicity(
        documents(spark, enumerate([long_text, f"{long_text} quxhead"])), model
    )
    assert collect_sorted(scores.select("doc_id", "predicted")) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("weight", [4.5, 8.6])
def test_single_mild_insult_score_is_independent_of_text_length(spark, weight):
    low_weight_model = ToxicityModel((" quxhead ",), (weight,))
    insult = "You quxhead!"
    texts = [f"{prose(5, n_words)}\n{insult}" for n_words in (5, 1_000, 25_000)]
    docs = documents(spark, enumerate(texts))
    rows = sorted(score_toxicity(docs, low_weight_model).collect())
    for row, text in zip(rows, texts, strict=True):
        assert (row.predicted, row.score) == (1, rows[0].score)
        assert [text[start : start + length] for start, length, _ in row.offending] == [
            insult
        ]
    assert drop_toxic(docs, low_weight_model).isEmpty()


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (6, "zorgling")])
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(
        documents(spark, EDGE_CASE_ROWS)
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row.score <= 1 for row in scores
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_handles_degenerate_labels_and_empty_input(spark, labels):
    docs = documents(spark, [(1, "zorgling")])
    model = train_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert score_toxicity(docs, model).first().predicted == 0
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, data_dirs, tmp_path):
    labels = read_corpus(spark, data_dirs["medium"], "labels")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("long"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dirs['medium']}/documents.parquet"
    )
    scores = queries.toxicity_scores(spark, data_dirs["medium"])
    flipped_label_scores = queries.toxicity_scores(spark, str(tmp_path))
    assert sorted(scores.collect()) == sorted(flipped_label_scores.collect())
    held_out = scores.filter("held_out").join(labels, "doc_id")
    accuracy, baseline_accuracy = held_out.selectExpr(
        "avg(int(predicted = toxic))", "avg(1 - toxic)"
    ).first()
    assert accuracy > max(baseline_accuracy, 0.94)
