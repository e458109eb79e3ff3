"""Tests that lattice encoding matches the SentencePiece library and decoding restores the text."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from hitparade.llm.piece_lattice import segment_words
from hitparade.llm.piece_model import read_model
from hitparade.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.building import make_df, collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, documents

SPECIAL_AND_BYTE_PIECES = 259


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_model().SerializeToString())


def encode_rows(rows, processor) -> Counter:
    return Counter(
        (doc_id, tuple(processor.encode(text or ""))) for doc_id, text in rows
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, processor):
    rng = Random(1)
    normal_ids = range(SPECIAL_AND_BYTE_PIECES, 32_000)
    pieces = [processor.id_to_piece(n).replace("▁", " ") for n in normal_ids]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=20))
        for _ in range(300)
    ]
    texts += [character * n + "x" for character in " -=a\n" for n in range(1, 40)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    actual = collect_sorted(
        encode_pieces(documents(spark, rows), frequent_words=100, round_trip=True)
    )
    assert Counter(row[:2] for row in actual) == encode_rows(rows, processor)
    assert Counter(row[::2] for row in actual) == Counter(
        (n, text or "") for n, text in rows
    )


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_matches_sentencepiece_with_tied_scores_and_out_of_order_merges(
    spark, tmp_path, model_type
):
    rng, model = Random(2), read_model()
    model.trainer_spec.model_type = model_type
    del model.pieces[SPECIAL_AND_BYTE_PIECES:]
    candidates = [
        "".join(letters) for n in range(2, 6) for letters in product("abc", repeat=n)
    ]
    for piece in [*"▁abc", "▁a", *candidates[:6], *rng.sample(candidates[9:], 180)]:
        model.pieces.add(piece=piece, score=-rng.randint(1, 12))
    path = tmp_path / "made-up.model"
    path.write_bytes(model.SerializeToString())
    rows = [(n, "".join(rng.choices("aaabbbccc é", k=n % 40))) for n in range(1500)]
    actual = collect_sorted(encode_pieces(documents(spark, rows), str(path)))
    assert Counter(actual) == encode_rows(
        rows, SentencePieceProcessor(model_file=str(path))
    )


def test_lattice_plan_indexes_edges_before_extracting_fields(spark, capsys):
    segment_words(
        make_df(spark, "word STRING", [(" lattice",)]), read_model()
    ).explain()
    plan = capsys.readouterr().out
    assert "].stop" in plan and not re.search(r"\.(start|stop)\[", plan)


def test_decodes_special_invalid_and_null_ids(spark, processor):
    word_id = processor.piece_to_id("▁the")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    in_vocab_ids = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [invalid_byte_id, word_id],
        [1],
        [],
    ]
    rows = [(ids,) for ids in [*in_vocab_ids, None, [None, -1, 10**6]]]
    ids_df = spark.createDataFrame(rows, "ids ARRAY<INT>")
    texts = [text for (text,) in ids_df.select(decode_pieces(col("ids"))).collect()]
    assert texts == [processor.decode(ids) for ids in [*in_vocab_ids, [], [0, 0, 0]]]


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(documents(spark, [])).isEmpty()
