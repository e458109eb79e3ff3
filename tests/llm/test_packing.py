"""Tests that packed sequences unpack to exactly the input documents' tokens."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from hitparade.llm import queries
from hitparade.llm.corpus import read_corpus
from hitparade.llm.packing import PackingConfig, pack_documents
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, documents, prose

ROWS = [*EDGE_CASE_ROWS, *((n, prose(n, n * 7 % 90)) for n in range(10, 400))]


def make_docs_with_lengths(spark, *lengths):
    """Build one partition of documents with the given token counts, including the EOS token."""
    return documents(spark, enumerate(" a" * (n - 1) for n in lengths)).coalesce(1)


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(256, 8, 2), PackingConfig(256, 1, 0), PackingConfig(256, 32, 256)],
)
def test_packs_every_token_once_with_low_padding(spark, token_ids, packing):
    sequences = pack_documents(documents(spark, ROWS), packing).collect()
    unpacked = Counter()
    for _, n_tokens, content, pieces in sequences:
        ids = np.frombuffer(content, "<u4").tolist()
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 256)
        assert set(ids[n_tokens:]) <= {0}
        boundaries = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [*(piece.offset for piece in pieces), n_tokens] == boundaries
        for doc_id, start, length, doc_tokens, offset in pieces:
            unpacked.update(
                (doc_id, doc_tokens, start + n, ids[offset + n]) for n in range(length)
            )
    expected_docs = [(doc_id, [*token_ids(text), 1]) for doc_id, text in ROWS]
    expected_tokens = (
        (doc_id, len(ids), *token)
        for doc_id, ids in expected_docs
        for token in enumerate(ids)
    )
    assert unpacked == Counter(expected_tokens)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert unpacked.total() > 0.98 * 256 * len(sequences)
    if packing.max_padding == 256:
        assert {
            piece.start % 256 for sequence in sequences for piece in sequence.pieces
        } == {0}


def test_packing_uses_best_fit_and_evicts_fullest_window(spark):
    sequences = pack_documents(
        make_docs_with_lengths(spark, 5, 7, 2, 6, 4, 5), PackingConfig(10, 2, 10)
    )
    assert collect_sorted(sequences.select("pieces.doc_id")) == [
        ((0, 5),),
        ((1, 2),),
        ((3, 4),),
    ]


def test_merges_partial_sequences_across_partitions(spark):
    sequences = pack_documents(make_docs_with_lengths(spark, 4, 4, 4, 4).repartition(4))
    assert collect_sorted(sequences.selectExpr("n_tokens", "length(ids)")) == [(16, 64)]


def test_packed_pieces_query_returns_checksum_per_piece(spark, data_dirs, token_ids):
    texts = (
        read_corpus(spark, data_dirs["small"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*token_ids(text), 1], "<u4") for doc_id, text in texts
    }
    pieces = collect_sorted(queries.packed_pieces(spark, data_dirs["small"]))
    assert sum(piece[2] for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
