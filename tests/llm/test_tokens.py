"""Tests the per-word encoder and length histogram against encoding each text individually."""

import os
from math import ceil

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitparade.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from hitparade.llm.tokenizing import Encoder, read_tokenizer_file
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_ROWS, documents, prose

TEXT_FRAGMENTS = [*"  \n\n\t\r\x00\x85\xa0 　aàé日😀1.,'", "'s", "<|endoftext|>"]
ROWS = [*EDGE_CASE_ROWS, *((n, prose(n, n * n)) for n in range(10, 40))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name), "unused"
    )
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_buffer(tokenizer_json)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).tolist() == expected

    assert_matches_reference()


@pytest.fixture(scope="module")
def histogram(spark):
    return compute_length_histogram(documents(spark, ROWS))


@pytest.fixture(scope="module")
def lengths(token_ids):
    return sorted(len(token_ids(text)) for _, text in ROWS)


def test_histogram_has_cumulative_totals_per_length(histogram, lengths):
    assert [row.asDict() for row in histogram.orderBy("n_tokens").collect()] == [
        {
            "n_tokens": n,
            "documents": lengths.count(n),
            "documents_at_least": sum(length >= n for length in lengths),
            "tokens_at_least": sum(length for length in lengths if length >= n),
            "previous_length": max(
                (length for length in lengths if length < n), default=-1
            ),
            "total_documents": len(lengths),
            "total_tokens": sum(lengths),
            "quantile": sum(length <= n for length in lengths) / len(lengths),
            "truncated_tokens": sum(min(length, n) for length in lengths),
        }
        for n in sorted(set(lengths))
    ]


def test_truncation_totals_for_limits_at_between_and_beyond_lengths(histogram, lengths):
    limits = sorted(
        {2048, 10**12, *(max(0, n + delta) for n in lengths for delta in (-1, 0, 1))}
    )
    assert collect_sorted(compute_truncation_totals(histogram, limits)) == [
        (
            limit,
            sum(min(n, limit) for n in lengths),
            sum(max(0, n - limit) for n in lengths),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]


def test_quantiles_are_exact(histogram, lengths):
    percentiles = [0, 5, 7, 50, 55, 99, 100]
    expected = [
        (p / 100, lengths[max(1, ceil(p * len(lengths) / 100)) - 1])
        for p in percentiles
    ]
    assert (
        collect_sorted(
            compute_length_quantiles(histogram, [p / 100 for p in percentiles])
        )
        == expected
    )


def test_empty_input_returns_no_truncation_totals(spark):
    assert (
        collect_sorted(
            compute_truncation_totals(
                compute_length_histogram(documents(spark, [])), [5]
            )
        )
        == []
    )
