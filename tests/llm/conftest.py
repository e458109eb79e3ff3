"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from hitparade.llm.tokenizing import read_tokenizer_file


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that calls the tokenizer directly."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
