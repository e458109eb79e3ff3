"""Encode text with a ``tokenizers`` file, caching the ids of each distinct word per task."""

import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hitparade.llm.batches import split_words, concat_word_token_ids, lengths_to_offsets

# Bytes of text to encode per batch; a task needs roughly 20 times this much memory.
ENCODE_BATCH_BYTES = 2 << 20

_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1 << 20
_ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def _starts_word(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where byte-level pre-tokenization splits regardless of context.

    These are before whitespace that follows non-whitespace, and between a word and a trailing
    period or comma.
    """
    is_boundary = np.zeros(len(utf8), bool)
    tail = utf8[2:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    prev_byte = utf8[spaces - 1]
    second_prev_byte = utf8[spaces - 2]
    maybe_multibyte_space = (prev_byte > 0x7F) & np.isin(
        second_prev_byte, list(_MULTIBYTE_SPACE_BYTES)
    )
    is_boundary[spaces] = (prev_byte > ord(" ")) & ~maybe_multibyte_space
    punctuation = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 2
    is_boundary[punctuation] = np.isin(utf8[punctuation - 1], list(_ASCII_ALPHANUMERIC))
    return is_boundary


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or re.search(r"[^!-~]|[.,]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class Encoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # Each character of a byte-level token represents one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts. Tokenizers that use cross-word context receive them unsplit."""
        if _is_plain_byte_level(self._tokenizer):
            words = split_words(texts, _starts_word)
            return concat_word_token_ids(words, self._recall(words.values.dictionary))
        return pa.array(
            [self._ids([text.as_py()]) for text in texts], pa.list_(pa.int32())
        )

    def _recall(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only cache misses."""
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        is_new = indices < 0
        indices[is_new] = len(self._known_words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_WORD_CACHE_SIZE
        ]
        self._known_ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(indices)

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        chunk_starts = range(0, len(strings) + 1, _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids(strings[i : i + _WORDS_PER_CALL]) for i in chunk_starts]
        )
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, word_starts), ids)

    def _ids(self, segments: list[str]) -> np.ndarray:
        """Encode the segments independently in one call and return their concatenated ids."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a factory that tasks call to create an ``Encoder``."""
    tokenizer_bc = spark.sparkContext.broadcast(
        read_tokenizer_file(path, "byte_bpe_50k.json")
    )
    return lambda: Encoder(tokenizer_bc.value)
