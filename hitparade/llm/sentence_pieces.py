"""Encode and decode a corpus with ids identical to those of the SentencePiece library.

Each distinct word in the corpus is segmented once with ``piece_lattice``, and documents are then
assembled from their words' ids. The most frequent words are broadcast, which removes all hot keys
and nearly all occurrences from the join; only rare words are joined to their documents.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    desc,
    length,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hitparade.llm import piece_model
from hitparade.llm.batches import (
    Batches,
    split_batches_by_size,
    concat_word_token_ids,
    lengths_to_offsets,
)
from hitparade.llm.corpus import select_id_and_text
from hitparade.llm.piece_lattice import segment_words
from hitparade.llm.piece_model import WordSplitter
from hitparade.sources.scratch import materialize

# Lattice segmentation is quadratic in word length, so longer words fall back to SentencePiece.
MAX_LATTICE_WORD_LENGTH = 128

_SPLIT_BATCH_BYTES = 4 << 20
_DECODE_BATCH_IDS = 1 << 19
_ID_LIST_TYPE = pa.list_(pa.int32())


def _count_words(documents: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _SPLIT_BATCH_BYTES):
            words = splitter.cut(batch["text"]).values
            counts = np.bincount(words.indices, minlength=len(words.dictionary))
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.string()), "uses": counts}
            )

    return (
        documents.select("text")
        .mapInArrow(count_per_batch, "word STRING, uses LONG")
        .filter(length("word") <= MAX_LATTICE_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _get_rare_word_threshold(lexicon: DataFrame, frequent_words: int) -> int:
    """Return the frequency threshold that at most ``frequent_words`` words exceed.

    A word that occurs once is always rare: only one task needs it, so broadcasting it is wasteful.
    """
    cumulative_words = F.sum(count("*")).over(Window.orderBy(desc("uses")))
    counts = lexicon.groupBy("uses").agg(cumulative_words.alias("words"))
    return (
        counts.filter(col("words") > frequent_words).agg(F.max("uses")).first()[0] or 1
    )


def _find_word_indices(words: pa.Array, vocabulary: pa.ChunkedArray) -> np.ndarray:
    """Return each distinct word's vocabulary index, or -1. Hashes only the smaller ``words``."""
    matches = pc.index_in(vocabulary, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def _get_rare_words(
    documents: DataFrame,
    lexicon: DataFrame,
    splitter: WordSplitter,
    frequent_bc: Broadcast[pa.Table],
) -> DataFrame:
    """Return ``(key, rare)``: each document's non-broadcast words and their piece ids."""

    def extract_rare_words(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _SPLIT_BATCH_BYTES):
            word_lists = splitter.cut(batch["text"])
            words = word_lists.values
            is_rare = (
                _find_word_indices(words.dictionary, frequent_bc.value["word"]) < 0
            )
            indices = np.flatnonzero(is_rare[words.indices])
            keys = batch["key"].take(word_lists.value_parent_indices().take(indices))
            yield pa.record_batch(
                {"key": keys, "word": words.take(indices).cast(pa.string())}
            )

    return (
        documents.select("key", "text")
        .mapInArrow(extract_rare_words, "key LONG, word STRING")
        .join(lexicon, "word")
        .groupBy("key")
        .agg(collect_set(struct("word", "ids")).alias("rare"))
    )


def _compress(batches: Batches) -> Batches:
    """Compress texts for their only shuffle; output is a third smaller than the shuffle codec's."""
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches_by_size(batches, "text", _SPLIT_BATCH_BYTES):
        compressed = pa.array(
            map(compress, batch["text"].cast(pa.binary()).tolist()), pa.binary()
        )
        yield batch.select(["doc_id", "key"]).append_column("packed", compressed)


def _decompress(batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches_by_size(batches, "packed", _SPLIT_BATCH_BYTES // 3):
        texts = pa.array(map(decompress, batch["packed"].tolist()), pa.large_string())
        yield from split_batches_by_size(
            [batch.append_column("text", texts)], "text", _SPLIT_BATCH_BYTES
        )


def _look_up_piece_ids(
    words: pa.Array, lookup: pa.Table, model_bytes: bytes
) -> pa.ListArray:
    long_words = words.filter(
        pc.greater(pc.utf8_length(words), MAX_LATTICE_WORD_LENGTH)
    ).tolist()
    if long_words:
        ids = SentencePieceProcessor(model_proto=model_bytes).encode(
            long_words, num_threads=1
        )
        lookup = pa.concat_tables(
            [lookup, pa.table([long_words, ids], schema=lookup.schema)]
        )
    indices = _find_word_indices(words, lookup["word"])
    if (indices < 0).any():
        raise RuntimeError("the documents changed after their words were counted")
    return lookup["ids"].take(indices).combine_chunks()


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    frequent_words: int = 1_000_000,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full ``text`` as piece ids and return ``(doc_id, ids)``.

    With ``round_trip``, the same tasks also decode the ids into a ``decoded`` column.

    At most ``frequent_words`` words are broadcast; this limit does not affect the result. Null and
    empty texts have no ids. Duplicate rows each get a result, a null ``doc_id`` is preserved, and
    other columns are ignored. Ties between lattice paths are broken as in SentencePiece. Empty
    input produces an empty result.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    model = piece_model.read_model(model_path)
    splitter = piece_model.build_word_splitter(model)
    model_bc = broadcast(piece_model.serialise_without_normaliser(model))
    # Join key collisions are harmless: the documents just receive each other's rare words too.
    keyed_docs = select_id_and_text(documents).withColumn(
        "key", xxhash64("doc_id", "text")
    )

    lexicon = materialize(segment_words(_count_words(keyed_docs, splitter), model))
    is_frequent = col("uses") > _get_rare_word_threshold(lexicon, frequent_words)
    schema = pa.schema({"word": pa.large_string(), "ids": _ID_LIST_TYPE})
    frequent_bc = broadcast(
        lexicon.filter(is_frequent).select("word", "ids").toArrow().cast(schema)
    )
    rare_words = materialize(
        _get_rare_words(keyed_docs, lexicon.filter(~is_frequent), splitter, frequent_bc)
    )
    decode = _build_decoder(model)

    def encode_batches(batches: Batches) -> Batches:
        for batch in _decompress(batches):
            rare_lookup = pa.Table.from_arrays(
                batch["rare"].flatten().flatten(), schema=schema
            )
            word_lists = splitter.cut(batch["text"])
            lookup = pa.concat_tables([frequent_bc.value, rare_lookup])
            ids = _look_up_piece_ids(
                word_lists.values.dictionary, lookup, model_bc.value
            )
            encoded = batch.select(["doc_id"]).append_column(
                "ids", concat_word_token_ids(word_lists, ids)
            )
            yield (
                encoded.append_column("decoded", decode(encoded[1]))
                if round_trip
                else encoded
            )

    return (
        keyed_docs.mapInArrow(_compress, "doc_id LONG, key LONG, packed BINARY")
        .join(rare_words, "key", "left")
        .mapInArrow(
            encode_batches,
            "doc_id LONG, ids ARRAY<INT>" + ", decoded STRING" * round_trip,
        )
    )


def decode_pieces(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text.

    The result matches the original text, except that U+2581 becomes a space. Control ids are
    skipped, null and out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes become
    U+FFFD. A null array decodes to an empty string.
    """
    decode = _build_decoder(piece_model.read_model(model_path))
    return arrow_udf(decode, "string")(ids.cast("array<int>"))


def _build_decoder(model: ModelProto) -> Callable[[pa.Array], pa.Array]:
    piece_bytes = pa.array(piece_model.get_piece_bytes(model), pa.large_binary())
    unk_id = model.trainer_spec.unk_id
    has_prefix = model.normalizer_spec.add_dummy_prefix
    prefix_lengths = np.array(
        [has_prefix and piece.piece[0] == "▁" for piece in model.pieces], "u1"
    )

    def decode(id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(piece_bytes)), unk_id, ids)
        pieces = piece_bytes.take(ids)
        offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        content = pieces.buffers()[2].to_pybytes()
        for start, end in pairwise(
            offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
        ):
            if start < end:
                start += prefix_lengths[
                    ids[np.searchsorted(offsets, start, "right") - 1]
                ]
            yield content[start:end].decode(errors="replace")

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"ids": id_lists})], "ids", _DECODE_BATCH_IDS
        )
        return pa.array(
            [text for batch in batches for text in decode(batch["ids"])], pa.string()
        )

    return decode_in_batches
