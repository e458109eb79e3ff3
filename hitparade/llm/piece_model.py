"""Load a SentencePiece model and derive its piece table and word-splitting rules."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hitparade.llm.batches import split_words
from hitparade.llm.tokenizing import read_tokenizer_file

# Sentinels: a rank greater than any merge rank, and the lifetime of a symbol that is never formed.
_NEVER_MERGED_RANK = 2**31 - 2
_ABSENT_SYMBOL = (_NEVER_MERGED_RANK + 1, -1, -1)

_PieceType = ModelProto.SentencePiece
_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "rank": pa.int32(),
        "heads": pa.list_(pa.int32()),
        "tails": pa.list_(pa.int32()),
    }
)


def read_model(path: str | None = None) -> ModelProto:
    """Load a unigram or BPE model with byte fallback, by default from ``$TOKENIZER_DIR``."""
    model = ModelProto.FromString(read_tokenizer_file(path, "piece_bpe_32k.model"))
    spec = model.trainer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not spec.byte_fallback
    ):
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    if any(
        piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return model


def is_bpe(model: ModelProto) -> bool:
    return model.trainer_spec.model_type == TrainerSpec.BPE


def get_byte_ids(model: ModelProto) -> list[int]:
    """Return the fallback piece id for each of the 256 byte values."""
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
    return [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]


def get_piece_bytes(model: ModelProto) -> list[bytes]:
    """Return the decoded bytes of each piece, indexed by piece id."""

    def to_bytes(piece: _PieceType) -> bytes:
        if piece.type == _PieceType.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_text = {
            _PieceType.CONTROL: "",
            _PieceType.UNKNOWN: model.trainer_spec.unk_surface,
        }
        return special_text.get(piece.type, piece.piece.replace("▁", " ")).encode()

    return list(map(to_bytes, model.pieces))


def _trace_boundary_symbols(
    piece: str, ranks: dict[str, int]
) -> dict[str, list[int]] | None:
    """Replay a piece's BPE merges and return the lifetimes of its first and last symbols.

    Each symbol length has three values: when the symbol is created, when it is merged into a longer
    one, and the maximum rank merged in between. Time is the running maximum rank, because a merge
    can enable a lower-ranked one, which is then applied immediately. Returns None if the characters
    never merge into the piece.
    """
    symbols, max_rank = list(piece), 0
    heads, tails = {1: [0, 0, 0]}, {1: [0, 0, 0]}
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(a + b, _NEVER_MERGED_RANK), i)
            for i, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == _NEVER_MERGED_RANK:
            return None
        max_rank = max(max_rank, rank)
        for lifetime in (heads[len(symbols[0])], tails[len(symbols[-1])]):
            lifetime[1:] = max_rank, max(lifetime[2], rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        heads.setdefault(len(symbols[0]), [max_rank, 0, 0])
        tails.setdefault(len(symbols[-1]), [max_rank, 0, 0])

    def flatten(lifetimes: dict[int, list[int]]) -> list[int]:
        lifetimes[len(piece)][1:] = _NEVER_MERGED_RANK, _NEVER_MERGED_RANK
        return [
            value
            for size in range(len(piece))
            for value in lifetimes.get(size + 1, _ABSENT_SYMBOL)
        ]

    return {"heads": flatten(heads), "tails": flatten(tails)}


def build_piece_table(model: ModelProto) -> pa.Table:
    """Build a table of the model's ``NORMAL`` pieces, with U+2581 replaced by a space.

    For unigram models, ``score`` is the log probability. For BPE models, ``score`` is 0, ``rank``
    is the merge rank, and ``heads`` and ``tails`` hold the lifetimes of the boundary symbols.
    """
    rows = [
        {"piece": piece.piece.replace("▁", " "), "id": piece_id, "score": piece.score}
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == _PieceType.NORMAL
    ]
    if is_bpe(model):
        _, dense_ranks = np.unique([-row["score"] for row in rows], return_inverse=True)
        ranks = {
            row["piece"]: rank + 1 for row, rank in zip(rows, dense_ranks.tolist())
        }
        rows = [
            row | lifetimes | {"score": 0, "rank": ranks[row["piece"]]}
            for row in rows
            if (lifetimes := _trace_boundary_symbols(row["piece"], ranks))
        ]
    return pa.Table.from_pylist(rows, _PIECE_SCHEMA)


@dataclass(frozen=True)
class WordSplitter:
    """Normalises texts and splits them at character boundaries that no piece can span."""

    definition: bytes
    is_joined: np.ndarray

    def cut(self, texts: pa.Array) -> pa.ListArray:
        processor = SentencePieceProcessor(model_proto=self.definition)
        normalised = pa.array(
            map(processor.normalize, texts.tolist()), pa.large_string()
        )
        return split_words(
            pc.replace_substring(normalised, "▁", " "), self._starts_word
        )

    def _starts_word(self, utf8: np.ndarray) -> np.ndarray:
        return ~self.is_joined.ravel()[np.roll(utf8, 1).astype(np.uint16) << 8 | utf8]


def build_word_splitter(model: ModelProto) -> WordSplitter:
    is_joined = np.zeros((256, 256), bool)
    # Never split before a UTF-8 continuation byte.
    is_joined[:, 0x80:0xC0] = True
    for pair in {
        pair for piece_bytes in get_piece_bytes(model) for pair in pairwise(piece_bytes)
    }:
        is_joined[pair] = True
    return WordSplitter(model.SerializeToString(), is_joined)


def serialise_without_normaliser(model: ModelProto) -> bytes:
    """Serialise the model with no normalisation or dummy prefix, for already normalised words."""
    model_copy = ModelProto.FromString(model.SerializeToString())
    model_copy.normalizer_spec.Clear()
    model_copy.normalizer_spec.add_dummy_prefix = False
    model_copy.normalizer_spec.remove_extra_whitespaces = False
    return model_copy.SerializeToString()
