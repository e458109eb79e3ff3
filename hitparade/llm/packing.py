"""Pack tokenized documents into training sequences with online, bounded-space best-fit packing.

Each task keeps a fixed number of open context windows. A piece goes into the best-fitting window;
if none fits, the fullest window is emitted to make room. Only leftover windows, those still open
when a task ends, are shuffled, to be merged with the leftovers of a few other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate, batched
from operator import attrgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, crc32, expr, inline, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hitparade.llm.batches import Batches, split_batches_by_size
from hitparade.llm.corpus import select_id_and_text
from hitparade.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from hitparade.sources.scratch import materialize_measured

_ID_BYTES = 4
_SEQUENCES_PER_BATCH = 512
_LEFTOVERS_PER_TASK = 1024
# A sequence id combines the partition id, a merge-stage flag and a counter of this many bits.
_COUNTER_BITS = 32

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and packing density settings.

    Each task holds at most ``open_windows`` unfinished sequences. A sequence that would be emitted
    with more than ``max_padding`` unused positions is filled with a prefix of the piece that did
    not fit. Set ``max_padding`` to ``length`` to split only documents longer than a sequence.
    """

    length: int = 2048
    open_windows: int = 128
    max_padding: int = 8
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"sequences cannot be packed with {self}")


@dataclass(frozen=True)
class _Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return replace(self, start=self.start + start, ids=ids)


@dataclass
class _ContextWindow:
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    is_leftover: bool = False

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece)


def _pack_best_fit(
    pieces: Iterable[_Piece], config: PackingConfig
) -> Iterator[_ContextWindow]:
    """Pack pieces by best fit, yielding windows as they close, then any open ones as leftovers."""
    windows: list[_ContextWindow] = []
    get_free_space = attrgetter("room")
    for piece in pieces:
        if (
            len(windows) == config.open_windows
            and windows[-1].room < len(piece) < config.length
        ):
            fullest = windows.pop(0)
            if (free_space := fullest.room) > config.max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space, len(piece))
            yield fullest
        best_index = bisect_left(windows, len(piece), key=get_free_space)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else _ContextWindow(config.length)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=get_free_space)
        else:
            yield window
    for window in windows:
        window.is_leftover = True
        yield window


def _repack_leftovers(
    pieces: Iterable[_Piece], config: PackingConfig
) -> Iterator[_ContextWindow]:
    """Repack pieces from leftover windows, then compact any windows that remain underfilled."""
    remaining_pieces: list[_Piece] = []
    for window in _pack_best_fit(pieces, config):
        if window.is_leftover and window.room > config.max_padding:
            remaining_pieces += window.pieces
        else:
            yield window
    yield from _pack_best_fit(remaining_pieces, replace(config, open_windows=1))


def _tokenize_into_pieces(
    batches: Batches, encoder: Encoder, config: PackingConfig
) -> Iterator[_Piece]:
    eos_bytes = config.end_id.to_bytes(_ID_BYTES, "little")
    for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].tolist(), offsets, offsets[1:]
        ):
            document = _Piece(
                doc_id,
                0,
                doc_end - doc_start + 1,
                ids[doc_start:doc_end].tobytes() + eos_bytes,
            )
            for start in range(0, len(document), config.length):
                yield document.part(start, start + config.length)


def _build_sequence_record(
    window: _ContextWindow, sequence_id: int, config: PackingConfig
) -> dict:
    n_tokens = config.length - window.room
    padding = 0 if n_tokens.bit_count() == 1 else window.room
    ids = b"".join(piece.ids for piece in window.pieces)
    offsets = accumulate(map(len, window.pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids + config.pad_id.to_bytes(_ID_BYTES, "little") * padding,
        "pieces": [
            (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
            for piece, offset in zip(window.pieces, offsets)
        ],
        "is_leftover": window.is_leftover,
    }


def _to_sequence_batches(
    windows: Iterable[_ContextWindow], config: PackingConfig, merged: bool
) -> Batches:
    first_id = (2 * TaskContext.get().partitionId() + merged) << _COUNTER_BITS
    for batch in batched(enumerate(windows, first_id), _SEQUENCES_PER_BATCH):
        rows = [
            _build_sequence_record(window, sequence_id, config)
            for sequence_id, window in batch
        ]
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pieces`` into one row per piece, with its token ``ids`` and their checksum."""
    ids = expr(
        f"substring(ids, int({_ID_BYTES} * offset + 1), int({_ID_BYTES} * length))"
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", ids
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    documents: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into ``(sequence_id, n_tokens, ids, pieces)`` rows, each token exactly once.

    Each document is encoded as its token ids followed by ``end_id``. ``ids`` holds little-endian
    uint32 values, padded to the full length unless ``n_tokens`` is a power of two. Each entry in
    ``pieces`` maps ``length`` tokens of ``doc_id``, beginning at ``start``, to their ``offset`` in
    the sequence; ``doc_tokens`` is the document's total token count. Which documents share a
    sequence depends on the input partitioning.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as
    needed. Duplicate rows are each packed, a null ``doc_id`` is passed through, and other columns
    are ignored. Best-fit ties go to the least recently updated window. Empty input returns an
    empty DataFrame.
    """
    load_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Batches) -> Batches:
        windows = _pack_best_fit(
            _tokenize_into_pieces(batches, load_encoder(), config), config
        )
        return _to_sequence_batches(windows, config, merged=False)

    def merge_leftovers(batches: Batches) -> Batches:
        pieces = (_Piece(**row) for batch in batches for row in batch.to_pylist())
        return _to_sequence_batches(
            _repack_leftovers(pieces, config), config, merged=True
        )

    packed, metrics = materialize_measured(
        select_id_and_text(documents).mapInArrow(pack_partition, schema),
        leftovers=count_if("is_leftover"),
    )
    merged = (
        explode_sequence_pieces(packed.where("is_leftover"))
        .repartition(1 + metrics["leftovers"] // _LEFTOVERS_PER_TASK, "sequence_id")
        .sortWithinPartitions(xxhash64("sequence_id", "offset"))
        .select("doc_id", "start", "doc_tokens", "ids")
        .mapInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT is_leftover").unionByName(merged).drop("is_leftover")
