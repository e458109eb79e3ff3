"""Helpers for the Arrow batches inside a task, which handle many texts without a Python loop."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths, the run of every item and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - lengths_to_offsets(counts)[runs]


def split_batches_by_size(
    batches: Batches, column: str, size: int, per_row: int = 0
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds under ``size`` bytes or items before its last row.

    Every row is counted as ``per_row`` larger than it is. What Arrow has freed goes back to the
    system after each piece, since a reused worker would otherwise keep its peak for good.
    """
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        starts = lengths_to_offsets(measure(values).fill_null(0).to_numpy() + per_row)[
            :-1
        ]
        firsts = np.flatnonzero(np.diff(starts // size, prepend=-1))
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)
            pa.default_memory_pool().release_unused()


def split_words(
    texts: pa.Array, starts_word: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Cut non-null texts into lists of words, each distinct word being stored once.

    ``starts_word`` marks the UTF-8 bytes before which to cut. No byte is dropped.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    utf8 = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    marks = np.append(starts_word(utf8), True)
    marks[bounds] = True
    cuts = np.flatnonzero(marks)
    words = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(utf8)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(cuts, bounds), words.dictionary_encode()
    )


def concat_word_token_ids(words: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """The ids of each text of ``cut_words``, given the ``ids`` of each distinct word."""
    in_order = ids.take(words.values.indices)
    return pa.ListArray.from_arrays(
        in_order.offsets.take(words.offsets), in_order.values
    )
