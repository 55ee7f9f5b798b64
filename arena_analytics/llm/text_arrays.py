"""Arrow text columns as flat numpy arrays.

A text column is one UTF-8 buffer with offsets.  The operators work on that
buffer directly: every byte gets the class of its character, words are found
as runs of a class, and Arrow encodes them as a dictionary, so Python code
sees each distinct word of a slice once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
SLICE_BYTES = 4 << 20


class Flat(NamedTuple):
    """Texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def flatten(column: pa.Array | pa.ChunkedArray) -> Flat:
    """The bytes of a string or binary column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return Flat(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return Flat(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, at
    least one row each, so temporary arrays stay small.  Arrow keeps what it
    frees, and a worker process outlives its task, so at the end it is given back."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flatten(batch.column(column)).offsets
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other.  A worker
    process works the table out once for all its tasks; it can't be written to.

    Letters newer than the running Python's Unicode tables count as other.
    """
    first = {"L": LETTER, "N": NUMBER}
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    planes = range(0x40000)  # no letters or numbers are assigned beyond
    table[:len(planes)] = [first.get(unicodedata.category(chr(c))[0], OTHER) for c in planes]
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    table.flags.writeable = False
    return table


def byte_classes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each byte's character."""
    classes = table[:256][data]
    for low, high, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0x100, 4)):
        lead = np.flatnonzero((data >= low) & (data < high))
        if len(lead):
            point = data[lead].astype(np.int32) & (0x7F >> size)
            for k in range(1, size):
                point = (point << 6) | (data[lead + k] & 0x3F)
            found = table[point]
            for k in range(size):
                classes[lead + k] = found
    return classes


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None,
           ) -> pa.Array:
    """Byte strings that begin at ``starts``; each runs to the next start, or
    to its own end when ``ends`` is given."""
    if ends is None:
        bounds = np.append(starts, len(data)).astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    # Interleave wanted and unwanted stretches, then keep the wanted ones.
    bounds = np.empty(2 * len(starts) + 1, np.int64)
    bounds[0:-1:2], bounds[1::2], bounds[-1] = starts, ends, len(data)
    both = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return both.take(pa.array(np.arange(0, 2 * len(starts), 2)))


def runs_of(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal true runs of ``mask``, cut at text bounds."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(mask) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= mask[1:] != mask[:-1]
    cuts = np.flatnonzero(edge)
    wanted = mask[cuts[:-1]]
    return cuts[:-1][wanted], cuts[1:][wanted]


def encode(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes of the words and the distinct words they point to."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def gather_lists(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray,
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[c]:offsets[c + 1]]`` for each code; also
    return where each code's part ends (with a leading zero)."""
    sizes = np.diff(offsets)[codes]
    ends = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1][codes] - ends[:-1], sizes)
    return values[at], ends


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]`` along the first axis."""
    total = np.zeros((len(values) + 1, *values.shape[1:]),
                     np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
