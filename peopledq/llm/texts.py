"""Whole text columns as flat byte arrays, for vectorised work inside Arrow UDFs.

A batch is cut between documents into pieces of about half a megabyte, so the
temporary arrays stay small whatever the batch holds; only a single longer
document makes a longer piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 19

#: Blank, tab, line feed, vertical tab, form feed and carriage return part words.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A-Z to a-z; every other byte stays.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Every byte but A-Z, a-z and those of non-ASCII characters.
NO_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])

_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


class Piece(NamedTuple):
    """Consecutive documents of a batch: document ``r`` is ``data[offsets[r]:offsets[r + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word ``i`` is ``data[start[i]:end[i]]`` in document ``row[i]``; ``first[r]`` is the first word of document ``r``."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def pieces(column: pa.Array, size: int = PIECE) -> Iterator[Piece]:
    """The documents of an Arrow string or binary array, nulls as empty ones."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Piece(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = BLANK) -> Words:
    """The maximal runs of bytes outside ``parting``; no word crosses a document's edge."""
    inside = ~parting[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), bounds)


def coded_words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The document of every word, its code, and the distinct lower-cased words that the codes stand for, as binary strings."""
    found = words(data, offsets, parting)
    ends = np.concatenate([[0], np.cumsum(found.end - found.start)]).astype(np.int32)
    letters = np.ascontiguousarray(LOWER[data[~parting[data]]])
    coded = pa.Array.from_buffers(pa.binary(), len(found.row), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
    return found.row, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many elements of each document are set (or their sum)."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit values; another salt gives an independent order."""
    x = x ^ np.uint64((salt * 0xD6E8FEB86659FD93 + salt) & _WORD)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    n = 1 << bits
    steps = np.full((2, n + 1), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``, the same for equal bytes anywhere."""
    power, inverse = _powers(max(19, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def runs_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values; empty when there are fewer."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * np.uint64(_BASE) + values[j:j + n]
    return mix(out, length)
