"""Whole texts as numpy arrays: word positions, word hashes and hashes of word runs.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than blank, tab, newline,
vertical tab, form feed and carriage return; A-Z count as a-z. Equal words have equal hashes in
every task, so hashes can be joined across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; one longer text forms a piece of its own.
PIECE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser), for use as hashes."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _separators() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b" \t\n\v\f\r")] = True
    return table


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix((folded + np.uint64(1)) * _ODD)


SEPARATOR = _separators()
_VALUES = _byte_values()
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept per Python worker."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= PIECE_BYTES:
            _powers[base] = table
    return table[:size]


class Piece(NamedTuple):
    """Texts ``first`` up to ``last`` of an array: their bytes, and where each text begins."""
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a piece; those of its text ``d`` are ``of[d]`` up to ``of[d + 1]``."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of: np.ndarray


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut an array of texts into pieces of about ``limit`` bytes; null reads as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Piece(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def split_words(piece: Piece) -> Words:
    """Find and hash every word of a piece."""
    inside = np.empty(len(piece.data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(SEPARATOR[piece.data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text border also separates words.
    border = piece.bounds[1:-1]
    touching = border[inside[border] & inside[border + 1]]
    starts[touching] = ends[touching] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    of = np.searchsorted(start, piece.bounds)
    if not len(start):
        return Words(start, end, np.empty(0, np.uint64), of)
    sums = np.zeros(len(piece.data) + 1, np.uint64)
    np.cumsum(_VALUES[piece.data] * _power_table(_BASE, len(piece.data)), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power_table(_INVERSE, len(piece.data))[start]
    return Words(start, end, mix(hashes), of)


def word_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of their first words."""
    total = len(words.hash) - size + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = np.zeros(total, np.uint64)
    for i in range(size):
        runs = (runs + words.hash[i:i + total]) * _ODD
        runs ^= runs >> np.uint64(29)
    # A run that begins in the last size - 1 words of a text would reach into the next one.
    whole = np.ones(total, bool)
    for i in range(1, size):
        tail = words.of[1:] - i
        tail = tail[(tail >= words.of[:-1]) & (tail < total)]
        whole[tail] = False
    first = np.flatnonzero(whole)
    return mix(runs[first]), first
