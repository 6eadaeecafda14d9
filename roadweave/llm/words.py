"""Whole-column text helpers: words, hashes and bytes of Arrow string columns.

Texts of a block are handled together as one byte array, so that the cost of a
word is a few array operations and no Python objects are made for it.  Words are
maximal runs of bytes other than space and the bytes 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most bytes of text handled at once; a longer single text forms a block of its own.
BLOCK_BYTES = 3_000_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C17 | 3
_BYTE_KEYS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int, kind: str) -> np.ndarray:
    """Powers 0 to n-1 of the hash base ("up") or of its inverse modulo 2^64 ("down")."""
    have = _POWERS.get(kind)
    if have is None or len(have) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        have = np.full(max(n, BLOCK_BYTES + 1), base & (2**64 - 1), dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * BLOCK_BYTES:
            _POWERS[kind] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Hasher:
    """Hashes of any slices of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        terms = _BYTE_KEYS[data]
        terms *= _powers(len(data), "up")
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.down = _powers(len(data) + 1, "down")

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every slice of one length, unscrambled except by its last step."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


@dataclass
class Words:
    """The words of a block of texts, in order, with the text that each belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins, nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, at: np.ndarray) -> Words:
    """Words of texts given as bytes and starts; no word runs on into the next text."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, np.searchsorted(at, start, side="right") - 1)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a bounded amount of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + BLOCK_BYTES, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum whole-number values by text."""
    return np.bincount(text, weights=values, minlength=n).astype(np.int64)
