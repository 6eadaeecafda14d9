"""Rising sequences of numbers in a few bits each, searched without unpacking them.

Every number is split.  The low part is stored as it is, in whole bytes.  The high parts
only ever rise, so they are written in unary: a one for each number, a zero whenever the
high part grows by one.  The numbers with some high part then lie between two zeros.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
#: Position of the k-th one in a byte.
_PLACE = np.array([([k for k in range(8) if i >> k & 1] + [0] * 8)[:8] for i in range(256)], np.uint8)


def mapped(folder: Path, name: str, values: np.ndarray) -> np.ndarray:
    """Write an array to a file and map it into memory."""
    if not values.size:
        return values
    np.save(folder / f"{name}.npy", values)
    return np.load(folder / f"{name}.npy", mmap_mode="r")


class Rising:
    """A rising sequence in files of a folder."""

    def __init__(self, values: np.ndarray, folder: Path, name: str):
        values = values.astype(np.uint64)
        self.count, top = len(values), int(values[-1]) if len(values) else 0
        low = max(0, (top // max(1, self.count)).bit_length())
        self.width = -(-low // 8)
        self.shift = np.uint64(8 * self.width)
        high = (values >> self.shift).astype(np.int64) if self.width < 8 else np.zeros(self.count, np.int64)
        self.highest = int(high[-1]) if self.count else -1
        size = self.count + self.highest + 1
        bits = np.zeros(-(-max(1, size) // 64) * 64, bool)
        bits[high + np.arange(self.count)] = True
        # zeros are looked for, so they are stored as ones; the padding is left out
        bits[:size] ^= True
        bits[size:] = False
        packed = np.packbits(bits, bitorder="little")
        before = np.cumsum(_ONES[packed].reshape(-1, 8).sum(1, dtype=np.int64))
        self.zeros = mapped(folder, f"{name}-zeros", packed)
        self.before = mapped(folder, f"{name}-before", np.append(0, before))
        lows = values.view(np.uint8).reshape(-1, 8)[:, : self.width] if self.count else np.zeros((0, self.width), np.uint8)
        self.lows = mapped(folder, f"{name}-lows", np.ascontiguousarray(lows))

    def _ends(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have at most this high part."""
        known = np.clip(high, 0, max(self.highest, 0))
        block = np.searchsorted(self.before, known, side="right") - 1
        rest = known - self.before[block]
        data = np.asarray(self.zeros).reshape(-1, 8)[block]
        ones = np.cumsum(_ONES[data], axis=1, dtype=np.int64)
        byte = (ones <= rest[:, None]).sum(1)
        rows = np.arange(len(known))
        inner = rest - np.where(byte > 0, ones[rows, byte - 1], 0)
        found = block * 64 + byte * 8 + _PLACE[data[rows, byte], inner] - known
        return np.where(high < 0, 0, found)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number not below each value, and whether it equals the value."""
        values = values.astype(np.uint64)
        if not self.count:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        high = (values >> self.shift).astype(np.int64) if self.width < 8 else np.zeros(len(values), np.int64)
        beyond = high > self.highest
        at, end = self._ends(high - 1), self._ends(high)
        stop = end
        wanted = values & ((np.uint64(1) << self.shift) - np.uint64(1)) if self.width < 8 else values
        while len(open_ := np.flatnonzero(at < end)):
            middle = (at[open_] + end[open_]) // 2
            less = self._low(middle) < wanted[open_]
            at[open_[less]] = middle[less] + 1
            end = end.copy()
            end[open_[~less]] = middle[~less]
        found = (at < stop) & ~beyond
        found[found] = self._low(at[found]) == wanted[found]
        return np.where(beyond, self.count, at), found

    def _low(self, index: np.ndarray) -> np.ndarray:
        out = np.zeros((len(index), 8), np.uint8)
        out[:, : self.width] = self.lows[index]
        return out.view(np.uint64)[:, 0]
