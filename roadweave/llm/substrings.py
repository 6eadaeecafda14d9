"""Which substrings of one length occur more than once, by a Burrows-Wheeler transform.

The positions of a text are sorted by what follows them.  The transform is the byte before
each position, in that order.  All positions that are followed by some string form an
interval, and the transform alone tells the interval of every string that is one byte
longer at its front.

Going through the strings by length, breadth first, each interval's end is where a common
prefix of just that length ends.  Ends that are known already lead no further, so every end
is visited once.  At the least length of interest the search stops: neighbours without an
end between them have a common prefix of at least that length.
"""

from __future__ import annotations

import numpy as np


def sorted_positions(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text, read as a ring, in the order of at least `depth` bytes from each."""
    n = len(text)
    ring = np.concatenate([text, np.resize(text, 8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | ring[k : k + n]
    reach = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])).astype(np.uint64)
        if reach >= depth or int(rank[order[-1]]) == n - 1:
            return order
        # as many ranks as fit into a key
        times = 3 if n <= 1 << 21 else 2
        key = rank
        for k in range(1, times):
            key = key * np.uint64(n) + np.roll(rank, -(k * reach % n))
        reach *= times


class Wavelets:
    """The bytes of a sequence by bit, to list the distinct ones of many intervals at once."""

    def __init__(self, codes: np.ndarray):
        self.bits = max(1, int(codes.max(initial=0)).bit_length())
        self.zeros = []
        counts = np.bincount(codes, minlength=1 << self.bits)
        at = codes
        for bit in range(self.bits - 1, -1, -1):
            one = (at >> bit) & 1 == 1
            self.zeros.append(np.append(0, np.cumsum(~one)).astype(np.int32))
            at = np.concatenate([at[~one], at[one]])
        # from a place in the last arrangement to the sorted positions that start with the byte
        first = np.zeros(1 << self.bits, np.int64)
        begins = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        first[at[begins]] = begins
        self.shift = np.cumsum(counts) - counts - first

    def extended(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all strings that are one byte longer at the front."""
        code = np.zeros(len(begin), np.int64)
        for zeros in self.zeros:
            a, b, total = zeros[begin].astype(np.int64), zeros[end].astype(np.int64), int(zeros[-1])
            code = np.concatenate([code * 2, code * 2 + 1])
            begin, end = np.concatenate([a, total + begin - a]), np.concatenate([b, total + end - b])
            held = end > begin
            code, begin, end = code[held], begin[held], end[held]
        return begin + self.shift[code], end + self.shift[code]


def repeated_starts(text: np.ndarray, length: int, weight: np.ndarray) -> np.ndarray:
    """Marks the positions of non-zero weight whose next `length` bytes have a total weight of 2 or more."""
    n = len(text)
    order = sorted_positions(text, length)
    _, codes = np.unique(text, return_inverse=True)
    wavelets = Wavelets(codes[order - 1])
    ends = np.zeros(n + 1, bool)
    ends[n] = True
    begin, end = np.array([0]), np.array([n])
    for _ in range(length):
        begin, end = wavelets.extended(begin, end)
        new = ~ends[end]
        begin, end = begin[new], end[new]
        if not len(end):
            break
        ends[end] = True
    group = np.cumsum(ends[:n])
    total = np.bincount(group, weights=weight[order])
    marked = np.zeros(n, bool)
    marked[order] = total[group] >= 2
    return marked & (weight > 0)
