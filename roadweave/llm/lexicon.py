"""Token ids of texts by way of their distinct words.

A tokenizer whose tokens never run across white space gives each word the same ids
wherever it stands.  So only distinct words are encoded, and the ids of whole texts are
put together by array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start[i], start[i]+1, ... of every run i, one run after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


class WordIds:
    """Ids of words seen so far, forgotten together once there are too many."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], most_words: int = 700_000):
        self.encode, self.most_words = encode, most_words
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        found = self.encode(words)
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(length.sum()))
        at = len(self.number)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while at + len(words) > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.start[at : at + len(words)] = self.used + np.cumsum(length) - length
        self.length[at : at + len(words)] = length
        self.used += len(flat)
        self.number.update(zip(hashes, range(at, at + len(words))))

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words at data[start:end], and how many each word has."""
        codes, distinct = pd.factorize(hashes)
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        keys = distinct.tolist()
        if len(self.number) + len(keys) > self.most_words:
            self._forget()
        new = [i for i, h in enumerate(keys) if h not in self.number]
        if new:
            raw = data.tobytes()
            self._learn([keys[i] for i in new], [raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        which = np.fromiter(map(self.number.__getitem__, keys), np.int64, len(keys))[codes]
        return self.ids[spread(self.start[which], self.length[which])], self.length[which]
