"""Pre-tokens of byte-level BPE: split, de-duplicate, and look up pairs of symbols by hashing."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import regex

# The split pattern that the byte-level vocabularies were trained with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
_EMPTY = np.uint64(2**64 - 1)


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pre-tokens, the index of each pre-token of all texts in turn, and their number per text."""
    find = regex.compile(SPLIT).findall
    index: dict[str, int] = defaultdict(count().__next__)
    codes: list[int] = []
    counts = []
    for text in texts:
        found = find(text)
        counts.append(len(found))
        codes.extend(map(index.__getitem__, found))
    return list(index), np.array(codes, np.int64), np.array(counts, np.int64)


class PairTable:
    """An open-addressing hash table from pairs of symbols to 32-bit values, probed for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(len(left) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY, np.uint64)
        self.values = np.full(1 << bits, NONE, np.int32)
        keys = self._key(left, right)
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == _EMPTY]
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.values[slots[put]] = keys[put], values[put]
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = (slots[todo] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, ``NONE`` for pairs that the table lacks."""
        keys = self._key(left, right).ravel()
        slots = self._slot(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.values[slots], NONE)
        todo = np.flatnonzero((held != keys) & (held != _EMPTY))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self.mask
            held = self.keys[slots[todo]]
            hit = held == keys[todo]
            found[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (held != _EMPTY)]
        return found.reshape(left.shape)
