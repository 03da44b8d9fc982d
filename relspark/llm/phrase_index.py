"""A compressed full-text index of phrase strings: a Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit row that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class Wavelet:
    """A row of symbols that counts any symbol up to any place, one packed bit row per binary digit."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.rows = []
        for digit in range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1):
            bit = (symbols >> digit & 1).astype(bool)
            self.rows.append((digit, Bits(bit), int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each ``place``."""
        start = np.zeros_like(place)
        for digit, bits, zeros in self.rows:
            one = (symbol >> digit & 1).astype(bool)
            a, b = bits.ones(start), bits.ones(place)
            start, place = np.where(one, zeros + a, start - a), np.where(one, zeros + b, place - b)
        return place - start


class PhraseIndex:
    """Strings of phrases with an owner each; finds the smallest owner of a string by backward search.

    ``strings`` has one row per string and one column per phrase. Suffixes are sorted up to the end of their
    string. Each string's last phrase is found first; every step to the phrase before it narrows the range.
    """

    def __init__(self, strings: np.ndarray, owners: np.ndarray):
        n, width = strings.shape
        self.phrases, named = np.unique(strings, return_inverse=True)
        named = named.reshape(n, width) + 1  # 0 ends a string
        kinds = len(self.phrases) + 1
        text = np.column_stack([named, np.zeros(n, np.int64)])
        rank = np.zeros_like(text)
        for _ in range(width):  # each round sorts the suffixes by one phrase more
            after = np.column_stack([rank[:, 1:], np.zeros(n, np.int64)])
            rank = np.unique(text * (text.size + 1) + after, return_inverse=True)[1].reshape(text.shape) + 1
            rank[:, -1] = 0
        order = np.argsort(rank.ravel(), kind="stable")
        before = np.column_stack([np.zeros(n, np.int64), text[:, :-1]]).ravel()
        self.transform = Wavelet(before[order], kinds)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text.ravel(), minlength=kinds))])
        starts = np.flatnonzero(np.diff(rank.ravel()[order], prepend=-1))
        least = np.minimum.reduceat(np.repeat(owners, width + 1)[order], starts)
        self.least = np.repeat(least, np.diff(np.append(starts, len(order))))

    def smallest_owner(self, strings: np.ndarray, none: int) -> np.ndarray:
        """The smallest owner of each string, or ``none`` where the index doesn't hold it."""
        at = np.minimum(np.searchsorted(self.phrases, strings), len(self.phrases) - 1)
        known = (self.phrases[at] == strings).all(1)
        named = at + 1
        low, high = self.first[named[:, -1]], self.first[named[:, -1] + 1]
        for column in range(strings.shape[1] - 2, -1, -1):
            symbol = named[:, column]
            low = self.first[symbol] + self.transform.count(symbol, low)
            high = self.first[symbol] + self.transform.count(symbol, high)
        found = known & (low < high)
        return np.where(found, self.least[np.where(found, low, 0)], none)
