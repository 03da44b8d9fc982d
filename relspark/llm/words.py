"""Words and phrases of whole texts as NumPy arrays, straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Tasks read their texts in chunks of a few megabytes, so their memory follows the chunk (or the longest
single text), not the partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
LONG_WORD = 1024

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Texts:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about ``limit`` bytes of text and at most ``rows`` rows; no row is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            for start in range(a, b, rows):
                yield batch.slice(start, min(rows, b - start))


def texts(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes of a string column; null counts as an empty text. ``lower`` maps A-Z to a-z."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    raw = raw[offsets[0]:offsets[-1]]
    return Texts(LOWER[raw] if lower else raw, offsets - offsets[0])


def split(t: Texts) -> Words:
    """Find the words of every text; a word never spans two texts."""
    n = len(t.data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(t.offsets), np.int64))
    solid = ~SPACE[t.data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, solid[:-1]
    before[t.offsets[t.offsets < n]] = False
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, solid[1:]
    after[t.offsets[t.offsets > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return Words(starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, t.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(29)
    x *= _ODD
    x ^= x >> np.uint64(32)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, eight bytes at a time; the same on every machine."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", buffer=padded, strides=(1,))
    size = ends - starts
    out = mix(eight[starts] & _MASKS[np.minimum(size, 8)] ^ size.astype(np.uint64) * _ODD)
    left = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    at = 8
    while len(left):
        rest = size[left] - at
        out[left] = mix(out[left] ^ (eight[starts[left] + at] & _MASKS[np.minimum(rest, 8)]) + _ODD)
        left, at = left[rest > 8], at + 8
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        out[i] = np.frombuffer(digest, "<u8")[0]
    return out


def phrases(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` items from each place on, for every place that has ``k`` items from it on."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, k):
        out *= _STEP
        out += hashes[i:i + n]
    return mix(out)
