"""Counts over whole texts that tell well-formed prose from junk: symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from relspark.llm import words as W

WINDOW = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEWLINE = 0x0A


def _upto(flags: np.ndarray) -> np.ndarray:
    """Number of set flags before each place, so that a span's count is the difference at its ends."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _equal_runs(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in an order that puts equal items of one text together, and whether each equals the one before it."""
    order = np.argsort(hashes, kind="stable")  # ``owner`` rises, so a text's equal items stay side by side
    same = np.zeros(len(order), bool)
    same[1:] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return order, same


def _repeated_lines(t: W.Texts, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    breaks = np.flatnonzero(t.data == _NEWLINE)
    starts = np.unique(np.concatenate([t.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(t.data)]
    owner = np.searchsorted(t.offsets, starts, side="right") - 1
    at = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(t.data))[at], t.offsets[owner + 1])
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    order, same = _equal_runs(W.hash_spans(t.data, starts, ends), owner)
    return np.bincount(owner[order[same]], minlength=len(t.offsets) - 1)


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per text, the words covered by a window of ``WINDOW`` words that occurs twice or more in it."""
    covered = np.zeros(len(hashes), bool)
    runs = W.phrases(hashes, WINDOW)
    inside = np.flatnonzero(owner[:len(runs)] == owner[WINDOW - 1:]) if len(runs) else np.empty(0, np.int64)
    order, same = _equal_runs(runs[inside], owner[inside])
    again = np.flatnonzero(same)
    found = inside[np.concatenate([order[again], order[again - 1]])]
    for i in range(WINDOW):
        covered[found + i] = True
    return np.bincount(owner[covered], minlength=n)


def measure(column: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of every text; null counts as empty."""
    t = W.texts(column)
    w = W.split(t)
    owner, n = w.owners(), len(t.offsets) - 1
    letters, symbols = _upto((t.data & 0xC0) != 0x80), _upto(_SYMBOL[t.data])
    chars = np.bincount(owner, weights=letters[w.ends] - letters[w.starts], minlength=n).astype(np.int64)
    hashes = W.hash_spans(t.data, w.starts, w.ends)
    return [np.diff(w.first), chars, np.diff(symbols[t.offsets]), _repeated_lines(t, w.starts),
            _repeated_words(hashes, owner, n)]


def with_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``COUNTS`` of its ``text``, one row per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], *[pa.array(m, pa.int64()) for m in measure(batch.column("text"))]],
                names=[*keep, *COUNTS])

    chosen = docs.select(*keep, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text"]
    return chosen.mapInArrow(run, ", ".join([*fields, *[f"{c} long" for c in COUNTS]]))
