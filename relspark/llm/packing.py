"""Packing token pieces into as few fixed-size sequences as possible.

Only the number of pieces of each length matters for the plan, so it is made from a histogram with at most
``capacity`` rows:

1. Large pieces, sorted by length, are cut into groups of equal number, and each is rounded up to the longest
   of its group. The few sizes left are combined into the fullest configurations.
2. The real pieces take their places, which leaves every sequence the gap of its real lengths.
3. Small pieces fill these gaps best fit first, longest first; what is left over opens new sequences.

The plan is a list of ranges of the pieces' order by length, so any number of tasks can look up their places.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.llm import words as W
from relspark.operators.ordering import number_rows
from relspark.session import cut
from relspark.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
GROUPS = 256
SMALL_SHARE = 4
CACHED_WORDS = 1_200_000


class WordIds(dict):
    """Token ids of words as bytes, encoded by the tokenizer when a word is first met.

    The tokenizer must split at ASCII white space and drop it, so a text's ids are those of its words in a row.
    If it also ignores case and parts letters from punctuation, a word like ``Tree,`` takes the ids of ``tree`` and ``,``.
    Some letters beyond ASCII turn into a letter and a mark, which would stay with the punctuation; those words don't.
    A Python worker keeps a broadcast value over its tasks, and with it these words, until it gets other work.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.spec = spec

    def __reduce__(self):
        return WordIds, (self.spec,)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.spec)
        found.no_truncation()
        found.no_padding()
        return found

    @cached_property
    def ignores_case(self) -> bool:
        rules = self.tokenizer.normalizer
        return rules is not None and rules.normalize_str(ascii_uppercase) == ascii_lowercase

    @cached_property
    def parts_punctuation(self) -> bool:
        rules = self.tokenizer.pre_tokenizer
        return rules is not None and all(len(rules.pre_tokenize_str("a" + p)) == 2 for p in punctuation)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(punctuation)
        if len(letters) < len(text) and letters.isalpha() and letters[-1].isascii() and self.parts_punctuation:
            size = len(text) - len(letters)  # punctuation is ASCII, a byte each
            return self[word[:-size]] + self[word[-size:]]
        if text.isascii() and text.isalpha() and not text.islower() and self.ignores_case:
            return self[word.lower()]
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        out = self._encode(word)
        if len(self) < CACHED_WORDS:
            self[word] = out
        return out


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text and an end id, cut into pieces: ``doc_id, piece, start, length, ids``.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white space. Only documents with more
    than ``capacity`` ids are cut; ``ids`` holds little-endian unsigned 32-bit numbers. A null text is empty.
    """
    words = docs.sparkSession.sparkContext.broadcast(WordIds(Path(tokenizer).read_text(encoding="utf-8")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = words.value
        end = np.array([end_id], "<u4").tobytes()
        for batch in W.chunks(batches):
            t = W.texts(batch.column("text"))
            raw, at = t.data.tobytes(), t.offsets.tolist()
            doc_ids = batch.column("doc_id").to_pylist()
            rows = []
            for doc_id, a, b in zip(doc_ids, at, at[1:]):
                ids = b"".join(map(ids_of.__getitem__, raw[a:b].split())) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How often each size goes into one sequence so that it is as full as can be; the first size is in it."""
    came = np.full((len(sizes) + 1, capacity + 1), -1, np.int16)
    came[0, sizes[0]] = 1
    for i, (size, n) in enumerate(zip(sizes, left)):
        came[i + 1] = np.where(came[i] >= 0, 0, -1)
        for copies in range(1, min(n - (i == 0), capacity // size) + 1):
            fits = (came[i, :capacity + 1 - copies * size] >= 0) & (came[i + 1, copies * size:] < 0)
            came[i + 1, copies * size:][fits] = copies
    fill, use = int(np.flatnonzero(came[-1] >= 0)[-1]), [0] * len(sizes)
    for i in range(len(sizes), 0, -1):
        use[i - 1] = int(came[i, fill])
        fill -= use[i - 1] * sizes[i - 1]
    use[0] += 1
    return use


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for all pieces as rows ``start, end, sequence, each, offset, length``, sorted by ``start``.

    Number the pieces from 0, longest first. Those of ``start`` to ``end`` go into the sequences from
    ``sequence`` on, ``each`` to a sequence, next to each other from ``offset`` on.
    """
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    ends = np.cumsum(counts)
    small = int(np.searchsorted(-lengths, -(capacity // SMALL_SHARE)))
    total = int(ends[small - 1]) if small else 0
    length_at = lambda place: int(lengths[np.searchsorted(ends, place, "right")])
    plan, runs, opened = [], [], 0

    # Groups of equal number; each size is the longest length of its group.
    edges = np.unique(np.linspace(0, total, GROUPS + 1).astype(np.int64))
    sizes, queue, left = [], [], []
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        if sizes and sizes[-1] == length_at(a):
            left[-1] += b - a
        else:
            sizes.append(length_at(a))
            queue.append(a)
            left.append(b - a)
    while sizes:
        use = _fullest(sizes, left, capacity)
        times = min(n // u for n, u in zip(left, use) if u)
        slots = []
        for i, u in enumerate(use):
            slots += [queue[i] + j * times for j in range(u)]
            queue[i], left[i] = queue[i] + u * times, left[i] - u * times
        # Real lengths change inside a slot; between two changes all sequences are alike.
        inside = [ends[np.searchsorted(ends, s, "right"):np.searchsorted(ends, s + times, "left")] - s for s in slots]
        bounds = np.unique(np.concatenate([[0, times], *inside])).tolist()
        for a, b in zip(bounds, bounds[1:]):
            offset = 0
            for s in slots:
                plan.append((s + a, s + b, opened + a, 1, offset, length_at(s + a)))
                offset += length_at(s + a)
            runs.append((capacity - offset, opened + a, b - a))
        opened += times
        sizes, queue, left = map(list, zip(*rest)) if (rest := [x for x in zip(sizes, queue, left) if x[2]]) else ([], [], [])

    runs.sort()
    for length, n, end in zip(lengths[small:].tolist(), counts[small:].tolist(), ends[small:].tolist()):
        place = end - n
        while n:
            at = bisect_left(runs, (length,))
            if at < len(runs):
                gap, first, size = runs.pop(at)
            else:
                gap, first = capacity, opened
                size = -(-n // (capacity // length))
                opened += size
            each = min(gap // length, n)
            filled = min(size, n // each)
            plan.append((place, place + filled * each, first, each, capacity - gap, length))
            insort(runs, (gap - each * length, first, filled))
            if filled < size:
                insort(runs, (gap, first + filled, size - filled))
            place, n = place + filled * each, n - filled * each
    return np.array(sorted(plan), np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of ``doc_id, piece, length`` and other columns.

    Lengths lie between 1 and ``capacity``. The pieces of a sequence follow each other without gaps from 0 on.
    The driver reads one number per length; an empty table stays empty.
    """
    pieces = cut(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    spark = pieces.sparkSession
    plan = spark.sparkContext.broadcast(packing_plan(histogram, capacity))
    placed = number_rows(pieces, [F.desc("length"), F.asc("doc_id"), F.asc("piece")], out="_place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, _, sequence, each, offset, length = plan.value.T
        for batch in batches:
            place = batch.column("_place").to_numpy() - 1
            row = np.searchsorted(start, place, "right") - 1
            nth = place - start[row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[row] + nth // each[row]),
                 pa.array(offset[row] + nth % each[row] * length[row])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*placed.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return placed.mapInArrow(run, schema).drop("_place")


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` as pieces in sequences of 4096 tokens, each with a checksum of its ids.

    ``tokenizers`` is the folder of the tokenizer files, by default the one named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, base, "documents"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
