"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The words of the whole corpus are counted; the most frequent ones are merged once and compiled into an
automaton with their ids (see ``transducer``), which every task maps into memory. Words outside it are merged
exactly, so the lexicon decides the speed and never the ids.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.llm.transducer import Lexicon, compile_lexicon
from relspark.sources.tables import read_table

LEXICON_WORDS = 200_000
CACHED_UNITS = 400_000
COUNTED_UNITS = 300_000
LONGEST_UNIT = 64

#: The published split pattern of this family of vocabularies.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Unicode white space. Words of the split pattern lie within a run of it and the solid run behind it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_WHITE_BEFORE_SPACE = re.compile(r"\s ")

_loaded: dict[str, BytePairs | Encoder] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabularies: itself if it prints, else the next from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Merges and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.tokens = {i: t.encode() if t in self.special else raw(t) for t, i in vocabulary.items()}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.single = {raw(t)[0]: i for t, i in vocabulary.items() if t not in self.special and len(t) == 1}
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        sizes = [len(self.tokens.get(i, b"")) for i in range(max(self.tokens) + 1)]
        self.ends = np.cumsum([0, *sizes])
        self.flat = np.frombuffer(b"".join(self.tokens[i] for i in sorted(self.tokens)), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        first, last = self.ends[ids], self.ends[ids + 1]
        size = last - first
        at = np.cumsum(size)
        return self.flat[np.repeat(last - at, size) + np.arange(at[-1] if len(at) else 0)].tobytes()

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the earliest merge rule goes first, and the leftmost place of several."""
        ids = [self.single[b] for b in word]
        if len(ids) > 100:
            return self._merge_long(ids)
        none = len(self.merged)
        rank_of = self.ranks.get
        ranks = [rank_of(p, none) for p in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            ids[at:at + 2] = [self.merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, for words of any length."""
        n = len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(self.ranks[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        heapify(heap)
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = self.merged[self.ranks[a, b]], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < n and (p := (ids[x], ids[after[x]])) in self.ranks:
                    heappush(heap, (self.ranks[p], x, *p))
        return [i for i in ids if i >= 0]


def units(text: str) -> tuple[list[str], list[str]]:
    """Pieces of a text that are encoded on their own: as they are, then those that follow one space each."""
    if _WHITE_BEFORE_SPACE.search(text):
        return UNITS.findall(text), []
    first, *rest = text.split(" ")
    return [first], rest


def split_words(unit: str, space: str = "") -> list[str]:
    """The words of ``space + unit`` by the split pattern; plain letters need no pattern."""
    if unit.isalpha():
        return [space + unit]
    if unit[-1:] in {",", "."} and unit[:-1].isalpha():
        return [space + unit[:-1], unit[-1]]
    return SPLIT.findall(space + unit)


class Encoder:
    """Encodes whole texts; keeps the ids of the units it has met."""

    def __init__(self, pairs: BytePairs, lexicon: Lexicon):
        self.pairs, self.lexicon = pairs, lexicon
        self.known: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        names = sorted(pairs.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")

    def _learn(self, new: set[str], space: str) -> None:
        parts = {u: [p.encode() for p in split_words(u, space)] for u in new}
        words = list({p for ps in parts.values() for p in ps})
        ids = {w: out if out is not None else np.array(self.pairs.merge(w), "<u4").tobytes()
               for w, out in zip(words, self.lexicon.find(words))}
        self.known[space].update({unit: b"".join([ids[p] for p in ps]) for unit, ps in parts.items()})

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        found = []
        for text in texts:
            at, parts = 0, []
            for m in self.special.finditer(text):
                parts += [units(text[at:m.start()]), np.uint32(self.pairs.special[m.group()]).tobytes()]
                at = m.end()
            found.append([*parts, units(text[at:])])
        for side, space in enumerate(("", " ")):
            here: set[str] = set()
            for parts in found:
                for p in parts:
                    if isinstance(p, tuple):
                        here.update(p[side])
            if len(self.known[space]) > CACHED_UNITS:
                self.known[space].clear()
            self._learn(here - self.known[space].keys(), space)
        plain, spaced = self.known[""].__getitem__, self.known[" "].__getitem__
        return [b"".join([b"".join(map(plain, p[0])) + b"".join(map(spaced, p[1])) if isinstance(p, tuple) else p
                          for p in parts]) for parts in found]


def _pairs(spec: str) -> BytePairs:
    key = f"pairs {hash(spec)}"
    if key not in _loaded:
        _loaded[key] = BytePairs(spec)
    return _loaded[key]


def unit_counts(docs: DataFrame) -> DataFrame:
    """How often each unit occurs in all texts: ``space, unit, count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[str]] = {"": Counter(), " ": Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for space, counts in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([space] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                     pa.array(list(counts.values()), pa.int64())], names=["space", "unit", "count"])
                counts.clear()

        for batch in W.chunks(batches):
            for text in batch.column("text").to_pylist():
                for counts, found in zip(seen.values(), units(text or "")):
                    counts.update(found)
            if sum(map(len, seen.values())) > COUNTED_UNITS:
                yield from flush()
        yield from flush()

    return (docs.select("text").mapInArrow(run, "space string, unit string, count long")
            .groupBy("space", "unit").agg(F.sum("count").alias("count")))


def build_lexicon(docs: DataFrame, spec: str, size: int = LEXICON_WORDS) -> str:
    """Compile the words of the ``size`` most frequent units and ship them to all executors; returns the file's name."""
    pairs = _pairs(spec)
    top = unit_counts(docs).where(F.length("unit") <= LONGEST_UNIT).orderBy(F.desc("count"), "space", "unit").limit(size)
    words = sorted({w.encode() for r in top.toLocalIterator() for w in split_words(r["unit"], r["space"])})
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    with os.fdopen(handle, "wb") as out:
        np.save(out, compile_lexicon(words, [pairs.merge(w) for w in words]))
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Its special tokens are recognised in texts.
    A null text counts as empty and has no ids.
    """
    spark = docs.sparkSession
    text = Path(tokenizer).read_text(encoding="utf-8")
    name = build_lexicon(docs, text, lexicon_words)
    spec = spark.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            table = np.load(SparkFiles.get(name), mmap_mode="r")
            _loaded[name] = Encoder(_pairs(spec.value), Lexicon(table))
        for batch in W.chunks(batches):
            ids = _loaded[name].encode(t or "" for t in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` and the ``text`` that the ids stand for, special tokens included.

    Bytes that are no UTF-8 become replacement characters. Null ids give an empty text.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(spec.value)
        for batch in W.chunks(batches, "ids"):
            out = [pairs.decode(np.frombuffer(ids or b"", "<u4")).decode("utf-8", "replace")
                   for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to.

    ``tokenizers`` is the folder of the tokenizer files, by default the one named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = decode(encode(read_table(spark, base, "documents"), path), path)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
