"""Language of every word by a linear-chain conditional random field.

A word's features are its beginnings, endings, letter trigrams and itself as a lexicon entry, hashed into
buckets. The field learns a weight per bucket and language and one per pair of neighbouring languages, so a
word that fits several languages takes that of its surroundings. Forward-backward gives each word's chances,
also where a text switches languages; a document's language is the one with the highest mean chance.

Texts are read as chains of ``CHAIN`` words, all of which advance together. Each also holds ``CONTEXT`` words of its
neighbours, whose influence fades over that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.operators.ordering import top_k_per_group
from relspark.sources.tables import read_table

LABELLED_PER_LANGUAGE = 250
BUCKETS = 1 << 18
CHAIN = 32
CONTEXT = 8
ROUNDS = 10
RATE = 0.3
CHUNK_BYTES = 1 << 20  # the chances of a text's words take about a hundred times its size
_LETTER = regex.compile(r"\p{L}")
LONGEST_WORD = 60
PIECE = 24


@dataclass
class Field:
    """Languages, bucket weights (last row: no feature) and the strength of each step between languages."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray


def features(t: W.Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's features in a row, and where each word's begin."""
    size = ends - starts
    found, owner = [W.hash_spans(t.data, starts, ends)], [np.arange(len(starts))]
    for kind, n in enumerate((1, 2, 3, 4)):
        long = np.flatnonzero(size > n)
        for side, at in enumerate((starts[long], ends[long] - n)):
            salt = np.uint64(2 * kind + side + 1)
            found.append(W.mix(W.hash_spans(t.data, at, at + n) + salt))
            owner.append(long)
    inner = np.maximum(size - 2, 0)
    word = np.repeat(np.arange(len(starts)), inner)
    at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(inner) - inner, inner)
    found.append(W.hash_spans(t.data, at, at + 3))
    owner.append(word)
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    buckets = (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)[order]
    return buckets, np.searchsorted(owners[order], np.arange(len(starts)))


def short_words(t: W.Texts) -> W.Words:
    """The words of every text; runs of over ``LONGEST_WORD`` bytes, as in text without spaces, are cut into pieces.

    Pieces follow each other every ``PIECE`` bytes or a little less, so that no letter is cut.
    """
    w = W.split(t)
    size = w.ends - w.starts
    parts = np.where(size > LONGEST_WORD, -(-size // PIECE), 1)
    if not len(parts) or parts.max() == 1:
        return w
    word = np.repeat(np.arange(len(parts)), parts)
    starts = w.starts[word] + PIECE * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    for _ in range(3):
        starts = starts - ((t.data[starts] & 0xC0) == 0x80)
    ends = np.append(starts[1:], 0)
    last = np.cumsum(parts) - 1
    ends[last] = w.ends
    return W.Words(starts, ends, np.concatenate([[0], np.cumsum(parts)])[w.first])


class Read:
    """Words of some texts, each distinct word described once, laid out in chains."""

    def __init__(self, t: W.Texts):
        w = short_words(t)
        self.first = w.first
        hashes = W.hash_spans(t.data, w.starts, w.ends)
        _, one, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        self.buckets, self.at = features(t, w.starts[one], w.ends[one])
        place = np.arange(len(w.starts)) - np.repeat(w.first[:-1], np.diff(w.first))
        self.step = place % CHAIN
        self.chain = np.cumsum(self.step == 0) - 1
        self.opening = place[self.step == 0] == 0

    def _overlapping(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, step and chain of chains that also hold ``CONTEXT`` words of each neighbour in their text."""
        every = np.arange(len(self.word))
        chains = np.append(self.opening, True)
        before = (self.step >= CHAIN - CONTEXT) & ~chains[self.chain + 1]
        after = (self.step < CONTEXT) & ~self.opening[self.chain]
        return (np.concatenate([every, every[before], every[after]]),
                np.concatenate([self.step + CONTEXT, self.step[before] - CHAIN + CONTEXT, self.step[after] + CHAIN + CONTEXT]),
                np.concatenate([self.chain, self.chain[before] + 1, self.chain[after] - 1]))

    def chances(self, field: Field, pairs: np.ndarray | None = None) -> np.ndarray:
        """Chance of each language for every word.

        To learn, each chain stands alone, and the expected steps between languages are added to ``pairs``. Otherwise
        chains overlap, so that a word always has its neighbours on both sides.
        """
        if not len(self.word):
            return np.empty((0, len(field.languages)))
        score = np.add.reduceat(field.weights[self.buckets], self.at, axis=0)
        score = np.exp(score - score.max(1, keepdims=True))
        n, k = int(self.chain[-1]) + 1, len(field.languages)
        shift = CONTEXT if pairs is None else 0
        word, step, chain = self._overlapping() if shift else (np.arange(len(self.word)), self.step, self.chain)
        length = CHAIN + 2 * shift
        emit = np.ones((length, n, k))
        emit[step, chain] = score[self.word[word]]
        size = np.zeros(n, np.int64)
        np.maximum.at(size, chain, step + 1)
        steps = np.exp(field.steps)
        ahead = np.empty_like(emit)
        ahead[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for i in range(1, length):
            ahead[i] = ahead[i - 1] @ steps * emit[i]
            if i == shift:
                ahead[i][self.opening] = emit[i][self.opening]  # a text's first word follows nothing
            ahead[i] /= ahead[i].sum(1, keepdims=True)
        back = np.ones((n, k))
        for i in range(length - 1, -1, -1):
            if i < length - 1:
                after = emit[i + 1] * back
                if pairs is not None:
                    live = size > i + 1
                    both = ahead[i][live][:, :, None] * steps * after[live][:, None, :]
                    pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
                back = after @ steps.T
                back[size <= i + 1] = 1.0
                back /= back.sum(1, keepdims=True)
            ahead[i] *= back
            ahead[i] /= ahead[i].sum(1, keepdims=True)
        return ahead[self.step + shift, self.chain]


def learn(texts: pa.Array, languages: list[str]) -> Field:
    """Fit the field to texts whose words all count as the text's language, by gradient steps."""
    names = sorted(set(languages))
    k = len(names)
    read = Read(W.texts(texts, lower=True))
    truth = np.repeat(np.array([names.index(x) for x in languages]), np.diff(read.first))
    sizes = np.diff(np.append(read.at, len(read.buckets)))
    owner = np.repeat(np.arange(len(sizes)), sizes)

    def by_bucket(values: np.ndarray) -> np.ndarray:
        """Sum a value per word and language over the words of each bucket."""
        return np.column_stack([np.bincount(read.buckets, np.bincount(read.word, values[:, j], len(sizes))[owner], BUCKETS)
                                for j in range(k)])

    real = np.eye(k)[truth]
    seen = by_bucket(real)
    share = np.log((seen + 0.5) / (seen.sum(0) + 1))
    field = Field(names, (share - share.mean(1, keepdims=True)) * (seen.sum(1, keepdims=True) > 1) / 8,
                  np.eye(k) * 2.0)
    inside = read.step > 0
    real_steps = np.bincount(truth[inside] * k + truth[inside], minlength=k * k).reshape(k, k)
    past = np.full(field.weights.shape, 1e-3)
    for _ in range(ROUNDS):
        pairs = np.zeros((k, k))
        slope = by_bucket(real - read.chances(field, pairs)) - 0.1 * field.weights
        past += slope ** 2
        field.weights = field.weights + RATE * slope / np.sqrt(past)
        field.steps = np.clip(field.steps + RATE * (real_steps - pairs) / max(1, inside.sum()), -4, 4)
    return field


def train(labelled: DataFrame, per_language: int = LABELLED_PER_LANGUAGE) -> Field | None:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` rows of each language, chosen by hash."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    chosen = top_k_per_group(rows.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")],
                             per_language, ["doc_id"])
    sample = rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").orderBy("doc_id").toArrow()
    return learn(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if sample.num_rows else None


def recognise(batches: Iterator[pa.RecordBatch], f: Field | None) -> Iterator[pa.RecordBatch]:
    """Language, its share and the shares of all languages for every ``text``, beside its ``doc_id``."""
    for batch in W.chunks(batches, limit=CHUNK_BYTES):
        rows = []
        if f is not None:
            read = Read(W.texts(batch.column("text"), lower=True))
            total = np.vstack([np.zeros(len(f.languages)), np.cumsum(read.chances(f), 0)])
            shares = (total[read.first[1:]] - total[read.first[:-1]]) / np.maximum(np.diff(read.first), 1)[:, None]
        for i, text in enumerate(batch.column("text").to_pylist()):
            if f is None or not text or not _LETTER.search(text) or not shares[i].any():
                rows.append(("und", 0.0, {}))
            else:
                best = int(shares[i].argmax())
                rows.append((f.languages[best], min(1.0, float(shares[i, best])), dict(zip(f.languages, shares[i].tolist()))))
        names, scores, parts = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array([list(p.items()) for p in parts], pa.map_(pa.string(), pa.float64()))],
            names=["doc_id", "lang_pred", "score", "shares"])


def identify(docs: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id, lang_pred, score`` and ``shares``, the mean chance of each language over the document's words.

    ``score`` is the share of the predicted language. A text that is null or has no letter gets ``und`` and
    score 0, as does every text when there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: recognise(batches, shared.value),
        "doc_id long, lang_pred string, score double, shares map<string, double>")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that the field never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document of the ``documents`` table, learned from the documents that are not held out."""
    docs = read_table(spark, base, "documents")
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
