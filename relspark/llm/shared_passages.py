"""Removing passages that already stand in an earlier document.

Every window of 50 words is judged by its first document. Comparing all windows with all documents would
square the work, so windows first meet by an anchor: the smallest hash among their 25-word phrases, which equal
windows share. Only windows whose anchor stands in several documents go on. They are dealt by anchor to shards.
Each shard compresses its windows, as strings of phrases, into a full-text index, and streams the documents'
windows through it by backward search (see ``phrase_index``).

A passage that very many documents share is thinned out before the shuffle: of equal windows in one chunk of
texts only that of the smallest document is sent on, since the others are repeats already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.llm.phrase_index import PhraseIndex
from relspark.session import cut
from relspark.sources.tables import read_table

WINDOW = 50
PHRASE = 25
SHARD_ANCHORS = 40_000
_PASSAGES = "shard long, doc_id long, start long, stop long, first array<long>, second array<long>"


def windows(t: W.Texts) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, phrase hashes, and the places of all windows with the anchor of each."""
    w = W.split(t)
    phrase = W.phrases(W.hash_spans(t.data, w.starts, w.ends), PHRASE)
    n = len(phrase) - PHRASE
    if n <= 0:
        return w, phrase, np.empty(0, np.int64), np.empty(0, np.uint64)
    least, reach = phrase, 1
    while 2 * reach <= PHRASE + 1:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    rest = PHRASE + 1 - reach
    anchor = np.minimum(least[:n], least[rest:rest + n])
    owner = w.owners()
    place = np.flatnonzero(owner[:n] == owner[WINDOW - 1:WINDOW - 1 + n])
    return w, phrase, place, anchor[place]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.chunks(batches):
        w, _, place, anchor = windows(W.texts(batch.column("text")))
        owner = w.owners()[place]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])[:len(anchor)]
        yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), batch.column("doc_id").take(pa.array(owner[new]))],
                                         names=["anchor", "doc_id"])


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs begin in which the first column rises by one and the others stay the same."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    breaks = np.diff(columns[0]) != 1
    for c in columns[1:]:
        breaks |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(breaks) + 1])


def _passages(shards: int):
    """Windows with shared anchors as runs of one anchor; those known to be repeats as plain ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, limit=4 * W.CHUNK_BYTES):
            w, phrase, place, anchor = windows(W.texts(batch.column("text")))
            row = w.owners()[place]
            shared = batch.column("anchors")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(shared.offsets.to_numpy()))
            wanted = W.mix(shared.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
            keep = np.isin(W.mix(anchor) + row.astype(np.uint64), wanted)
            place, anchor, row = place[keep], anchor[keep], row[keep]
            doc = batch.column("doc_id").to_numpy()[row]
            first, second = phrase[place], phrase[place + PHRASE]
            _, which = np.unique(W.mix(first) ^ second, return_inverse=True)
            least = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, which, doc)
            repeat = doc > least[which]
            start = place - w.first[row]
            for known in (True, False):
                at = np.flatnonzero(repeat == known)
                begin = _runs(start[at], doc[at], *([] if known else [anchor[at]]))
                size = np.diff(np.append(begin, len(at)))
                head = at[begin]
                lists = [pa.ListArray.from_arrays(
                    pa.array((np.zeros(len(begin) + 1) if known else np.append(begin, len(at))).astype(np.int32)),
                    pa.array((x[:0] if known else x[at]).view(np.int64))) for x in (first, second)]
                shard = (W.mix(anchor[head]) % np.uint64(shards)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard if not known else doc[head] % shards), pa.array(doc[head]), pa.array(start[head]),
                     pa.array(start[head] + size), *lists], names=["shard", "doc_id", "start", "stop", "first", "second"])
    return run


def _search(shard: pa.Table) -> pa.Table:
    """Ranges of window starts, by document, that a smaller document holds too."""
    shard = shard.combine_chunks()
    doc, start = shard["doc_id"].to_numpy(), shard["start"].to_numpy()
    column = lambda name: shard[name].chunk(0)
    size = np.diff(column("first").offsets.to_numpy())
    known = np.flatnonzero(size == 0)
    strings = np.column_stack([column(c).flatten().to_numpy() for c in ("first", "second")])
    out_doc, out_start, out_stop = doc[known], start[known], shard["stop"].to_numpy()[known]
    if len(strings):
        owner = np.repeat(doc, size)
        place = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(len(strings))
        least = PhraseIndex(strings, owner).smallest_owner(strings, np.iinfo(np.int64).max)
        hit = np.flatnonzero(least < owner)
        begin = _runs(place[hit], owner[hit])
        head = hit[begin]
        out_doc = np.concatenate([out_doc, owner[head]])
        out_start = np.concatenate([out_start, place[head]])
        out_stop = np.concatenate([out_stop, place[head] + np.diff(np.append(begin, len(hit)))])
    return pa.table({"doc_id": out_doc, "start": out_start, "stop": out_stop})


def _remove(keep_layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = (text or "").encode().split()
                if not ranges:
                    rows.append((len(words), 0, text if keep_layout else b" ".join(words).decode()))
                    continue
                gone = np.zeros(len(words) + 1, np.int64)
                for r in ranges:
                    gone[r["start"]] += 1
                    gone[r["stop"] + WINDOW - 1] -= 1
                kept = [w for w, covered in zip(words, np.cumsum(gone).tolist()) if not covered]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def without_repeats(docs: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Every document without the words of windows that also start in a document with a smaller ``doc_id``.

    ``docs`` needs a unique ``doc_id`` and ``text``. Returns ``doc_id, n_words, n_removed`` and ``kept``, the
    remaining words joined by one space. All windows are judged on the input. A null text has no words; texts
    of fewer than 50 words lose none. With ``keep_layout``, texts that lose no word stay as they are.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    anchors = cut(docs.mapInArrow(_anchors, "anchor long, doc_id long"))
    shared = cut(anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                 .where("a < b").select("anchor"))
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, anchors.count() // SHARD_ANCHORS + 1)
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    passages = docs.join(wanted, "doc_id").select("doc_id", "text", "anchors").mapInArrow(_passages(shards), _PASSAGES)
    repeats = (passages.groupBy("shard").applyInArrow(_search, "doc_id long, start long, stop long")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))
    return (docs.join(repeats, "doc_id", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_remove(keep_layout), "doc_id long, n_words long, n_removed long, kept string"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from each document of the ``documents`` table, and the digest of those that stay."""
    return without_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
