"""Draws the documents that resemble a target collection most, by importance resampling over word runs.

Every run of 1 to ``longest`` words falls into a bucket by its CRC-32. What a bucket is worth is the logarithm of
how much more often the target collection uses it than all documents do. A document's weight is the sum over its
runs; Gumbel noise from a hash of its id turns the highest weights into a sample without replacement.

Words are found with Arrow's own kernels: lower-casing, splitting at separators, flattening and coding as a
dictionary. Each distinct word is hashed once per chunk. A longer run is a pair of codes, the run without its last
word and that word, and continues the CRC of the shorter run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.words import chunks
from relspark.operators.ordering import number_rows
from relspark.session import cut
from relspark.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_runs(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bucket, text number)`` of all runs of 1 to ``longest`` words, and the number of words of every text."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(column), SEPARATORS)
    owner, words = pc.list_parent_indices(pieces), pc.list_flatten(pieces)
    solid = pc.greater(pc.binary_length(words), 0)
    owner = owner.filter(solid).to_numpy(zero_copy_only=False)
    coded = words.filter(solid).dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    n_words = np.bincount(owner, minlength=len(column))
    crc = np.array([zlib.crc32(name) for name in names], np.int64)
    run, found = word, [(crc[word] % buckets, owner)]
    for size in range(2, longest + 1):
        last = word[size - 1:]
        pairs, run = np.unique(run[:-1] * len(names) + last, return_inverse=True)
        crc = np.array([zlib.crc32(b" " + names[p % len(names)], int(crc[p // len(names)])) for p in pairs.tolist()],
                       np.int64)
        inside = owner[:len(run)] == owner[size - 1:]
        found.append((crc[run[inside]] % buckets, owner[:len(run)][inside]))
    bucket, owners = (np.concatenate(part) for part in zip(*found))
    return bucket, owners, n_words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all ``text`` values fall into each bucket; the driver reads one number per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in chunks(batches):
            total += np.bincount(word_runs(batch.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select("text").mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target to raw frequency, rounded down, for every bucket."""
    n, all_target, all_raw = len(raw), float(target.sum()), float(raw.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_raw + n) / ((s + 1.0) * (all_target + n))))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = shared.value
        for batch in chunks(batches):
            bucket, owner, n_words = word_runs(batch.column("text"), longest, len(worth))
            n = batch.num_rows
            weight = np.bincount(owner, weights=worth[bucket], minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_words, np.bincount(owner, minlength=n), weight))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` of documents drawn for their likeness to ``target``; returns every document.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns play no part. Returns
    ``doc_id, n_features, weight, score, rank``, all whole numbers, one row per input row. ``rank`` counts the drawn
    documents from 1 by falling score, ties to the smaller id, and is null for the others. Only documents of at least
    ``least_words`` words can be drawn. Null and empty texts have no features and weight 0. Repeated rows are drawn
    one by one. An empty ``target`` makes rare buckets worth more than common ones; empty ``docs`` give no rows.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = cut(document_weights(docs, gains, longest)
                 .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
                 .withColumn("able", F.col("n_words") >= least_words))
    drawn = scored.where("able").count() * percent // 100
    ranked = number_rows(scored, [F.desc("able"), F.desc("score"), F.asc("doc_id")], out="place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the ``documents`` table, drawn by single words for its likeness to the ``benchmark`` texts."""
    return draw_like(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), longest=1)
