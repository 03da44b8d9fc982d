"""Quality filter by importance resampling.

Target text, all raw text and each labelled kind of unwanted text get a generative model over hashed n-grams: words,
the letters they begin with, and runs of word shapes (capitals, trailing symbols, digits, repeats). A document's
importance is the ratio of the target model to the likeliest of the others. The raw model learns from every document,
so it also finds unwanted text of a kind that nobody labelled: its n-grams are common in the raw text and missing in
the target. A sample without replacement in proportion to these weights is the top k of the log weights after adding
Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.llm.near_duplicates import shingle_sets
from relspark.operators.sampling import take_smallest
from relspark.session import cut
from relspark.sources.tables import read_table

LABELLED_ROWS = 20_000
SHAPE_RUN = 4
LEAST_EVIDENCE = 30.0
LEAST_LOG_RATIO = 4.5
LEAST_RAW_LOG_RATIO = 3.0
RAW_BUCKETS = 1 << 20
ROW_BUCKETS = 16
TASK_PARTITIONS = 16
CHUNK_BYTES = 1 << 19  # finding the n-grams of a text takes about a hundred times its size
PREFIXES = (4, 5, 6)
COPY_SAMPLES = 4

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_SENTENCE = np.zeros(256, bool)
_SENTENCE[list(b".,;:?!'\")")] = True
# Capitals, small letters and digits are summed in three fields of 21 bits of one number.
_CLASSES = np.zeros(256, np.uint64)
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58] = 1, 1 << 21, 1 << 42


def ngrams(t: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams with the number of their text: words, their beginnings, and runs of word shapes."""
    w = W.split(t)
    if not len(w.starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ends = w.ends.copy()
    while len(more := np.flatnonzero(_PUNCTUATION[t.data[ends - 1]] & (ends - 1 > w.starts))):
        ends[more] -= 1
    low = W.LOWER[t.data]
    words, owner = W.hash_spans(low, w.starts, ends), w.owners()
    last = t.data[w.ends - 1]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CLASSES[t.data])])
    classes = total[w.ends] - total[w.starts]
    upper, lower, digit = (classes >> np.uint64(shift) & np.uint64((1 << 21) - 1) for shift in (0, 21, 42))
    repeat = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])])
    shape = ((upper > 1) & (lower == 0)) + 2 * (_PUNCTUATION[last] & ~_SENTENCE[last]) + 4 * repeat + 8 * (digit > 0)
    runs = W.phrases(shape.astype(np.uint64) + np.uint64(1), SHAPE_RUN)
    inside = owner[:len(runs)] == owner[SHAPE_RUN - 1:] if len(runs) else np.empty(0, bool)
    grams, owners = [words, runs[inside]], [owner, owner[:len(runs)][inside]]
    for size in PREFIXES:
        long = np.flatnonzero(ends - w.starts > size)
        grams.append(W.hash_spans(low, w.starts[long], w.starts[long] + size))
        owners.append(owner[long])
    return np.concatenate(grams), np.concatenate(owners)


def _least_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few MinHash samples of each text's shingles; near copies share most of them."""
    for batch in W.chunks(batches, limit=CHUNK_BYTES):
        sets = shingle_sets(W.texts(batch.column("text"), lower=True))
        least = [[int(W.mix(s + np.uint64(i)).min() >> np.uint64(1)) if len(s) else None for s in sets]
                 for i in range(COPY_SAMPLES)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(m, pa.int64()) for m in least]],
                                         names=["doc_id", *[f"m{i}" for i in range(COPY_SAMPLES)]])


def without_copies(examples: DataFrame) -> DataFrame:
    """One example of each group of near copies, so that a text copied often doesn't count as many."""
    one = cut(examples.select("doc_id", "text").mapInArrow(
        _least_hashes, "doc_id long, " + ", ".join(f"m{i} long" for i in range(COPY_SAMPLES))))
    for i in range(COPY_SAMPLES):
        one = one.groupBy(f"m{i}").agg(F.min(F.struct("doc_id", *[f"m{j}" for j in range(COPY_SAMPLES)])).alias("x")).select("x.*")
    return examples.join(one.select("doc_id"), "doc_id", "left_semi")


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents of each kind that hold each n-gram, by chunk."""
    for batch in W.chunks(batches, limit=CHUNK_BYTES):
        hashes, owner = ngrams(W.texts(batch.column("text")))
        kind = batch.column("kind").to_numpy(zero_copy_only=False)
        once = np.unique(np.rec.fromarrays([hashes, owner]))
        pairs, n = np.unique(np.rec.fromarrays([once.f0, kind[once.f1]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.f0.view(np.int64)), pa.array(pairs.f1.astype(np.int32)),
                                          pa.array(n)], names=["gram", "kind", "n"])


def _clear_ratio(a: Column, b: Column, target: int, other: int, least: float) -> Column:
    """Log ratio of an n-gram in ``a`` of ``target`` and ``b`` of ``other`` documents; 0 unless it is clear.

    It is clear with a log ratio of at least ``least`` and enough evidence, so words that a small sample happens to
    hold on one side only don't add up over a long text.
    """
    ratio = F.log((a + 0.5) / (target + 1)) - F.log((b + 0.5) / (other + 1))
    even = (a + b) / max(1, target + other)
    part = lambda n, of: F.when(n > 0, n * F.log(n / (even * max(1, of)))).otherwise(0)
    return F.when((F.abs(ratio) >= least) & (2 * (part(a, target) + part(b, other)) >= LEAST_EVIDENCE), ratio).otherwise(0.0)


def log_ratios(examples: DataFrame, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that tell target text from an unwanted kind, sorted, and their log ratios per kind.

    ``examples`` holds ``text`` and ``kind``: 0 for target text, 1 to ``kinds`` for the unwanted ones. An n-gram
    counts once per document and stays in a model only with a clear ratio.
    """
    examples = cut(examples.select("text", "kind"))
    size = {r["kind"]: r["count"] for r in examples.groupBy("kind").count().collect()}
    counts = examples.mapInArrow(_documents_with, "gram long, kind int, n long").groupBy("gram").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(kinds + 1)])
    parts = [_clear_ratio(F.col("n0"), F.col(f"n{k}"), size[0], size[k], LEAST_LOG_RATIO)
             for k in range(1, kinds + 1) if size.get(0) and size.get(k)]
    if not parts:
        return np.empty(0, np.uint64), np.empty((0, 1))
    names = [f"r{i}" for i in range(len(parts))]
    rows = counts.select("gram", *[r.alias(n) for n, r in zip(names, parts)]).where(
        " or ".join(f"{n} != 0" for n in names)).toArrow()
    grams = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.column_stack([rows[n].to_numpy() for n in names])[order]


def _buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of n-grams in two tables; two n-grams hardly ever share both."""
    low = np.uint64(RAW_BUCKETS - 1)
    return (hashes & low).astype(np.int64), (hashes >> np.uint64(32) & low).astype(np.int64) + RAW_BUCKETS


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of a task's texts that hold an n-gram of each bucket, ``ROW_BUCKETS`` buckets a row."""
    counts = np.zeros(2 * RAW_BUCKETS, np.int64)
    for batch in W.chunks(batches, limit=CHUNK_BYTES, rows=1 << 16):
        hashes, owner = ngrams(W.texts(batch.column("text")))
        by_text = np.argsort(owner.astype(np.uint16), kind="stable")
        first = np.searchsorted(owner[by_text], np.arange(batch.num_rows + 1))
        for places in _buckets(hashes[by_text]):
            for start, end in zip(first, first[1:]):
                counts[places[start:end]] += 1  # a repeated place counts once
    table = counts.reshape(-1, ROW_BUCKETS)
    used = np.flatnonzero(table.any(1))
    for start in range(0, len(used), 1 << 13):
        part = used[start:start + (1 << 13)]
        yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, table[part].T.copy())],
                                         names=["row", *[f"n{i}" for i in range(ROW_BUCKETS)]])


def bucket_counts(docs: DataFrame) -> DataFrame:
    """How many texts hold an n-gram of each bucket: ``place, n``.

    A task's counts fill a table of fixed size, so each task reads several partitions to shuffle fewer of them.
    """
    texts = docs.select("text")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-texts.rdd.getNumPartitions() // TASK_PARTITIONS))
    names = [f"n{i}" for i in range(ROW_BUCKETS)]
    return (texts.coalesce(tasks).mapInArrow(_count_buckets, "row long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names])
            .select("row", F.posexplode(F.array(*names)).alias("i", "n"))
            .select((F.col("row") * ROW_BUCKETS + F.col("i")).alias("place"), "n"))


def raw_log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of ``target`` texts to all ``docs`` for every bucket of n-grams; 0 where it isn't clear.

    Copies count on both sides alike.
    """
    ratios = np.zeros(2 * RAW_BUCKETS, np.float32)
    n_target = target.count()
    if n_target:
        held = bucket_counts(target).withColumnRenamed("n", "held")
        ratio = _clear_ratio(F.coalesce("held", F.lit(0)), F.col("n"), n_target, docs.count(), LEAST_RAW_LOG_RATIO)
        clear = (bucket_counts(docs).join(held.hint("merge"), "place", "left").select("place", ratio.alias("r"))
                 .where("r != 0").toArrow())
        ratios[clear["place"].to_numpy()] = clear["r"].to_numpy()
    return ratios


def log_weights(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], raw: np.ndarray) -> DataFrame:
    """``doc_id`` and the ``log_weight`` of every whole text: target against the likeliest of raw and unwanted text."""
    shared = docs.sparkSession.sparkContext.broadcast((*model, raw))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, ratios, raw = shared.value
        for batch in W.chunks(batches, limit=CHUNK_BYTES):
            hashes, owner = ngrams(W.texts(batch.column("text")))
            total = np.zeros((batch.num_rows, ratios.shape[1] + 1))
            if len(grams):
                at = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
                hit = np.flatnonzero(grams[at] == hashes)
                once = np.unique(owner[hit] * len(grams) + at[hit])
                np.add.at(total[:, :-1], once // len(grams), ratios[once % len(grams)])
            one, two = (raw[places] for places in _buckets(hashes))
            hit = np.flatnonzero((one != 0) & (two != 0))
            once = hit[np.unique(np.rec.fromarrays([owner[hit], hashes[hit]]), return_index=True)[1]]
            np.add.at(total[:, -1], owner[once], np.where(np.abs(one) < np.abs(two), one, two)[once])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total.min(1))], names=["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, log_weight double")


def resample(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_ROWS, seed: int = 11) -> DataFrame:
    """The sampled documents as ``doc_id, log_weight, sample_key``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id, quality, toxic`` (0 or 1). Target text is
    of quality 1 and not toxic; the unwanted kinds are low quality and toxic text. Their models learn from at most
    ``labelled`` labelled rows, the raw model from all documents. The sample is as large as the number of documents
    that are likelier target text than not; ``seed`` fixes it. Null and blank texts have no n-grams and weigh as much as target text. Without
    target labels all weights are equal and every document is kept.
    """
    kind = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    chosen = (labels.select("doc_id", kind.alias("kind")).where("kind is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    labelled_docs = cut(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    model = log_ratios(without_copies(labelled_docs), 2)
    raw = raw_log_ratios(docs, labelled_docs.where("kind = 0"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    scored = cut(log_weights(docs, model, raw)
                 .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))))
    likely = scored.where(F.col("log_weight") > -LEAST_RAW_LOG_RATIO).count()
    return take_smallest(scored, ((F.lit(1e5) - F.col("sample_key")) * (1 << 40)).cast("long"), likely, ["doc_id"])


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents kept by resampling the whole ``documents`` table towards clean text of good quality."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
