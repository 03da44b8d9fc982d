"""Scoring texts with a context-tree weighting model over the bytes of their words.

A text is a row of tokens: its lower-case words and one end. The tree spells every word with one space after it, and
the end as a byte that UTF-8 never uses. A token's chance is the even mix of the tree's and of its frequency in the
training text, where all words that it never holds count as one. So a new word costs no more than there, but for the
mix, and a known one gains from its context.

Each byte is eight binary decisions. A node of the tree stands for the decisions so far and the last 0 to
``DEPTH`` bytes, and holds a Krichevsky-Trofimov estimate. Bottom-up weighting tells how far each node is to be
trusted against its longer contexts; scoring mixes the estimates of all depths by these weights.

Counts come from the whole training text, and all of them stay in the tree. Its deeper levels are built in
shards, each with all nodes below some contexts of ``SHARD_DEPTH`` bytes; only the levels above these, which
don't grow with the text, are sent to every task, and the prices of the ``CACHED_GRAMS`` most frequent n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.session import cut
from relspark.sources.tables import read_table

DEPTH = 5
SHARD_DEPTH = 3
SHARD_GRAMS = 250_000
CACHED_GRAMS = 4_000_000
FREQUENT_WORDS = 500_000
HELD_COUNTS = 2_000_000
END = 0xFF
CHUNK_BYTES = 2 << 20

_KEEP = np.uint64((1 << 64) - (1 << 8 * (7 - DEPTH)))


def grams(t: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its ``DEPTH`` predecessors, and where each text's begin.

    The byte itself is the highest of the number, its nearest predecessor the next. An end byte follows each
    text, and end bytes stand in for the predecessors of its start.
    """
    n = len(t.offsets) - 1
    size = np.diff(t.offsets)
    first = np.arange(n) * 8 + t.offsets[:-1] + 7
    row = np.full(len(t.data) + 8 * n, END, np.uint8)
    row[np.arange(len(t.data)) + np.repeat(8 * np.arange(n) + 7, size)] = t.data
    eight = np.ndarray(max(0, len(row) - 7), "<u8", buffer=row, strides=(1,))
    # A window that ends in the seven bytes before a text predicts nothing.
    at = np.arange(len(t.data) + n) + np.repeat(first - 7 - (t.offsets[:-1] + np.arange(n)), size + 1)
    return eight[at] & _KEEP, t.offsets[:-1] + np.arange(n)


def spelled(t: W.Texts, w: W.Words) -> tuple[W.Texts, np.ndarray]:
    """The texts with one space after each word and no others, and where each token's grams begin."""
    size, before = w.ends - w.starts, np.arange(len(w.starts))
    data = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    data[np.arange(len(data) - len(size)) + np.repeat(before, size)] = t.data[~W.SPACE[t.data]]
    offsets = np.concatenate([[0], np.cumsum(size + 1)])[w.first]
    lengths = np.insert(size + 1, w.first[1:], 1)
    return W.Texts(data, offsets), np.cumsum(lengths) - lengths


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series after eight steps up."""
    shift = np.ones_like(x)
    for i in range(8):
        shift *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(shift)


def _contexts(depth: int) -> np.uint64:
    """Mask of the ``depth`` nearest bytes of context and the decisions so far in a node's key."""
    return np.uint64((1 << 64) - (1 << 8 * (8 - depth)) | 0xFF)


def _node(gram: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """Key of the node that decides bit ``bit`` of the gram's byte after ``depth`` bytes of context."""
    decided = np.uint64(1 << bit) | gram >> np.uint64(64 - bit) if bit else np.uint64(1)
    return gram << np.uint64(8) & _contexts(depth) | decided


def _bit(gram: np.ndarray, bit: int) -> np.ndarray:
    return (gram >> np.uint64(63 - bit) & np.uint64(1)).astype(np.int64)


#: Per depth the nodes: sorted keys, chance of a one, trust.
Levels = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class ContextTree:
    levels: Levels

    def prices(self, gram: np.ndarray) -> np.ndarray:
        """The log10 chance of each gram's byte after its context."""
        total = np.zeros(len(gram))
        for bit in range(8):
            one, seen = np.full(len(gram), 0.5), np.zeros(len(gram), bool)
            for depth in range(DEPTH, -1, -1):
                keys, ones, trust = self.levels[depth]
                if not len(keys):
                    continue
                wanted = _node(gram, depth, bit)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                there = keys[at] == wanted
                share = np.where(seen, trust[at], 1.0)
                one = np.where(there, share * ones[at] + (1 - share) * one, one)
                seen |= there
            total += np.log10(np.where(_bit(gram, bit) == 1, one, 1 - one))
        return total


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sorted distinct keys and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _weighted(nodes: tuple[np.ndarray, ...], deepest: int, highest: int) -> tuple[Levels, tuple[np.ndarray, ...]]:
    """The levels from ``deepest`` up to ``highest``, and the nodes of the level above, not yet weighted.

    ``nodes`` are keys at ``deepest``, how often a one and a zero followed, and the log chance that the longer
    contexts give to all of these.
    """
    levels = {}
    for depth in range(deepest, highest - 1, -1):
        keys, one, zero, below = _summed(*nodes)
        total = alone = _log_gamma(one + 0.5) + _log_gamma(zero + 0.5) - np.log(np.pi) - _log_gamma(one + zero + 1)
        if depth < DEPTH:
            total = np.logaddexp(alone, below) - np.log(2)
        trust = np.exp(alone - np.log(2) - total) if depth < DEPTH else np.ones(len(keys))
        levels[depth] = keys, ((one + 0.5) / (one + zero + 1)).astype(np.float32), trust.astype(np.float32)
        nodes = keys & _contexts(max(0, depth - 1)), one, zero, total
    return levels, _summed(*nodes)


def _leaves(gram: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The deepest nodes of distinct grams, from how often each occurs."""
    ones = np.concatenate([counts * _bit(gram, bit) for bit in range(8)]).astype(np.float64)
    keys = np.concatenate([_node(gram, DEPTH, bit) for bit in range(8)])
    return keys, ones, np.tile(counts, 8) - ones, np.zeros(len(keys))


def grow(gram: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Build the whole tree from distinct grams and how often each occurs."""
    return ContextTree(_weighted(_leaves(gram, counts), DEPTH, 0)[0])


def _sharded(rows: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to the items and numbers of each shard; ``rows`` hold ``item`` and ``n``."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("item").to_numpy().view(np.uint64), b.column("n").to_numpy()) for b in batches if b.num_rows]
        if parts:
            found = run(*(np.concatenate(c) for c in zip(*parts)))
            columns = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in found]
            for batch in pa.table(columns, names=[c.split()[0] for c in schema.split(", ")]).to_batches(1 << 16):
                yield batch

    context = F.shiftrightunsigned("item", 56 - 8 * SHARD_DEPTH).bitwiseAND((1 << 8 * SHARD_DEPTH) - 1)
    return rows.repartition(rows.count() // SHARD_GRAMS + 1, context).select("item", "n").mapInArrow(whole, schema)


def _top(counts: DataFrame) -> Levels:
    """The levels above the shards."""
    above = lambda gram, n: _weighted(_leaves(gram, n), DEPTH, SHARD_DEPTH)[1]
    rows = (_sharded(counts, above, "node long, one double, zero double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("one", "zero", "below")]).toArrow())
    node, *sums = (c.to_numpy() for c in rows.columns)
    return _weighted((node.view(np.uint64), *sums), SHARD_DEPTH - 1, 0)[0]


def _priced(rows: DataFrame, top: Broadcast, least: int) -> DataFrame:
    """``item, price``: the log10 chance of grams that occur ``least`` times or more, or of those that never do.

    ``rows`` holds all grams of the training text with their numbers, and for ``least`` 0 others with 0.
    """

    def run(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = n > 0
        wanted = np.sort(gram[n >= least if least else ~known])
        if not len(wanted):
            return wanted, np.empty(0)
        levels = _weighted(_leaves(gram[known], n[known]), DEPTH, SHARD_DEPTH)[0]
        return wanted, ContextTree(top.value | levels).prices(wanted)

    return _sharded(rows, run, "item long, price double")


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _counted(docs: DataFrame, items) -> DataFrame:
    """``item long, n long``: how often each number that ``items`` finds occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], names=["item", "n"])
        for batch in W.chunks(batches, limit=CHUNK_BYTES):
            held = [_merged([*held, np.unique(items(batch.column("text")), return_counts=True)])]
            if len(held[0][0]) > HELD_COUNTS:
                yield flush()
                held = []
        if held:
            yield flush()

    return docs.select("text").mapInArrow(run, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))


def _spelled_grams(column: pa.Array) -> np.ndarray:
    t = W.texts(column, lower=True)
    return grams(spelled(t, W.split(t))[0])[0]


def _words(column: pa.Array) -> np.ndarray:
    t = W.texts(column, lower=True)
    w = W.split(t)
    return W.hash_spans(t.data, w.starts, w.ends)


def _least(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` items reach."""
    sizes = {r["p"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).cast("int").alias("p")).count().collect()}
    power, total = max(sizes, default=0) + 1, 0
    while power > 0 and total + sizes.get(power - 1, 0) <= most:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power


def _lookup(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Items in order with their values, from a table of two columns."""
    items, values = (c.to_numpy() for c in rows.toArrow().columns)
    order = np.argsort(items.view(np.uint64))
    return items.view(np.uint64)[order], values[order]


def _found(items: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted item stands among the sorted ones, and whether it does."""
    at = np.minimum(np.searchsorted(items, wanted), max(0, len(items) - 1))
    return at, items[at] == wanted if len(items) else np.zeros(len(wanted), bool)


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """One list per row of the values it owns; ``owner`` is in order."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def mixed(tree: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The log10 of the mean of two chances given as log10."""
    return np.maximum(tree, words) + np.log10((1 + 10.0 ** -np.abs(tree - words)) / 2)


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text's tokens under the model, beside that of an add-one word model.

    Both tables need ``text``, ``docs`` also ``doc_id``. Returns ``doc_id, n_tokens, n_known, train_tokens,
    base_score, score``. Tokens are lower-case words and one end per text; both models take all words that the
    training text never holds for one. A null text counts as empty.
    """
    spark = docs.sparkSession
    counts = cut(_counted(training, _spelled_grams))
    top = spark.sparkContext.broadcast(_top(counts))
    cached = spark.sparkContext.broadcast(_lookup(_priced(counts, top, _least(counts, CACHED_GRAMS))))
    vocabulary = cut(_counted(training, _words))
    ends = training.count()
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    all_log = float(np.log10(tokens + distinct + 1))
    least = _least(vocabulary, FREQUENT_WORDS)
    frequent = spark.sparkContext.broadcast(_lookup(vocabulary.where(F.col("n") >= least)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (items, counts), (known, prices) = frequent.value, cached.value
        for batch in W.chunks(batches, limit=CHUNK_BYTES):
            rows = batch.num_rows
            t = W.texts(batch.column("text"), lower=True)
            w = W.split(t)
            text, first = spelled(t, w)
            kinds, which = np.unique(grams(text)[0], return_inverse=True)
            at, there = _found(known, kinds)
            price = np.zeros(len(kinds))
            price[there] = prices[at[there]]
            tree = np.add.reduceat(price[which], first)
            left = np.flatnonzero(~there[which])
            left_token, left = np.searchsorted(first, left, "right") - 1, kinds[which[left]]

            h = W.hash_spans(t.data, w.starts, w.ends)
            at, there = _found(items, h)
            n = np.zeros(len(h), np.int64)
            n[there] = counts[at[there]]
            n, word = np.insert(n, w.first[1:], ends), np.insert(h, w.first[1:], 0)
            rare = np.insert(~there, w.first[1:], False)
            owner = np.repeat(np.arange(rows), np.diff(w.first) + 1)
            # Tokens with a rare word or gram are priced later, when these have been looked up.
            later = rare.copy()
            later[left_token] = True
            done, later = np.flatnonzero(~later), np.flatnonzero(later)
            logs = np.log10(n[done] + 1.0)
            total = lambda values: pa.array(np.bincount(owner[done], values, rows).astype(float))
            open_ = pa.StructArray.from_arrays(
                [pa.array(word[later].view(np.int64), mask=~rare[later]), pa.array(n[later]), pa.array(tree[later]),
                 _lists(pa.array(left.view(np.int64)), np.searchsorted(later, left_token), len(later))],
                names=["word", "n", "price", "grams"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(w.first) + 1), total(n[done] > 0), total(logs),
                 total(mixed(tree[done], logs - all_log)), _lists(open_, owner[later], rows)],
                names=["doc_id", "n_tokens", "n_known", "logs", "score", "open"])

    scored = cut(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known double, logs double, score double, "
             "open array<struct<word: long, n: long, price: double, grams: array<long>>>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    later = scored.select("row", F.posexplode("open").alias("i", "t")).select("row", "i", "t.*")
    others = later.select("row", "i", F.explode("grams").alias("item"))
    # Rare grams of the training text are priced like those it never holds: by their shard's tree.
    wanted = others.select("item", F.lit(0).cast("long").alias("n")).distinct()
    priced = others.join(_priced(counts.unionByName(cut(wanted)), top, 0), "item")
    rare = (later.where("word is not null").select("row", "i", F.col("word").alias("item"))
            .join(vocabulary.where(F.col("n") < least), "item"))
    part = lambda df, n, price: df.select("row", "i", n.cast("long").alias("n"), price.cast("double").alias("price"))
    none, n, price = F.lit(0), F.col("n"), F.col("price")
    whole = (part(later, n, price).unionByName(part(priced, none, price)).unionByName(part(rare, n, none))
             .groupBy("row", "i").agg(F.sum("n").alias("n"), F.sum("price").alias("price")))
    log = F.log10(n + 1)
    apart = F.abs(price - log + all_log)
    mix = F.greatest(price, log - all_log) + F.log10((1 + F.pow(F.lit(10.0), -apart)) / 2)
    late = whole.groupBy("row").agg(F.count(F.when(n > 0, 1)).alias("late_known"), F.sum(log).alias("late_logs"),
                                    F.sum(mix).alias("late_score"))
    both = lambda name: F.col(name) + F.coalesce(f"late_{name.removeprefix('n_')}", none)
    return scored.join(late, "row", "left").select(
        "doc_id", "n_tokens", both("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("logs") - F.col("n_tokens") * all_log).alias("base_score"), both("score").alias("score"))


def held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that the model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from the documents that are not held out."""
    docs = read_table(spark, base, "documents")
    return (score(docs, docs.where(~held_out(F.col("doc_id")))).withColumn("held_out", held_out(F.col("doc_id")))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
