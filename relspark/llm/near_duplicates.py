"""Groups of documents whose word shingles are nearly the same.

Each document is the set of its distinct shingles of five lower-case words. Documents with equal sets form a
class at once. Between classes, MinHash bands propose pairs, odd sketches (parity bitmaps of the MinHash
samples, compared by the population count of their exclusive or) drop the pairs that are clearly too far
apart, and the full sets of the rest decide. Linked classes are joined into components.

A band that many classes share is never paired with itself. Its members meet one member, the hub, and those that
the hub links are settled. What is still apart in such bands makes up crowds: texts that resemble each other, but
mostly too little for a link. A crowd is compared by what each member has more or less than the crowd's core. Two
members are linked exactly when these differences differ in few enough places themselves, so unless both are small
they share some, and the rarest of them lead to the few pairs worth a look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.llm.components import components
from relspark.session import cut
from relspark.sources.tables import read_table

SHINGLE = 5
SAMPLES = 800
MOST_MISSED = 1e-6
SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS
CHUNK_ROWS = 1000  # each takes up to 40 KB for its samples

_SETS = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def shingle_sets(t: W.Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text (give it lower-case texts)."""
    w = W.split(t)
    h = W.hash_spans(t.data, w.starts, w.ends)
    rolled = W.phrases(h, SHINGLE)
    out = []
    for a, b in zip(w.first, w.first[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(rolled[a:b - SHINGLE + 1]))
        elif b > a:
            out.append(W.phrases(h[a:b], b - a))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def band_rows(similarity: float) -> int:
    """The most samples a band can have while a pair of this similarity shares one, but for a chance in a million.

    Longer bands propose fewer pairs that are no links.
    """
    missed = lambda rows: (1 - similarity ** rows) ** (SAMPLES // rows)
    return max((rows for rows in range(1, SAMPLES + 1) if missed(rows) < MOST_MISSED), default=1)


def _describe(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    n_bands = SAMPLES // rows
    rng = np.random.default_rng(20240)
    salts = rng.integers(0, 2 ** 64, SAMPLES, dtype=np.uint64)
    seat = np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in W.chunks(batches, rows=CHUNK_ROWS):
        sets = shingle_sets(W.texts(batch.column("text"), lower=True))
        size = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(size)
        bands = np.zeros((len(sets), n_bands), np.uint64)
        sketch = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
        keys = np.zeros((len(sets), 2), np.uint64)
        if len(full):
            flat = np.concatenate([sets[i] for i in full])
            at = np.concatenate([[0], np.cumsum(size[full])[:-1]])
            keys[full, 0] = np.add.reduceat(W.mix(flat), at)
            keys[full, 1] = np.add.reduceat(W.mix(flat ^ salts[0]), at)
            samples = np.empty((len(full), SAMPLES), np.uint64)
            for k, salt in enumerate(salts):
                samples[:, k] = np.minimum.reduceat((flat ^ salt) * np.uint64(0xD6E8FEB86659FD93 + 2 * k), at)
            for b in range(n_bands):
                key = np.full(len(full), b, np.uint64)
                for k in range(b * rows, (b + 1) * rows):
                    key = W.mix(key * np.uint64(3) + samples[:, k])
                bands[full, b] = key
            bit = W.mix(samples + seat) % np.uint64(SKETCH_BITS)
            owner = np.repeat(full, SAMPLES)
            place = owner * SKETCH_BITS + bit.astype(np.int64).ravel()
            parity = np.bincount(place, minlength=len(sets) * SKETCH_BITS).astype(np.uint8) & 1
            sketch = np.packbits(parity.reshape(len(sets), -1), axis=1, bitorder="little").view("<u8")
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(size), pa.array(keys[:, 0].view(np.int64)),
            pa.array(keys[:, 1].view(np.int64)),
            _lists(bands.view(np.int64)), _lists(np.ascontiguousarray(sketch).view(np.int64)),
        ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(rows.ravel()))


def most_flips(similarity: float) -> int:
    """Differing sketch bits that a pair of this similarity exceeds with a chance below one in a million.

    Each MinHash sample differs with chance 1 - similarity and then flips two bits, some of them back.
    """
    miss = SAMPLES * (1 - similarity)
    flips = 2 * (miss + 5 * (miss * similarity) ** 0.5)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS)) + 4 * flips * (2 / SKETCH_BITS) ** 0.5)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in W.chunks(batches, "text_b"):
            right = shingle_sets(W.texts(batch.column("text_b"), lower=True))
            keep = []
            for i, a in enumerate(batch.column("a").to_pylist()):
                if a != hub:
                    hub, hub_set = a, shingle_sets(W.texts(batch.column("text_a").slice(i, 1), lower=True))[0]
                both = len(np.intersect1d(hub_set, right[i], assume_unique=True))
                keep.append(100 * both >= percent * (len(hub_set) + len(right[i]) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(pairs: DataFrame, reps: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    side = lambda name: reps.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"),
                                    F.col("n_shingles").alias(f"n_{name}"))
    flips = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)),
                F.lit(0))
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    near = cut(pairs.join(side("b"), "b").join(side("a"), "a")
               .where((100 * small >= percent * large) & (flips <= most_flips(percent / 100)))
               .select("a", "b"))
    text = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return (near.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(percent), "a long, b long"))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a crowd's member and its first text has."""
    first, first_set = None, None
    for batch in W.chunks(batches, "text_x"):
        sets = shingle_sets(W.texts(batch.column("text_x"), lower=True))
        out = []
        for i, crowd in enumerate(batch.column("crowd").to_pylist()):
            if crowd != first:
                first, first_set = crowd, shingle_sets(W.texts(batch.column("text_a").slice(i, 1), lower=True))[0]
            out.append(np.setxor1d(first_set, sets[i], assume_unique=True).view(np.int64))
        ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["crowd", "x", "part"]).columns, pa.array([len(s) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(ends, np.concatenate(out))], names=["crowd", "x", "part", "n", "apart"])


def _crowd_pairs(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different parts of a crowd, among them all that connect parts by links.

    ``members`` holds ``crowd`` (its smallest member), ``x`` and ``part``. Let D be a member's differences from the
    core, the shingles that over half of the crowd hold. Two members are linked when the sizes of their D, less twice
    what these share, come to at most ``allowed`` times the sizes of both texts. With a member's excess, the size of D
    less its own part of that bound, this means:

    - If two excesses sum to zero or less, the pair is linked. Then each is also linked to the member of least excess.
    - Otherwise the two share at least half the sum, so no less than the lower excess. In order of rarity, the first
      shingle they share has at least so many left from it on in both D; a pair is only proposed at such a one.
    """
    allowed = (100 - percent) / (100 + percent)
    text = lambda key, name: docs.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    raw = cut(members.join(text("x", "text_x"), "x").join(text("crowd", "text_a"), "crowd")
              .select("crowd", "x", "part", "text_x", "text_a")
              .mapInArrow(_differences, "crowd long, x long, part long, n long, apart array<long>"))
    sizes = raw.groupBy("crowd").agg(F.count(F.lit(1)).alias("size"))
    held = cut(raw.select("crowd", F.explode("apart").alias("gram")).groupBy("crowd", "gram").agg(F.count(F.lit(1)).alias("holders"))
               .join(sizes, "crowd").withColumn("common", 2 * F.col("holders") > F.col("size")))
    core = held.where("common").groupBy("crowd").agg(F.collect_list("gram").alias("core"))
    turned = F.when(F.col("core").isNull(), F.col("apart")).otherwise(
        F.concat(F.array_except("apart", "core"), F.array_except("core", "apart")))
    seen = cut(raw.join(core, "crowd", "left").select("crowd", "x", "part", turned.alias("d"), "n")
               .withColumn("excess", F.size("d") - allowed * F.col("n") - 1e-6))
    nearest = seen.groupBy("crowd").agg(F.min(F.struct("excess", "x", "part")).alias("y"))
    direct = (seen.join(nearest, "crowd").where((F.col("excess") + F.col("y.excess") <= 0) & (F.col("part") != F.col("y.part")))
              .select("x", F.col("y.x").alias("y")))
    rarity = held.select("crowd", "gram", F.when(F.col("common"), F.col("size") - F.col("holders")).otherwise(F.col("holders")).alias("rarity"))
    place = F.row_number().over(Window.partitionBy("x").orderBy(F.asc_nulls_first("rarity"), "gram"))
    # Merge joins: as a broadcast, the shingles would pass through the driver.
    grams = (seen.select("crowd", "x", "part", "excess", F.size("d").alias("n_d"), F.explode("d").alias("gram"))
             .join(rarity.where("rarity > 1").hint("merge"), ["crowd", "gram"], "left")
             .select("*", (F.col("n_d") - place + 1).alias("left")).where("rarity is not null"))
    lead = grams.where(F.col("left") >= F.greatest(F.ceil("excess"), F.lit(1))).select(
        "crowd", "gram", *[F.col(c).alias(f"{c}_y") for c in ("x", "part", "excess", "left")])
    lower = (F.col("excess_y") < F.col("excess")) | ((F.col("excess_y") == F.col("excess")) & (F.col("x_y") < F.col("x")))
    enough = 2 * F.least("left", "left_y") >= F.col("excess") + F.col("excess_y")
    sharing = (grams.join(lead.hint("merge"), ["crowd", "gram"]).where(lower & enough & (F.col("part") != F.col("part_y")))
               .select("x", F.col("x_y").alias("y")))
    return direct.union(sharing).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are not read. Two documents are
    linked when ``100 * common >= percent * united`` shingles. ``component_id`` is the smallest ``doc_id``
    reachable over links; ``kept`` marks that document. A text of fewer than five words is one shingle. A null
    or blank text has none and stands alone. An empty table gives an empty result.

    Bands and sketches each miss a pair at exactly ``percent`` with a chance below one in a million.
    """
    docs = docs.select("doc_id", "text")
    rows = band_rows(percent / 100)
    sets = cut(docs.mapInArrow(lambda batches: _describe(batches, rows), _SETS))
    classes = cut(sets.where("n_shingles > 0").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    reps = sets.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    entries = reps.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut(entries.join(hubs, "band").select("band", "rep", "hub", "n"))
    first = shared.where("rep <> hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    found = components(_links(first, reps, docs, percent))

    apart = F.coalesce("part", "rep") != F.coalesce("hub_part", "hub")
    home = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_part"))
    placed = cut(shared.where("n > 2 and rep <> hub").join(found.select(F.col("node").alias("rep"), F.col("component").alias("part")),
                                                           "rep", "left")
                 .join(home, "hub", "left").select("band", "rep", "hub", apart.alias("apart")))
    crowded = placed.join(placed.where("apart").select("band").distinct(), "band", "left_semi")
    crowds = components(crowded.select(F.col("hub").alias("a"), F.col("rep").alias("b")))
    members = (crowds.join(found.withColumnRenamed("component", "part"), "node", "left")
               .select(F.col("component").alias("crowd"), F.col("node").alias("x"), F.coalesce("part", "node").alias("part")))
    more = _links(_crowd_pairs(members, docs, percent), reps, docs, percent)
    part = found.select(F.col("node"), F.col("component").alias("part"))
    for end in ("a", "b"):
        more = more.join(part.withColumnRenamed("node", end), end, "left").select(
            F.coalesce("part", end).alias(end), "b" if end == "a" else "a")
    joined = components(more).select(F.col("node").alias("part"), "component")

    of_class = (classes.join(part.withColumnRenamed("node", "rep"), "rep", "left").withColumn("part", F.coalesce("part", "rep"))
                .join(joined, "part", "left").select("set_a", "set_b", F.coalesce("component", "part").alias("component_id")))
    return (sets.select("doc_id", "n_shingles", "set_a", "set_b").join(cut(of_class), ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, linked from 85 % common shingles on."""
    return near_duplicates(read_table(spark, base, "documents"), percent=85)
