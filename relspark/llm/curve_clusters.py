"""Exact k-means over blocks of vectors that lie side by side on a space-filling curve.

Vectors are sorted along a Hilbert curve through all their dimensions and cut into blocks, each stored with the least
and highest value of every component: its box. Before a block's vectors are compared with the centroids, the box rules
some out: a centroid is never nearest when another one is nearer even at the corner of the box that suits it best.
The rest are compared with every vector in whole numbers, so the result doesn't depend on how blocks are cut.

The blocks are written once and read in every round; only one sum per centroid and component reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.norm_buckets import quantized
from relspark.llm.vectors import matrix, usable
from relspark.session import cut
from relspark.sources.tables import read_table

BLOCK_ROWS = 256
CURVE_BITS = 4
LARGEST = 1 << 27  # squared distances between larger components may not fit 64 bits
EXACT_DOUBLE = 1 << 53


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (0 to ``2 ** bits - 1``) on the Hilbert curve, as big-endian bytes.

    J. Skilling's transform: from the coarsest bit down, undo how the curve is turned and mirrored in each cell,
    then read the bits of all dimensions, coarsest first, as one Gray code.
    """
    x = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for i in range(len(x)):
            mirrored = (x[i] >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(mirrored, np.uint32(0), (x[0] ^ x[i]) & finer)
            x[i] ^= swapped
            x[0] ^= np.where(mirrored, finer, swapped)
    x = np.bitwise_xor.accumulate(x, axis=0)
    carry = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        carry ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= carry
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def box_candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some point of a box, in rising order."""
    best = centroids[np.argmin(((centroids - (low + high) // 2) ** 2).sum(1))]
    apart = centroids - best
    margin = (centroids ** 2).sum(1) - (best ** 2).sum() - 2 * np.maximum(low * apart, high * apart).sum(1)
    return np.flatnonzero(margin <= 0)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number of the nearest centroid (ties: the smaller) and its exact squared distance, for every row of ``x``."""
    peak = max(np.abs(x).max(), np.abs(centroids).max())
    exact = np.float64 if 4 * x.shape[1] * int(peak) ** 2 < EXACT_DOUBLE else np.int64
    a, b = x.astype(exact), centroids.astype(exact)
    distance = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    found = distance.argmin(1)
    return found, distance[np.arange(len(x)), found].astype(np.int64)


def curve_blocks(rows: DataFrame, sample: np.ndarray) -> DataFrame:
    """``ids, vectors, low, high`` of blocks of up to ``BLOCK_ROWS`` neighbours on the curve.

    ``sample`` holds some of the vectors; its spread sets the size of the curve's cells.
    """
    middle, width = sample.mean(0), max(4 * float(sample.std()), 1.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(pa.chunked_array([batch.column("vector")]), batch.num_rows)
                cells = np.clip(((x - middle) / width + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
                at = pa.array([p.tobytes() for p in curve_places(cells, CURVE_BITS)], pa.binary())
                packed = pa.array([v.tobytes() for v in x.astype(np.int32)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed, at], names=["vec_id", "vector", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            blocks = []
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                x = np.frombuffer(b"".join(batch.column("vector").slice(a, BLOCK_ROWS).to_pylist()), np.int32)
                x = x.reshape(-1, len(middle))
                blocks.append((ids[a:a + BLOCK_ROWS].astype(np.int64), x, x.min(0), x.max(0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes() for part in column], pa.binary()) for column in zip(*blocks)]
                if blocks else [pa.array([], pa.binary())] * 4, names=["ids", "vectors", "low", "high"])

    placed = rows.mapInArrow(place, "vec_id long, vector binary, place binary")
    ordered = (placed.repartitionByRange("place", F.xxhash64("vec_id"))  # equal vectors may fill several tasks
               .sortWithinPartitions("place").select("vec_id", "vector"))
    return cut(ordered.mapInArrow(pack, "ids binary, vectors binary, low binary, high binary"))


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(ids, vectors, cluster, squared distance)`` of every block."""
    for batch in batches:
        for block in batch.to_pylist():
            x = np.frombuffer(block["vectors"], np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            low, high = (np.frombuffer(block[side], np.int32).astype(np.int64) for side in ("low", "high"))
            able = box_candidates(low, high, centroids)
            found, distance = nearest(x, centroids[able])
            yield np.frombuffer(block["ids"], np.int64), x, able[found], distance


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the rounded-down mean of its vectors; one without vectors stays."""
    k, dim = centroids.shape
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dim + 1), np.int64)
        for _, x, cluster, _ in assigned(batches, shared.value):
            for c in np.unique(cluster):
                mine = x[cluster == c]
                total[c, :dim] += mine.sum(0)
                total[c, dim] += len(mine)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    sums = np.zeros(k * (dim + 1), np.int64)
    rows = blocks.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums[rows["cell"].to_numpy()] = rows["total"].to_numpy()
    sums = sums.reshape(k, dim + 1)
    return np.where(sums[:, dim:] > 0, sums[:, :dim] // np.maximum(sums[:, dim:], 1), centroids)


def cluster(rows: DataFrame, dim: int, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``k`` clusters after ``rounds`` rounds of k-means.

    ``rows`` needs ``vec_id`` and ``vector``, an array of whole numbers. Vectors take no part when they are null, have
    another length than ``dim``, or hold a null, a non-finite number or one from ``LARGEST`` on. Centroids start as the
    ``k`` vectors (all, if fewer) with the smallest SHA-256 of ``seed:vec_id``. Returns ``vec_id, cluster, distance``
    (squared), ``cluster_inertia, inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``,
    one row per vector that takes part, repeated rows included. Ties go to the smaller cluster.
    """
    spark = rows.sparkSession
    vector = F.col("vector").cast("array<double>")
    fits = usable(vector) & (F.size("vector") == dim) & F.forall(vector, lambda x: F.abs(x) < LARGEST)
    rows = rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(fits)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(digest, "vector").limit(k).select("vector").collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r["vector"] for r in first]).astype(np.int64)
    blocks = curve_blocks(rows, centroids)
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distance in assigned(batches, shared.value):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    placed = cut(blocks.mapInArrow(run, "vec_id long, cluster int, distance long"))
    sums = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, n, sum(sums.values()), names[c]) for c, n in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                             "centroid_sha256")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``embeddings`` table in 40 clusters, on components counted in steps of 1/256."""
    rows = read_table(spark, base, "embeddings")
    return cluster(rows.select("vec_id", quantized(F.col("embedding")).alias("vector")), dim=64)
