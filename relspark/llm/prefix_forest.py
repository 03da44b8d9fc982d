"""Approximate nearest neighbours with a hash-prefix forest.

Every tree is a sorted array of long bit strings, one per vector: the signs of random projections. A query
goes down to the vectors that share its longest prefix in each tree. It then goes up in all trees at once,
one bit a step, until the shared prefixes hold enough candidates, and at least as many different vectors as
wanted. Their exact inner products decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.vectors import best, search_grid, usable
from relspark.sources.tables import read_table

TREES = 32
BITS = 32
QUERY_SLICE = 512


def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One bit string per vector and tree, as integers: shape (trees, vectors)."""
    signs = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def forest_search(spread: float):
    """A block search that looks at ``spread`` times as many tree entries per query as the block has vectors."""

    def search(ids, x, query_ids, queries, k):
        length = np.sqrt((x * x).sum(1))
        # One more component gives all vectors the same length, so the largest product has the smallest angle.
        scaled = np.column_stack([x, np.sqrt(np.maximum(length.max() ** 2 - length ** 2, 0))])
        planes = np.random.default_rng(7).standard_normal((x.shape[1] + 1, TREES * BITS))
        strings = _strings(scaled, planes)
        order = np.argsort(strings, axis=1, kind="stable")
        trees = np.take_along_axis(strings, order, 1)
        out = [], [], []
        for at in range(0, len(queries), QUERY_SLICE):
            part = queries[at:at + QUERY_SLICE]
            asked = _strings(np.column_stack([part, np.zeros(len(part))]), planes)
            low, high = np.zeros((2, TREES, len(part)), np.int64)
            open_ = np.arange(len(part))
            for free in range(BITS + 1):
                prefix = asked[:, open_] >> free << free
                for t in range(TREES):
                    low[t, open_] = np.searchsorted(trees[t], prefix[t])
                    high[t, open_] = np.searchsorted(trees[t], prefix[t] + (1 << free))
                held = (high[:, open_] - low[:, open_]).sum(0)
                short = []
                # The query's own vector may stand in every tree.
                for i in open_[(held >= spread * len(ids) + TREES) | (free == BITS)]:
                    q = part[i]
                    seen = np.zeros(len(ids), bool)
                    for t in range(TREES):
                        seen[order[t, low[t, i]:high[t, i]]] = True
                    near = np.flatnonzero(seen & (ids != query_ids[at + i]))
                    if len(near) < k and free < BITS:
                        short.append(i)  # the entries repeat too few vectors
                        continue
                    rough = x[near] @ q
                    if len(near) > k:
                        margin = 1e-9 * (np.abs(rough).max() + 1e-300)
                        near = near[rough >= np.partition(rough, len(near) - k)[len(near) - k] - margin]
                    score = (x[near] * q).sum(1)  # equal vectors get equal sums, whatever their place
                    top = best(score, ids[near], k)
                    out[0].append(np.full(len(top), query_ids[at + i]))
                    out[1].append(ids[near[top]])
                    out[2].append(score[top])
                open_ = np.concatenate([open_[held < spread * len(ids) + TREES], np.array(short, np.int64)])
                if not len(open_):
                    break
        return tuple(np.concatenate(c) for c in out)

    return search


def nearest(rows: DataFrame, queries: DataFrame, k: int, spread: float = 1.5) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query, itself excluded.

    Both tables hold ``vec_id`` and ``vector``; other columns are not read. Returns ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller id. Vectors that are null, empty or zero, or hold a null or a
    non-finite number, take no part; vectors of different lengths are not compared. A higher ``spread`` finds
    more of the true neighbours for more work.
    """
    ready = lambda df: (df.select("vec_id", F.col("vector").cast("array<double>"))
                        .where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    return search_grid(ready(rows), ready(queries), forest_search(spread), k, "double")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth id of the whole ``embeddings`` table."""
    rows = read_table(spark, base, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("vec_id % 20 = 0"), 20)
