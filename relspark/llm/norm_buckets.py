"""Exact top-k inner products with vectors bucketed by length.

Buckets are visited from the longest vectors down. The k-th best product so far, divided by the lengths of
the query and of the bucket's longest vector, is the cosine that a vector of the bucket must reach. Above 1
the rest of the buckets is skipped. A high threshold prunes by coordinates: a vector near the query's
direction has each coordinate near the query's. A low one prunes by length alone. What is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.vectors import best, search_grid, usable
from relspark.sources.tables import read_table

BUCKET_ROWS = 1024
COORDINATES = 4
COORDINATE_COSINE = 0.5
SLACK = 1e-9


def _near_coordinates(directions: np.ndarray, q: np.ndarray, cosine: float) -> np.ndarray:
    """Places of unit vectors whose largest-in-``q`` coordinates allow the cosine with unit vector ``q``."""
    keep = np.arange(len(directions))
    for f in np.argsort(-np.abs(q))[:COORDINATES]:
        reach = np.sqrt(max(0.0, (1 - q[f] ** 2) * (1 - cosine ** 2))) + SLACK
        at = directions[keep, f]
        low = -1 if q[f] < -cosine else q[f] * cosine - reach
        high = 1 if q[f] > cosine else q[f] * cosine + reach
        keep = keep[(at >= low - SLACK) & (at <= high + SLACK)]
    return keep


def bucket_search(ids, x, query_ids, queries, k):
    """The exact best ``k`` rows of a block for every query."""
    length = np.sqrt((x * x).sum(1))
    order = np.lexsort((ids, -length))
    ids, x, length = ids[order], x[order], length[order]
    directions = x / np.maximum(length, 1e-300)[:, None]
    out = [], [], []
    for query_id, q in zip(query_ids, queries):
        size = np.sqrt((q * q).sum())
        top_ids, top = np.empty(0, np.int64), np.empty(0)
        for a in range(0, len(ids), BUCKET_ROWS):
            b = min(a + BUCKET_ROWS, len(ids))
            keep = np.arange(a, b)
            if len(top) == k and size > 0:
                floor = top[-1] / size
                if floor > length[a] * (1 + SLACK):
                    break
                cosine = floor / length[a] if length[a] > 0 else 0.0
                if cosine > COORDINATE_COSINE:
                    keep = a + _near_coordinates(directions[a:b], q / size, min(cosine, 1.0))
                elif floor > 0:
                    keep = keep[length[a:b] * (1 + SLACK) >= floor]
            keep = keep[ids[keep] != query_id]
            all_ids, all_scores = np.concatenate([top_ids, ids[keep]]), np.concatenate([top, x[keep] @ q])
            at = best(all_scores, all_ids, k)
            top_ids, top = all_ids[at], all_scores[at]
        out[0].append(np.full(len(top), query_id))
        out[1].append(top_ids)
        out[2].append(top.astype(np.int64))
    return tuple(np.concatenate(c) for c in out)


def top_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, itself excluded.

    Both tables hold ``vec_id`` and ``vector`` of whole numbers; products stay exact up to 2^53. Returns
    ``query_id, rank, vec_id, score``, highest first, ties to the smaller id. Vectors that are null or empty,
    or hold a null or a non-finite number, take no part; vectors of different lengths are not compared.
    """
    ready = lambda df: df.select("vec_id", "vector").where(usable(F.col("vector")))
    return search_grid(ready(rows), ready(queries), bucket_search, k, "long")


def quantized(vector, steps: int = 256):
    """Each component ``x`` as ``floor(steps * x)``; null and non-finite components stay as they are."""
    down = lambda x: steps * x - F.pmod(steps * x, F.lit(1.0))
    return F.transform(vector.cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), down(x)).otherwise(x))


def embedding_top_products(spark: SparkSession, base: str) -> DataFrame:
    """The five highest integer products for every fiftieth id of the whole ``embeddings`` table."""
    rows = read_table(spark, base, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_products(rows, rows.where("vec_id % 50 = 0"), 5)
