"""Searches of query vectors against all vectors, as a grid of bounded blocks.

Vectors and queries are dealt into blocks of a few thousand by a hash of their id. Every query block meets
every vector block in one task, which returns the best few per query; those few are merged per query. The
number of blocks follows the row counts, so a task's memory does not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192

#: (ids, vectors, query ids, query vectors, k) -> (query ids, ids, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and holds only finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id, best first."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def search_grid(rows: DataFrame, queries: DataFrame, search: Search, k: int, score: str) -> DataFrame:
    """Best ``k`` rows per query: ``query_id, rank, vec_id, score``, from tables of ``vec_id, vector``.

    Only vectors of equal length are compared. ``score`` is the type of the score column.
    """
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (n_rows, n_queries))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dim", "row_block", "query_block"]
    left = (rows.select("vec_id", "vector", F.size("vector").alias("dim"), block(row_blocks).alias("row_block"))
            .withColumn("query_block", every(query_blocks)))
    right = (queries.select("vec_id", "vector", F.size("vector").alias("dim"), block(query_blocks).alias("query_block"))
             .withColumn("row_block", every(row_blocks)))

    def cell(x: pa.Table, q: pa.Table) -> pa.Table:
        none = np.empty(0, np.int64)
        found = none, none, none
        if x.num_rows and q.num_rows:
            found = search(x["vec_id"].to_numpy(), matrix(x["vector"], x.num_rows),
                           q["vec_id"].to_numpy(), matrix(q["vector"], q.num_rows), k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64() if score == "double" else pa.int64())})

    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(cell, f"query_id long, vec_id long, score {score}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
