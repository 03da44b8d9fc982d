"""Connected components of a link table, joined in tasks first and between them by hops to smaller names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relspark.session import cut

HELD_LINKS = 2_000_000


def stars(node: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node that the links join to a smaller one, with the smallest it is joined to."""
    names, ends = np.unique(np.concatenate([node, to]), return_inverse=True)
    a, b = ends[:len(node)], ends[len(node):]
    root = np.arange(len(names))
    while len(open_links := np.flatnonzero(root[a] != root[b])):
        a, b = root[a[open_links]], root[b[open_links]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    joined = np.flatnonzero(root != np.arange(len(names)))
    return names[joined], names[root[joined]]


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as stars, a bounded number of links at a time."""
    held, size = [], 0
    joined = lambda: stars(*(np.concatenate(side) for side in zip(*held)))
    rows = lambda found: pa.RecordBatch.from_arrays([pa.array(side) for side in found], names=["node", "to"])
    for batch in batches:
        held.append(tuple(batch.column(c).to_numpy() for c in ("node", "to")))
        size += batch.num_rows
        if size > HELD_LINKS:
            held = [joined()]
            size = len(held[0][0])
            if size > HELD_LINKS // 2:
                yield rows(held[0])
                held, size = [], 0
    if held:
        yield rows(joined())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the links ``(a, b)``; a component is named by its smallest node.

    Tasks join the links they hold, so a node leaves each with one link to a smaller node. These links meet by node
    and are joined again, then every link hops on to where its end leads. A chain of n links takes about log n rounds,
    few links only one. No links reach the driver; merge joins keep it so, where a broadcast would pass them through it.
    """
    join = lambda df: df.mapInArrow(_join_links, "node long, to long")
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    edges = cut(join(join(ends.where("node <> to")).repartition("node")))
    while True:
        both = edges.select("node", "to", F.lit(0).alias("led")).union(
            edges.select(F.col("to").alias("node"), F.lit(None).cast("long").alias("to"), F.lit(1).alias("led")))
        low = cut(both.groupBy("node").agg(F.min("to").alias("low"), (F.count("to") + F.max("led")).alias("ways")))
        if low.where("ways > 1").isEmpty():
            return low.select("node", F.coalesce("low", "node").alias("component"))
        hops = low.where("low is not null").select(F.col("node").alias("to"), "low")
        edges = cut(join(join(edges.join(hops.hint("merge"), "to", "left").select("node", F.coalesce("low", "to").alias("to")))
                         .repartition("node")))
