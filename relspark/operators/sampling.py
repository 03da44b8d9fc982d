"""Seeded, reproducible sampling.

Every draw is a hash of ``(seed, row key)``, so a retried task or a different
partitioning picks exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relspark.operators.ordering import broadcast_if_small, number_rows, top_k_per_group

_MASK53 = (1 << 53) - 1


def uniform(seed: int, keys: Sequence[str]) -> Column:
    """A uniform value in [0, 1) from the hash of ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53)))


def sample_fraction(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(seed, keys) < F.lit(float(fraction)))


KEY_BITS = 62
SLICE_BITS = 16
RANKED_ROWS = 10_000


def take_smallest(df: DataFrame, key: Column, n: int, ties: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, a whole number from 0 to below 2^62; ``ties`` break ties.

    Rows are counted by slices of the key's range. Slices that fit as a whole are taken unsorted; the one where
    the cut falls is sliced again until it is small, and only its rows are ranked. The driver reads at most
    65,536 counts a time, whatever ``n`` is.
    """
    rows = df.withColumn("_key", key.cast("long"))
    if n <= 0:
        return df.limit(0)
    low, shift, left = 0, KEY_BITS, n
    while shift > 0:
        width = min(SLICE_BITS, shift)
        part = rows.where((F.col("_key") >= low) & (F.col("_key") < low + (1 << shift)))
        shift -= width
        counts = part.groupBy(F.shiftright("_key", shift).alias("slice")).count().toArrow().to_pylist()
        for c in sorted(counts, key=lambda c: c["slice"]):
            if c["count"] > left:
                low = c["slice"] << shift
                break
            left -= c["count"]
        else:
            return df  # there are no more than n rows
        if c["count"] <= RANKED_ROWS:
            break
    edge = rows.where((F.col("_key") >= low) & (F.col("_key") < low + (1 << shift)))
    return rows.where(F.col("_key") < low).union(edge.orderBy("_key", *ties).limit(left)).drop("_key")


def sample_exact(df: DataFrame, n: int, seed: int, keys: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, every row equally likely: those with the smallest hashes."""
    if n < 0:
        raise ValueError("sample size must not be negative")
    return take_smallest(df, uniform(seed, keys) * F.lit(float(1 << 53)), n, keys)


def sample_per_group(df: DataFrame, sizes: DataFrame, group: str, seed: int,
                     keys: Sequence[str]) -> DataFrame:
    """For each group listed in ``sizes(group, n)``, exactly ``min(n, rows)`` of its rows."""
    picked = df.join(broadcast_if_small(sizes.select(group, "n")), group)
    most = sizes.agg(F.max("n")).first()[0] or 0
    if most <= RANKED_ROWS:
        order = [uniform(seed, keys).asc(), *[F.col(k).asc() for k in keys]]
        top = top_k_per_group(picked, [group], order, max(most, 1), salt_cols=keys, out="_rn")
        return top.where(F.col("_rn") <= F.col("n")).drop("_rn", "n")
    numbered = number_rows(picked.withColumn("_u", uniform(seed, keys)),
                           [F.col("_u").asc(), *[F.col(k).asc() for k in keys]],
                           partition_by=[group], out="_rn")
    return numbered.where(F.col("_rn") <= F.col("n")).drop("_u", "_rn", "n")


def random_groups(df: DataFrame, k: int, seed: int, keys: Sequence[str], out: str = "grp") -> DataFrame:
    """Assign rows to groups 1..k at random with sizes differing by at most one."""
    if k <= 0:
        raise ValueError("k must be positive")
    numbered = number_rows(df.withColumn("_u", uniform(seed, keys)),
                           [F.col("_u").asc(), *[F.col(c).asc() for c in keys]], out="_rn")
    return numbered.withColumn(out, (F.pmod(F.col("_rn") - 1, F.lit(k)) + 1).cast("int")).drop("_u", "_rn")
