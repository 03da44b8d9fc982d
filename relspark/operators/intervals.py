"""Joins of overlapping time spans, as equi-joins on bins of several widths.

A span lives in bins at least as wide as itself, so in one or two, however long it is; an open-ended span lives in the
one bin that holds all time. To find its partners it also looks into the bins of every wider level. Two overlapping
spans meet in the bin of the wider one where their overlap starts, and only there. The rows of a crowded bin are dealt
into blocks, and every two blocks meet in a group of their own, so no task has to compare all of them.

Spans are half-open. A NULL bound is unbounded; empty and reversed spans overlap nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relspark.operators.ordering import broadcast_if_small

# Bins of level n are 2^(32 + 3n) microseconds wide: 72 minutes, 10 hours, 3 days, 25 days, 204 days, 4 years, all time.
NARROWEST_BITS = 32
STEP_BITS = 3
ALL_TIME = 6
BEFORE_ALL, AFTER_ALL = -(1 << 61), 1 << 61
BLOCK_ROWS = 4096


def bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """The bounds of a span of timestamps as whole microseconds, far outside all time when NULL."""
    return F.coalesce(F.unix_micros(lo), F.lit(BEFORE_ALL)), F.coalesce(F.unix_micros(hi), F.lit(AFTER_ALL))


def _bin(at: Column) -> Column:
    """Number of the bin of width ``level`` that holds the instant ``at``."""
    bits = NARROWEST_BITS + STEP_BITS * F.col("level")
    return F.when(F.col("level") == ALL_TIME, F.lit(0).cast("long")).otherwise(F.call_function("shiftright", at, bits))


def _with_level(df: DataFrame, on: Sequence[str], side: str) -> DataFrame:
    """``{side}`` (the row), ``{side}_lo``, ``{side}_hi`` and ``{side}_level`` of every span that can overlap another."""
    lo, hi = bounds(F.col("lo"), F.col("hi"))
    rows = df.select(*on, F.struct("*").alias(side), lo.alias(f"{side}_lo"), hi.alias(f"{side}_hi"))
    length = F.col(f"{side}_hi") - F.col(f"{side}_lo")
    level = F.lit(ALL_TIME)
    for n in range(ALL_TIME - 1, -1, -1):
        level = F.when(length <= 1 << (NARROWEST_BITS + STEP_BITS * n), n).otherwise(level)
    return rows.where(length > 0).withColumn(f"{side}_level", level)


def _in_bins(rows: DataFrame, side: str, wider: bool, own: bool = True) -> DataFrame:
    """Each row once per bin it touches: of its own level, if ``own``, and of all levels above, if ``wider``."""
    first = F.col(f"{side}_level") + (0 if own else 1)
    levels = F.when(first <= ALL_TIME, F.sequence(first, F.lit(ALL_TIME) if wider else first))
    return (rows.withColumn("level", F.explode(levels))
            .withColumn("bin", F.explode(F.sequence(_bin(F.col(f"{side}_lo")), _bin(F.col(f"{side}_hi") - 1)))))


def _in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``block_a`` and ``block_b``, in which each pair of rows with equal ``keys`` meets once.

    A row stays in one block of its own table, and is copied for every block of the other table.
    """
    count = lambda df, name: df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
    crowded = broadcast_if_small(count(left, "blocks_a").join(count(right, "blocks_b"), keys)
                                 .where("blocks_a > 1 or blocks_b > 1"))

    def deal(df: DataFrame, side: str, other: str) -> DataFrame:
        blocks = lambda name: F.coalesce(f"blocks_{name}", F.lit(1))
        return (df.join(crowded, keys, "left")
                .withColumn(f"block_{side}", F.pmod(F.xxhash64(side), blocks(side)))
                .withColumn(f"block_{other}", F.explode(F.sequence(F.lit(0).cast("long"), blocks(other) - 1)))
                .drop("blocks_a", "blocks_b"))

    return deal(left, "a", "b"), deal(right, "b", "a")


def _meet(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    keys = [*on, "level", "bin"]
    small = broadcast_if_small(right)
    if small is right:
        left, right = _in_blocks(left, right, keys)
        met = left.join(right.hint("merge"), [*keys, "block_a", "block_b"])
    else:
        met = left.join(small, keys)
    start = F.greatest("a_lo", "b_lo")
    return met.where((start < F.least("a_hi", "b_hi")) & (F.col("bin") == _bin(start)))


def overlapping(left: DataFrame, right: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """All pairs of rows whose spans share an instant, as structs ``a`` and ``b``.

    Both tables hold their span in ``lo`` and ``hi``. Rows only meet when the columns ``on`` are equal.
    """
    a, b = _with_level(left, on, "a"), _with_level(right, on, "b")
    wider_right = _meet(_in_bins(a, "a", wider=True), _in_bins(b, "b", wider=False), on)
    wider_left = _meet(_in_bins(a, "a", wider=False), _in_bins(b, "b", wider=True, own=False), on)
    return wider_right.select("a", "b").unionByName(wider_left.select("a", "b"))


def overlapping_within(spans: DataFrame, key: str, on: Sequence[str] = ()) -> DataFrame:
    """All unordered pairs of rows of one table whose spans share an instant; ``a`` has the smaller ``key``."""
    a, b = _with_level(spans, on, "a"), _with_level(spans, on, "b")
    met = _meet(_in_bins(a, "a", wider=True), _in_bins(b, "b", wider=False), on)
    in_order = F.col("a")[key] < F.col("b")[key]
    return (met.where((F.col("a_level") < F.col("b_level")) & (F.col("a")[key] != F.col("b")[key])
                      | (F.col("a_level") == F.col("b_level")) & in_order)
            .select(F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("b")))
