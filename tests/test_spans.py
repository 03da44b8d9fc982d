"""Overlapping time spans and first-come bookings against plain loops over made-up and given rentals."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from relspark.operators import admission, intervals
from relspark.operators.intervals import AFTER_ALL, BEFORE_ALL, overlapping, overlapping_within


def spans(seed, n):
    """Made-up spans of a few seconds to many years around 1970, some unbounded, empty or reversed."""
    rng = np.random.default_rng(seed)
    lo = (rng.standard_normal(n) * 10.0 ** rng.integers(6, 16, n)).astype(int)
    length = (10.0 ** rng.uniform(5, 16, n)).astype(int) * rng.choice([1, 1, 1, 1, 0, -1], n)
    rows = []
    for i in range(n):
        a, b = int(lo[i]), int(lo[i] + length[i])
        rows.append((i, int(i % 3), None if i % 11 == 0 else a, None if i % 7 == 0 else b))
    rows[1] = rows[1][:2] + rows[2][2:]  # equal spans
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, k int, a long, b long").select(
        "id", "k", F.timestamp_micros("a").alias("lo"), F.timestamp_micros("b").alias("hi"))


def meet(x, y):
    (a, b), (c, d) = [(BEFORE_ALL if r[2] is None else r[2], AFTER_ALL if r[3] is None else r[3]) for r in (x, y)]
    return a < b and c < d and max(a, c) < min(b, d)


def test_overlaps_of_two_tables(spark):
    x, y = spans(1, 300), spans(2, 200)
    got = sorted((r.i, r.j) for r in overlapping(frame(spark, x), frame(spark, y)).selectExpr("a.id i", "b.id j").collect())
    assert got == [(a[0], b[0]) for a in x for b in y if meet(a, b)]
    got = overlapping(frame(spark, x), frame(spark, y), ["k"]).selectExpr("a.id i", "b.id j").collect()
    assert sorted((r.i, r.j) for r in got) == [(a[0], b[0]) for a in x for b in y if meet(a, b) and a[1] == b[1]]


def test_overlaps_within_a_table(spark):
    x = spans(3, 300)
    got = sorted((r.i, r.j) for r in overlapping_within(frame(spark, x), "id", ["k"]).selectExpr("a.id i", "b.id j").collect())
    assert got == [(a[0], b[0]) for a in x for b in x if a[0] < b[0] and a[1] == b[1] and meet(a, b)]


def test_a_crowded_bin_is_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(intervals, "broadcast_if_small", lambda df: df)
    monkeypatch.setattr(intervals, "BLOCK_ROWS", 20, raising=False)
    plain = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    x = [(i, 0, i if i % 2 else None, None) for i in range(200)]  # made-up spans without an end, all of one key
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        got = (overlapping_within(frame(spark, x), "id", ["k"])
               .select("a.id", "b.id", F.spark_partition_id()).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((i, j) for i, j, _ in got) == [(i, j) for i in range(200) for j in range(i + 1, 200)]
    assert max(np.bincount([task for *_, task in got])) < len(got) / 2


def loop(rows):
    """``{id: blocked_by}`` by booking one span after another; rows are ``(owner, id, lo, hi)``."""
    taken, out = {}, {}
    for owner, key, lo, hi in sorted(rows, key=lambda r: r[1]):
        mine = taken.setdefault(owner, [])
        hits = [k for k, a, b in mine if max(a, lo) < min(b, hi)]
        out[key] = min(hits, default=None)
        if not hits:
            mine.append((key, lo, hi))
    return out


@pytest.mark.parametrize("order", ["random", "by time"])
def test_busy_owner_is_decided_in_rounds(spark, order):
    rng = np.random.default_rng(6)
    lo = rng.integers(0, 400_000, 3000)
    if order == "by time":
        lo.sort()
    hi = lo + rng.integers(1, 300, 3000)
    hi[::97] = AFTER_ALL
    lo[50::501] = BEFORE_ALL
    hi[:50] = lo[:50] + 1
    owner = np.where(np.arange(3000) % 5 == 0, rng.integers(0, 40, 3000), 99)
    ids = rng.permutation(10_000)[:3000] if order == "random" else np.arange(3000)
    rows = [tuple(map(int, r)) for r in zip(owner, ids, lo, hi)]
    df = spark.createDataFrame(rows, "owner long, id long, lo long, hi long").repartition(6)
    got = {r.id: r.blocked_by for r in admission.first_come(df, group_rows=300).collect()}
    assert got == loop(rows)
