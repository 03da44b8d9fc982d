"""First come, first served: take spans in order of their id, refusing each that overlaps one taken before.

Every decision depends on earlier ones of the same owner, so small owners are decided by one pass over their sorted
spans. An owner with too many spans is decided in rounds. The spans with the lowest ids go first. All others are
compared with the ones taken, many tasks at a time: those that overlap are refused, and the rest lies in the gaps
between them. Spans of different gaps can't overlap, so each gap goes on as an owner of its own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relspark.operators.graph import union_all
from relspark.operators.intervals import BEFORE_ALL
from relspark.operators.ordering import broadcast_if_small
from relspark.session import cut

GROUP_ROWS = 200_000
QUANTILES = 1000
SPAN = "owner long, gap long, id long, lo long, hi long"


def _first_come(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide spans sorted by owner, gap and id; only the spans taken from the current group are held."""
    group = None
    starts, ends, ids = [], [], []
    for batch in batches:
        blocked = []
        for owner, gap, key, lo, hi in zip(*[c.to_pylist() for c in batch.columns]):
            if (owner, gap) != group:
                group, starts, ends, ids = (owner, gap), [], [], []
            at = bisect_right(starts, lo)
            first = at - 1 if at and ends[at - 1] > lo else at
            last = bisect_left(starts, hi)
            blocked.append(min(ids[first:last]) if first < last else None)
            if first >= last:
                starts.insert(at, lo)
                ends.insert(at, hi)
                ids.insert(at, key)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocked, pa.int64())],
                                         names=[*batch.schema.names, "blocked_by"])


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for every pair with ``first < last``, from minima over powers of two."""
    minima = [values]
    while 2 << len(minima) - 1 <= len(values):
        half = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    power = np.frexp((last - first).astype(np.float64))[1] - 1
    out = np.empty(len(first), values.dtype)
    for p in np.unique(power):
        at = np.flatnonzero(power == p)
        out[at] = np.minimum(minima[p][first[at]], minima[p][last[at] - (1 << p)])
    return out


def _against_taken(spans: pa.Table, taken: pa.Table) -> pa.Table:
    """Refuse spans that overlap one ``taken`` and give the others the gap they lie in."""
    gap, lo, hi = (spans[c].to_numpy() for c in ("gap", "lo", "hi"))
    order = np.argsort(taken["lo"].to_numpy())
    starts, ends, ids = (taken[c].to_numpy()[order] for c in ("lo", "hi", "id"))
    blocked, found = np.zeros(len(lo), np.int64), np.zeros(len(lo), bool)
    if len(starts) and len(lo):
        at = np.searchsorted(starts, lo, "right")
        before = np.maximum(at - 1, 0)
        first = np.where((at > 0) & (ends[before] > lo), before, at)
        last = np.searchsorted(starts, hi, "left")
        found = first < last
        blocked[found] = _least_between(ids, first[found], last[found])
        gap = np.where(at > 0, ends[before], gap)
    return pa.table([spans["owner"], pa.array(gap), spans["id"], spans["lo"], spans["hi"], pa.array(blocked, mask=~found)],
                    names=["owner", "gap", "id", "lo", "hi", "blocked_by"])


def first_come(spans: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``owner, id, blocked_by``: NULL for each span taken, or else the least id taken earlier that it overlaps.

    ``spans`` holds ``owner, id, lo, hi``, all whole numbers with ``lo < hi``, half-open, ids unique. Owners with more
    than ``group_rows`` spans are decided in rounds.
    """
    keys = ["owner", "gap"]
    decided = []
    left = cut(spans.select("owner", F.lit(BEFORE_ALL).alias("gap"), "id", "lo", "hi"))
    while True:
        steps = [i / QUANTILES for i in range(1, QUANTILES + 1)]
        sizes = left.groupBy(*keys).count().where(F.col("count") > group_rows)
        large = cut(sizes)
        if large.isEmpty():
            heads = left
        else:
            share = F.greatest(F.floor(F.lit(QUANTILES * group_rows) / F.col("count")), F.lit(1)).cast("int")
            large = cut(left.join(broadcast_if_small(large), keys).groupBy(*keys).agg(
                F.first("count").alias("n"), F.percentile_approx("id", steps, 10 * QUANTILES).alias("ids"),
                F.first(share).alias("share")).select(*keys, F.element_at("ids", F.col("share")).alias("head"),
                                                      F.ceil(F.col("n") / group_rows).cast("int").alias("chunks")))
            marked = left.join(broadcast_if_small(large), keys, "left")
            heads = marked.where("head is null or id <= head").select(left.columns)
        done = cut(heads.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(_first_come, SPAN + ", blocked_by long"))
        decided.append(done)
        if large.isEmpty():
            return union_all(decided).select("owner", "id", "blocked_by")
        chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk")
        rest = marked.where("id > head").select(*left.columns, chunk)
        taken = (done.where("blocked_by is null").join(broadcast_if_small(large), keys)
                 .select(*left.columns, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")))
        compared = cut(rest.groupBy(*keys, "chunk").cogroup(taken.groupBy(*keys, "chunk"))
                       .applyInArrow(_against_taken, SPAN + ", blocked_by long"))
        decided.append(compared.where("blocked_by is not null"))
        left = compared.where("blocked_by is null").select(left.columns)
