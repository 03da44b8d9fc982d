"""Global and per-group ordering without single-task windows.

A ``Window.partitionBy(g).orderBy(..)`` puts every row of a group in one task,
and a window with no partition puts the whole table there. These helpers keep
each task bounded even when one group holds a third of the rows:

1. Sort by ``(group, order)``. The range shuffle splits a hot group over many
   partitions. The sorted result is checkpointed so partition contents are
   fixed and every recomputation sees the same positions.
2. Each row gets its partition id and its position inside the partition.
3. A small table of *blocks* (one row per partition and group, so at most
   ``partitions + groups`` rows) holds counts and sums; a window over that
   table gives each block the totals of the earlier blocks of its group.
4. Rows join their block on ``(partition, group)``: a key never covers more
   than one partition, so the join is never skewed. The block table is
   broadcast only after its size is measured.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.session import cut

BROADCAST_MAX_BYTES = 64 << 20
ROW_BYTES = 16


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the values of ``df`` are measured to hold at most ``max_bytes``."""
    size = F.lit(ROW_BYTES)
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(value), F.lit(0)) + 8
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0)) + 8
        else:
            size = size + 8
    most_rows = max_bytes // ROW_BYTES  # more rows can't fit, so no more need to be read
    total = df.select(size.cast("long").alias("b")).limit(most_rows + 1).agg(F.sum("b")).first()[0]
    return F.broadcast(df) if (total or 0) <= max_bytes else df


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _positions(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ordered = cut(df.sort(*keys))
    return (ordered
            .withColumn("_p", F.spark_partition_id())
            .withColumn("_l", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"), 33)))


def _attach_blocks(x: DataFrame, blocks: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    blocks = broadcast_if_small(blocks)
    keys = ["_p", *partition_by]
    renamed = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in keys],
                            *[c for c in blocks.columns if c not in keys])
    cond = F.lit(True)
    for c in keys:
        cond = cond & x[c].eqNullSafe(renamed[f"_b_{c}"])
    joined = x.join(renamed, cond, "inner")
    return joined.drop(*[f"_b_{c}" for c in keys])


def number_rows(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                out: str = "rn") -> DataFrame:
    """Add ``out`` = 1, 2, .. within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` must be a total order inside each group (end it with a key)
    so the numbering is reproducible.
    """
    partition_by = list(partition_by)
    x = _positions(df, partition_by, order_by)
    blocks = x.groupBy("_p", *partition_by).agg(F.count(F.lit(1)).alias("_c"),
                                                F.min("_l").alias("_l0"))
    w = Window.partitionBy(*partition_by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    joined = _attach_blocks(x, blocks.drop("_c"), partition_by)
    return (joined.withColumn(out, (F.col("_off") + F.col("_l") - F.col("_l0") + 1).cast("long"))
            .drop("_p", "_l", "_l0", "_off"))


def running_sums(df: DataFrame, order_by: Sequence[Column], values: Sequence[str],
                 partition_by: Sequence[str] = (), suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``values`` within groups, in ``order_by`` order.

    ``order_by`` must be a total order inside each group. Adds ``{v}{suffix}``.
    """
    partition_by = list(partition_by)
    x = _positions(df, partition_by, order_by)
    local = Window.partitionBy("_p", *partition_by).orderBy("_l").rowsBetween(
        Window.unboundedPreceding, 0)
    for v in values:
        x = x.withColumn(f"_loc_{v}", F.sum(v).over(local))
    blocks = x.groupBy("_p", *partition_by).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w = Window.partitionBy(*partition_by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        blocks = blocks.withColumn(f"_o_{v}", F.sum(f"_t_{v}").over(w))
    blocks = blocks.drop(*[f"_t_{v}" for v in values])
    joined = _attach_blocks(x, blocks, partition_by)
    for v in values:
        joined = joined.withColumn(
            f"{v}{suffix}",
            F.when(F.col(f"_o_{v}").isNull(), F.col(f"_loc_{v}"))
             .when(F.col(f"_loc_{v}").isNull(), F.col(f"_o_{v}"))
             .otherwise(F.col(f"_o_{v}") + F.col(f"_loc_{v}")))
    return joined.drop("_p", "_l", *[f"_loc_{v}" for v in values], *[f"_o_{v}" for v in values])


def rank_rows(df: DataFrame, value_cols: Sequence[str], order_by: Sequence[Column],
              partition_by: Sequence[str] = (), rank_out: str | None = "rank",
              dense_out: str | None = None) -> DataFrame:
    """SQL ``RANK`` / ``DENSE_RANK`` over ``order_by`` (which sorts ``value_cols``) per group.

    Rows are first counted per distinct ``(group, value)`` with a partial
    aggregate, so a value shared by many rows is one row in the numbering.
    """
    partition_by = list(partition_by)
    keys = partition_by + list(value_cols)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    numbered = running_sums(counts, order_by, ["_n"], partition_by)
    if dense_out is not None:
        numbered = number_rows(numbered, order_by, partition_by, out=dense_out)
    if rank_out is not None:
        numbered = numbered.withColumn(rank_out, (F.col("_n_cum") - F.col("_n") + 1).cast("int"))
    if dense_out is not None:
        numbered = numbered.withColumn(dense_out, F.col(dense_out).cast("int"))
    numbered = numbered.drop("_n", "_n_cum")
    renamed = numbered.select(*[F.col(c).alias(f"_k_{c}") for c in keys],
                              *[c for c in numbered.columns if c not in keys])
    cond = F.lit(True)
    for c in keys:
        cond = cond & df[c].eqNullSafe(renamed[f"_k_{c}"])
    return df.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in keys])


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    k: int, salt_cols: Sequence[str], out: str = "pos",
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in ``order_by`` order, numbered 1..k.

    A first pass keeps the top ``k`` of each (group, salt) slice, so a hot
    group is spread over ``buckets`` tasks; the second pass ranks at most
    ``k * buckets`` candidates per group.
    """
    partition_by = list(partition_by)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]),
                                           F.lit(buckets)))
    w1 = Window.partitionBy(*partition_by, "_salt").orderBy(*order_by)
    cand = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (cand.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k)
            .drop("_salt", "_r1").withColumn(out, F.col(out).cast("int")))


def ntile_of(rn: Column, n: Column, buckets: int) -> Column:
    """SQL ``NTILE(buckets)`` from a 1-based row number and the group size."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
            .otherwise(r + F.floor((rn - big - 1) / q) + 1).cast("int")


def neighbor_values(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    cols: Sequence[str], before: int = 1, after: int = 0) -> DataFrame:
    """``LAG``/``LEAD`` of ``cols`` up to ``before``/``after`` rows, without one task per group.

    Adds ``{c}_lag{j}`` for j in 1..before and ``{c}_lead{j}`` for j in
    1..after. Rows are range-sorted by ``(group, order)``, so a hot group is
    spread over many partitions. One pass reads the few rows at both ends of
    each partition; with those of its neighbours at hand, every partition then
    shifts its columns by itself. ``order_by`` must be a total order.
    """
    partition_by, cols = list(partition_by), list(cols)
    k = max(before, after, 1)
    ordered = cut(df.sort(*[F.col(c).asc_nulls_first() for c in partition_by], *order_by))
    needed = list(dict.fromkeys([*partition_by, *cols]))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = tail = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            head = rows if head is None else pa.concat_tables([head, rows]) if head.num_rows < k else head
            head = head.slice(0, k)
            tail = rows if tail is None else pa.concat_tables([tail, rows])
            tail = tail.slice(max(0, tail.num_rows - k))
        for last, part in ((False, head), (True, tail)):
            for b in part.combine_chunks().to_batches() if part is not None else []:
                place = [pa.array([v] * b.num_rows) for v in (TaskContext.get().partitionId(), last)]
                yield pa.RecordBatch.from_arrays([*place, *b.columns], names=["_p", "_last", *needed])

    types = {f.name: f for f in df.schema}
    found = ordered.select(needed).mapInArrow(ends, T.StructType([
        T.StructField("_p", T.LongType()), T.StructField("_last", T.BooleanType()),
        *[types[c] for c in needed]])).toArrow()  # at most 2k rows per partition
    place, last = found["_p"].to_numpy(), found["_last"].to_numpy()
    order = np.lexsort((np.arange(len(place)), place))
    shared = df.sparkSession.sparkContext.broadcast([
        (place[order][last[order] == side], found.select(needed).take(order[last[order] == side]).combine_chunks())
        for side in (True, False)])

    def shifted(rows: pa.Table, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        new = np.zeros(rows.num_rows, bool)
        for c in partition_by:
            codes = rows[c].combine_chunks().dictionary_encode(null_encoding="encode")
            codes = (codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes).indices.to_numpy(zero_copy_only=False)
            new[1:] |= codes[1:] != codes[:-1]
        group, at = np.cumsum(new), np.arange(start, stop)
        out = rows.slice(start, stop - start)
        for c in cols:
            for name, step in [*[(f"{c}_lag{j}", -j) for j in range(1, before + 1)], *[(f"{c}_lead{j}", j) for j in range(1, after + 1)]]:
                to = np.clip(at + step, 0, rows.num_rows - 1)
                out = out.append_column(name, rows[c].take(pa.array(to, mask=(to != at + step) | (group[to] != group[at]))))
        yield from out.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = TaskContext.get().partitionId()
        (earlier, tails), (later, heads) = shared.value
        ahead = int(np.searchsorted(earlier, p))
        ahead, following = tails.slice(max(0, ahead - k), min(ahead, k)), heads.slice(int(np.searchsorted(later, p, "right")), k)
        rows, start = None, ahead.num_rows
        for batch in batches:
            more = pa.Table.from_batches([batch])
            wide = lambda t: pa.table([t[f.name] if f.name in needed else pa.nulls(t.num_rows, f.type) for f in more.schema],
                                      schema=more.schema)
            rows = pa.concat_tables([wide(ahead) if rows is None else rows, more])
            stop = rows.num_rows - after  # later rows wait for their followers
            if stop > start:
                yield from shifted(rows, start, stop)
                kept = max(0, stop - before)
                rows, start = rows.slice(kept), stop - kept
        if rows is not None and rows.num_rows > start:
            yield from shifted(pa.concat_tables([rows, wide(following)]), start, rows.num_rows)

    steps = [*[f"lag{j}" for j in range(1, before + 1)], *[f"lead{j}" for j in range(1, after + 1)]]
    return ordered.mapInArrow(run, T.StructType([
        *df.schema, *[T.StructField(f"{c}_{step}", types[c].dataType) for c in cols for step in steps]]))
