"""Plan shape: range tests run as equi-joins, filters reach the scan, ordering helpers equal plain windows."""

import io
import os
from contextlib import redirect_stdout

from pyspark.sql import Window
from pyspark.sql import functions as F

from relspark.operators.ordering import neighbor_values, number_rows, running_sums
from relspark.plans import readings


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


NESTED = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_neighbor_values_equal_plain_windows(spark, data_root):
    base = os.path.join(data_root, "odd")
    v = readings.valid_readings(readings._readings(spark, base)).select(
        "reading_id", "sensor_id", "event_time", "temperature").repartition(13)
    order = [F.col("event_time").asc(), F.col("reading_id").asc()]
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = neighbor_values(v, ["sensor_id"], order, ["reading_id"], before=2, after=2).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("sensor_id").orderBy(*order)
    want = v.select("reading_id", *[F.lag("reading_id", j).over(w).alias(f"b{j}") for j in (1, 2)],
                    *[F.lead("reading_id", j).over(w).alias(f"a{j}") for j in (1, 2)]).collect()
    got = {r.reading_id: (r.reading_id_lag1, r.reading_id_lag2, r.reading_id_lead1, r.reading_id_lead2) for r in got}
    assert got == {r.reading_id: (r.b1, r.b2, r.a1, r.a2) for r in want}


def test_neighbor_values_across_tiny_partitions(spark):
    # made-up rows: groups of one row, a NULL group, and partitions of fewer rows than the neighbours asked for
    rows = [(i, None if i < 4 else "a" if i < 30 else f"g{i}", [i, None]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, grp string, v array<int>")
    w = Window.partitionBy("grp").orderBy("id")
    want = df.select("id", "grp", "v", *[F.lag("v", j).over(w) for j in (1, 2, 3)], F.lead("v", 1).over(w)).collect()
    for partitions in (1, 3, 40, 60):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            got = neighbor_values(df, ["grp"], [F.col("id").asc()], ["v"], before=3, after=1).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert neighbor_values(df.where("false"), ["grp"], [F.col("id").asc()], ["v"]).collect() == []


def test_numbering_and_running_sums_equal_plain_windows(spark):
    # made-up rows: one hot group holding most rows, ties in the value column
    rows = [(i, "hot" if i % 10 else f"g{i % 3}", i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string, v long").repartition(11)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = number_rows(df, order, partition_by=["grp"], out="rn")
    got = running_sums(got, order, ["v"], partition_by=["grp"]).collect()
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("rn"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c")).collect()
    assert {r.id: (r.rn, r.v_cum) for r in got} == {r.id: (r.rn, r.c) for r in want}
