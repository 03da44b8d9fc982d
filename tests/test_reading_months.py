"""Changes to partitioned tables: results, untouched files, and runs that stop halfway."""

import os
from pathlib import Path

import pytest

from relspark.plans import reading_months
from relspark.sources import editions
from tests.oracle import assert_same, duck_rows, spark_rows


def files(path):
    return {str(p): (p.stat().st_mtime_ns, p.read_bytes()) for p in Path(path).rglob("*.parquet")}


def in_force(spark, path):
    return editions.partition_folders(spark, str(path))


def table(spark, base, path):
    return editions.read_partitions(spark, str(path), reading_months._schema(spark, base))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_moves_one_month(spark, data_root, tmp_path, folder):
    base, out = os.path.join(data_root, folder), tmp_path / "t"
    reading_months.write_months(spark, base, str(out), "2023-01", "2024-06", "America/New_York")
    before, stored = in_force(spark, out), files(out)
    run = lambda: reading_months.partition_split_default(spark, base, out=str(out))
    assert_same(run(), base, reading_months.PARTITION_SPLIT_DEFAULT_SQL)
    after = in_force(spark, out)
    assert {n for n in after if after[n] != before.get(n)} == {"default", "y2024m07"}
    assert stored.items() <= files(out).items()
    count = len(files(out))
    assert_same(run(), base, reading_months.PARTITION_SPLIT_DEFAULT_SQL)
    assert len(files(out)) == count


@pytest.mark.parametrize("step", ["write_new_text", "commits"])
def test_split_survives_a_stop(spark, data_root, tmp_path, monkeypatch, step):
    base, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "t")
    reading_months.write_months(spark, base, out, "2023-01", "2024-06", "America/New_York")
    before = sorted(spark_rows(table(spark, base, out)), key=str)

    def stop(*_):
        raise RuntimeError("stopped")

    rows = editions.read_partitions(spark, out, reading_months._schema(spark, base), ["default"])
    with monkeypatch.context() as m:
        m.setattr(editions, step, stop)
        with pytest.raises(RuntimeError):
            if step == "commits":  # stops after the data is written, before its number is known
                m.setattr(editions, "list_dirs", lambda *_: ["edition=1"])
            editions.replace_partitions(spark, out, rows.limit(5), ["default"])
    assert sorted(spark_rows(table(spark, base, out)), key=str) == before
    assert_same(reading_months.partition_split_default(spark, base, out=out), base, reading_months.PARTITION_SPLIT_DEFAULT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clock_correction_touches_its_months_only(spark, data_root, tmp_path, folder):
    base, out = os.path.join(data_root, folder), tmp_path / "t"
    reading_months.write_months(spark, base, str(out), "2023-01", "2024-12", "America/New_York")
    before, stored = in_force(spark, out), files(out)
    run = lambda **more: reading_months.sensor_clock_correction(spark, base, out=str(out), **more)
    for _ in range(2):
        assert_same(run(), base, reading_months.SENSOR_CLOCK_CORRECTION_SQL)
    after = in_force(spark, out)
    assert {n for n in after if after[n] != before.get(n)} == {"y2024m02", "y2024m03"}
    assert stored.items() <= files(out).items()
    # the whole table: corrected rows in their new partitions, all others as they were
    want = duck_rows(base, """
        WITH r AS (SELECT * REPLACE (CASE WHEN sensor_id = 7 AND event_time >= TIMESTAMPTZ '2024-02-15 00:00:00+00'
                     AND event_time < TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN make_timestamptz(epoch_us(event_time) + 86400000000)
                     ELSE event_time END AS event_time) FROM readings)
        SELECT reading_id, epoch_us(event_time), strftime(timezone('America/New_York', event_time), 'y%Ym%m') FROM r
        WHERE event_time < TIMESTAMPTZ '2024-12-30 00:00:00+00' AND event_time > TIMESTAMPTZ '2023-01-02 00:00:00+00'""")
    got = table(spark, base, out).where("event_time < '2024-12-30' and event_time > '2023-01-02'")
    assert sorted(spark_rows(got.selectExpr("reading_id", "unix_micros(event_time)", "partition"))) == sorted(want)


def test_correction_beyond_the_last_month(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    got = reading_months.sensor_clock_correction(spark, base, start="2024-12-20", until="2025-01-01", shift_hours=20 * 24,
                                                 out=str(tmp_path / "t")).collect()
    assert got and {r.partition for r in got} == {"default"} and {r.old_partition for r in got} == {"y2024m12"}
    kept = table(spark, base, tmp_path / "t")
    assert kept.count() == spark.read.parquet(f"{base}/readings.parquet").count()


def test_a_partition_can_lose_all_its_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a b"), (2, "c/d"), (3, "e=f")], "id int, partition string")
    editions.replace_partitions(spark, path, rows)
    editions.replace_partitions(spark, path, rows.where("id = 2").selectExpr("id", "'e=f' partition").union(
        rows.where("id = 3")), ["c/d", "e=f"])
    got = editions.read_partitions(spark, path, rows.schema).collect()
    assert sorted(map(tuple, got)) == [(1, "a b"), (2, "e=f"), (3, "e=f")]
    assert editions.read_partitions(spark, path, rows.schema, ["c/d"]).collect() == []
