"""Rules on rows that are made up for the tests, with expected values written out."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relspark.functions import json_doc
from relspark.operators.sampling import take_smallest
from relspark.plans import  printers, profiles, readings, staff


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_json_object_must_stand_alone(spark):
    docs = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} xyz', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1', "[1]", "3", None]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, doc string")
    valid = rows.select("i", json_doc.parse_object(F.col("doc"))[1].alias("v")).orderBy("i").collect()
    assert [r.v for r in valid] == [True, True] + [False] * 7


def test_printer_document_ends_with_its_root(folder, spark):
    good = '<printer id="1"><name> Up stairs </name><jobs/></printer>'
    docs = [good, good + "\n<!-- seen -->\n", good + " xyz", good + "<open>", good + good, '<printer id="2"/>', good[:-3]]
    base = folder("printer_docs", list(enumerate(docs)), "doc_id long, doc string")
    got = printers.printer_fields(spark, base).orderBy("doc_id").collect()
    assert [r.valid for r in got] == [True, True, False, False, False, True, False]
    assert [r.name for r in got[:3]] == [" Up stairs ", " Up stairs ", None]


def test_printer_document_may_hold_closing_tags_as_data(folder, spark):
    inside = '<printer id="1">%s<name>n</name><jobs/></printer>'
    docs = [inside % "<!-- </printer> -->", inside % "<model><![CDATA[</printer> <!-- ]]></model>", (inside % "") + "<?done yes?>\n",
            "<?xml version='1.0'?>" + inside % "<printers/>", (inside % "") + "<![CDATA[ ]]>", (inside % "") + "<!-- a --> b"]
    base = folder("printer_docs", list(enumerate(docs)), "doc_id long, doc string")
    got = printers.printer_fields(spark, base).orderBy("doc_id").collect()
    assert [r.valid for r in got] == [True, True, True, True, False, False]
    assert got[1].model == "</printer> <!-- "


def test_department_mean_is_rounded_once(folder, spark):
    low = [(i, "a", Decimal("0.00")) for i in range(200)] + [(900, "a", Decimal("0.99"))]
    half = [(1000, "b", Decimal("0.01")), (1001, "b", Decimal("0.00")), (1002, "c", Decimal("-0.01")), (1003, "c", Decimal("0.00"))]
    base = folder("staff", [*low, *half, (1004, "d", None)], "emp_id long, department string, salary decimal(10,2)")
    got = {r.department: r.avg_salary for r in staff.staff_department_rollup(spark, base).where("not is_total").collect()}
    assert got == {"a": Decimal("0.00"), "b": Decimal("0.01"), "c": Decimal("-0.01"), "d": None}


def test_trailing_window_ignores_session_zone(spark, sf):
    want = {r.call_id for r in profiles.statements_trailing_window(spark, sf).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r.call_id for r in profiles.statements_trailing_window(spark, sf).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("n", [0, 1, 999, 25_000, 40_000, 50_000])
def test_smallest_rows_of_any_number(spark, n):
    rows = spark.range(40_000).withColumn("key", F.pmod(F.xxhash64("id"), F.lit(20_000)))
    want = sorted((r.key, r.id) for r in rows.collect())[:n]
    assert sorted((r.key, r.id) for r in take_smallest(rows, F.col("key"), n, ["id"]).collect()) == want


def test_trailing_average_spreads_with_the_readings(folder, spark, monkeypatch):
    monkeypatch.setattr(readings, "TASK_READINGS", 20)
    start = datetime(2024, 1, 1, 22)
    rows = [(i, i % 3, start + timedelta(minutes=i // 2), Decimal(i % 50)) for i in range(600)]
    base = folder("readings", rows + rows[:30], "reading_id long, sensor_id long, event_time timestamp, temperature decimal(5,2)")
    averages = readings.readings_trailing_hour_avg(spark, base)
    assert averages.rdd.getNumPartitions() == 32
    got = {r.reading_id: (r.n, round(r.avg_temp, 6)) for r in averages.collect()}
    for i, sensor, at, _ in rows:
        near = [float(t) for _, s, u, t in rows if s == sensor and at - timedelta(hours=1) <= u <= at]
        assert got.pop(i) == (len(near), round(sum(near) / len(near), 6))
    assert not got
