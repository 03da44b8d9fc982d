"""Text files, tables in buckets, added columns and loads of parent and child tables."""

import datetime as dt
import os

import pytest

from relspark.plans import activity, printers, staff_keys, statement_archive
from relspark.sources.delimited import read_delimited, write_delimited
from tests.oracle import assert_same
from tests.test_plans import _plan


# made-up texts that look like the escapes and separators of the files
HARD = ["", " ", "\\", "\\\\", "\\N", "\\n", "\\\\n", "\n", "\r\n", "\t", "\\t\t\\", "\\s", "\\\\s", "a\\\tb", '"x"', "é\u2028\x00\x0b", None]


def test_text_files_lose_nothing(spark, tmp_path):
    rows = [(i, t, [t, None, t], {"k": t}, (t, None), None if t is None else t.encode(), dt.datetime(2024, 3, 10, 7, i, 0, 5), 0.1 * i)
            for i, t in enumerate(HARD)]
    rows += [(90, "x", [], {}, (None, None), b"\x00\xff", None, float("inf")), (91, "x", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "i long, t string, l array<string>, m map<string,string>, s struct<a:string,b:int>, "
                                     "b binary, at timestamp, d double")
    path = write_delimited(df.repartition(3), str(tmp_path / "text"))
    assert sorted(map(str, read_delimited(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))
    for name in os.listdir(path):
        if name.endswith(".txt"):
            with open(f"{path}/{name}", newline="\n") as f:
                assert all(line.count("\t") == 7 for line in f)


def test_text_files_with_missing_fields_stop_the_job(spark, tmp_path):
    path = write_delimited(spark.createDataFrame([(1, "x")], "a int, b string"), str(tmp_path / "text"))
    with pytest.raises(Exception, match="expected 3 fields"):
        read_delimited(spark, path, spark.createDataFrame([], "a int, b string, c int").schema).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_survive_export(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    loaded, staff = staff_keys.staff_export_reload(spark, base), spark.read.parquet(f"{base}/staff.parquet")
    assert loaded.exceptAll(staff).isEmpty() and staff.exceptAll(loaded).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_is_joined_part_by_part(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    found = activity.staff_activity_totals(spark, base, buckets=5, out=str(tmp_path / "t"))
    assert "Exchange" not in _plan(found)
    assert_same(found, base, activity.STAFF_ACTIVITY_TOTALS_SQL)
    for name in ("staff", "rentals", "training_reports"):
        assert spark.read.parquet(str(tmp_path / "t" / name)).count() == spark.read.parquet(f"{base}/{name}.parquet").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_column_reads_its_default_from_old_files(spark, data_root, tmp_path, folder):
    base, out = os.path.join(data_root, folder), str(tmp_path / "log")
    found = statement_archive.statement_log_add_column(spark, base, out=out)
    assert_same(found, base, statement_archive.STATEMENT_LOG_ADD_COLUMN_SQL)
    assert found.where("rows = 0 and started_at < '2024-01-01'").count() == found.where("started_at < '2024-01-01'").count() > 0
    with_column = [os.path.exists(f"{out}/{f}") and "rows" in spark.read.parquet(f"{out}/{f}").columns
                   for f in os.listdir(out) if f.endswith(".parquet")]
    assert True in with_column and False in with_column


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_carry_the_stored_printer_keys(spark, data_root, tmp_path, folder):
    base, out = os.path.join(data_root, folder), str(tmp_path / "load")
    loaded = printers.printer_relational_load(spark, base, out=out).collect()
    ids = {r.doc_id: r.printer_id for r in printers.printer_fields(spark, base).collect()}
    jobs = {(r.doc_id, r.ordinal): r for r in printers.printer_jobs(spark, base).collect() if ids[r.doc_id] is not None}
    assert {(r.doc_id, r.ordinal) for r in loaded} == set(jobs) and len(loaded) == len(jobs)
    stored = spark.read.parquet(f"{out}/printers").collect()
    keys = {r.printer_id: r.printer_key for r in stored}
    assert len(stored) == len(keys) == len(set(keys.values())) and set(keys) == set(ids.values()) - {None}
    for r in loaded:
        job = jobs[r.doc_id, r.ordinal]
        assert r.printer_key == keys[r.printer_id] is not None and r.printer_id == ids[r.doc_id]
        assert (r.owner, r.pages, r.color) == (job.owner, job.pages, job.color)
