"""Course results, their register and filled-in ids, against plain Python over the same reports."""

import datetime as dt
import json
import os
import re

import pytest

from relspark.functions.json_doc import array_objects
from relspark.operators.register import read_register
from relspark.plans import training
from relspark.sources.tables import read_table

# made-up documents with what each must give: (ordinal, course_id, title, score)
DOCS = [
    ('[{"course_id": 40, "title": "a b", "score": "87"}]', [(1, 40, "a b", 87)]),
    (' [ 1, null, {"x": 1}, [{}], {"course_id": "-007"} ]\n', [(3, None, None, None), (5, -7, None, None)]),
    ('[{"course_id": 1.0, "title": 5, "score": "5 "}]', [(1, None, None, None)]),
    ('[{"course_id": 1e1, "score": 2147483647}, {"score": 2147483648}, {"score": -2147483648}]',
     [(1, None, None, 2147483647), (2, None, None, None), (3, None, None, -2147483648)]),
    ('[{"course_id": 1, "course_id": 2, "title": "x", "title": null}]', [(1, 2, None, None)]),
    ('[{"note": {"course_id": 9}, "Course_id": 3, "title": "\\u00e9\\n\\"", "score": true}]', [(1, None, 'é\n"', None)]),
    ('[{"title": "", "score": "٣"}]', [(1, None, "", None)]),
    ('[{"course_id": 1}', []), ('[{"course_id": 1}] x', []), ('{"course_id": 1}', []), ("", []), (None, []), ("[]", []),
    ('[{"course_id": 01}]', []), ('[{"course_id": NaN}]', []), ("[" * 100_000, []),
    ('[{"course_id": ' + "9" * 5000 + ', "score": "' + "0" * 5000 + '1"}]', [(1, None, None, 1)]),
]


def test_array_objects(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DOCS)], "i int, doc string")
    got = {r.i: [tuple(x) for x in r.x] for r in df.select("i", array_objects(df.doc, training.FIELDS).alias("x")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(DOCS)}


def integer(v):
    if isinstance(v, bool) or not isinstance(v, (int, str)) or not re.fullmatch("-?[0-9]+", str(v), re.ASCII):
        return None
    return int(v) if abs(int(v)) < 2 ** 31 else None


def plain_results(spark, base):
    for r in read_table(spark, base, "training_reports").collect():
        try:
            found = json.loads(r.doc or "")
        except ValueError:
            continue
        for i, o in enumerate(found if isinstance(found, list) else [], 1):
            if isinstance(o, dict):
                title = o.get("title")
                yield (r.doc_id, i, r.emp_id, integer(o.get("course_id")), title if isinstance(title, str) else None,
                       integer(o.get("score")), r.sent_at)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def reports(spark, data_root, request):
    base = os.path.join(data_root, request.param)
    return base, list(plain_results(spark, base))


def test_json_rows(spark, reports):
    base, want = reports
    assert sorted(map(tuple, training.staff_json_rows(spark, base).collect()), key=str) == sorted([w[:6] for w in want], key=str)


def newest(results):
    found = {}
    for doc_id, i, emp, course, title, score, sent in sorted(results, key=lambda r: (r[6], r[0], r[1])):
        if emp is not None and course is not None:
            found[emp, course] = title, score
    return found


def test_register_takes_a_batch_once(spark, reports, tmp_path):
    base, results = reports
    cut = dt.datetime(2024, 7, 1)
    old, batch = newest(r for r in results if r[6] < cut), newest(r for r in results if r[6] >= cut)
    want = {("UPDATE" if k in old else "INSERT", *k, *v, *old.get(k, (None, None)))
            for k, v in batch.items() if old.get(k) != v or k not in old}
    out = str(tmp_path / "register")
    got = [tuple(r) for r in training.training_register_upsert(spark, base, out=out).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[0] == "UPDATE" for r in got) and any(r[0] == "INSERT" for r in got)
    assert training.training_register_upsert(spark, base, out=out).collect() == []
    stored = {(r.emp_id, r.course_id): (r.title, r.score) for r in read_register(spark, out).collect()}
    assert stored == newest(results)


def test_register_survives_a_stop_before_the_new_state(spark, reports, tmp_path, monkeypatch):
    base, results = reports
    out = str(tmp_path / "register")
    from relspark.operators import register
    write = register.write_table

    def stop(df, path, **options):
        if path.endswith("version=2"):
            raise RuntimeError("stopped")
        return write(df, path, **options)

    monkeypatch.setattr(register, "write_table", stop)
    with pytest.raises(RuntimeError):
        training.training_register_upsert(spark, base, out=out)
    monkeypatch.undo()
    assert training.training_register_upsert(spark, base, out=out).count() > 0
    assert {(r.emp_id, r.course_id): (r.title, r.score) for r in read_register(spark, out).collect()} == newest(results)


def test_course_ids_are_filled_in(spark, reports):
    base, results = reports
    got = {(r.doc_id, r.ordinal): r for r in training.training_course_ids(spark, base).collect()}
    assert len(got) == len(results)
    known = {}
    for _, _, _, course, title, _, _ in results:
        if course:
            known[title] = min(course, known.get(title, course))
    kept = {r[3] for r in results if r[3]}
    fresh = {}
    for doc_id, i, _, course, title, _, _ in results:
        row = got[doc_id, i]
        assert row.title == title
        if course:
            assert (row.course_id, row.origin) == (course, "kept")
        elif title is not None and title in known:
            assert (row.course_id, row.origin) == (known[title], "title")
        else:
            assert row.origin == "new" and row.course_id and row.course_id not in kept
            fresh.setdefault((title,) if title is not None else (doc_id, i), set()).add(row.course_id)
    assert all(len(ids) == 1 for ids in fresh.values())
    assert len(set.union(set(), *fresh.values())) == len(fresh)
