"""Profile, key, sample and XML jobs checked against plain-Python versions of their rules."""

import base64
import hashlib
import hmac
import json
import os
from collections import Counter

import duckdb
import pytest

from relspark.functions.json_doc import canonical_text
from relspark.plans import printers, profiles, readings, staff_documents, staff_keys
from tests import xml_plain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(base, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{base}/{table}.parquet'").fetchall()


def _profile(doc):
    if doc is None:
        return None
    try:
        obj = json.loads(doc)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def test_profile_fields(spark, base):
    got = {r.emp_id: tuple(r)[1:] for r in staff_documents.staff_profile_fields(spark, base).collect()}
    for emp_id, doc in _rows(base, "staff", "emp_id, profile"):
        obj = _profile(doc)
        if obj is None:
            assert got[emp_id] == (False, None, None, None, None, None)
        else:
            assert got[emp_id] == (True, *[_text(obj.get(k)) for k in staff_documents.PROFILE_FIELDS])


def test_gender_frequency_and_contains(spark, base):
    objs = {i: _profile(d) for i, d in _rows(base, "staff", "emp_id, profile")}
    want = Counter(o["gender"] for o in objs.values() if o is not None and "gender" in o and o["gender"] is not None)
    assert {r.gender: r.n for r in staff_documents.gender_frequency(spark, base).collect()} == dict(want)
    want_ids = {i for i, o in objs.items() if o is not None and o.get("gender") == "Female"}
    assert {r.emp_id for r in staff_documents.staff_profile_contains(spark, base).collect()} == want_ids


def test_profile_normalize(spark, base):
    got = {r.emp_id: r.profile_canonical for r in staff_documents.staff_profile_normalize(spark, base).collect()}
    for emp_id, doc in _rows(base, "staff", "emp_id, profile"):
        obj = _profile(doc)
        if obj is None:
            assert got[emp_id] is None
            continue
        keys = sorted(obj, key=lambda k: (len(k.encode()), k.encode()))
        assert json.loads(got[emp_id]) == obj
        assert list(json.loads(got[emp_id])) == keys
        assert canonical_text(got[emp_id]) == got[emp_id]


def test_pseudonymize(spark, base):
    key = "change-this-secret"

    def token(x):
        return None if x is None else hmac.new(key.encode(), str(x).encode(), hashlib.sha256).hexdigest()

    got = staff_keys.staff_pseudonymize(spark, base, key=key).collect()
    staff = _rows(base, "staff", "emp_id, manager_id")
    rentals = _rows(base, "rentals", "rental_id, staff_id")
    want = Counter([("staff", None, token(e), token(m)) for e, m in staff]
                   + [("rentals", r, token(s), None) for r, s in rentals])
    assert Counter(tuple(r) for r in got) == want


def test_encrypt_round_trip(spark, base):
    rows = staff_keys.staff_encrypt_columns(spark, base).collect()
    assert rows and all(r.round_trip_ok for r in rows)
    assert all(r.name_enc is None or r.name_enc != r.name_restored for r in rows)
    key = base64.b64encode(b"another key of 32 bytes, exactly").decode()
    assert all(r.round_trip_ok for r in staff_keys.staff_encrypt_columns(spark, base, key_b64=key).collect())


def test_samples(spark, base):
    ids = {i for (i,) in _rows(base, "staff", "emp_id")}
    a = [r.emp_id for r in staff_keys.staff_sample_rows(spark, base, n=100, seed=1).collect()]
    b = [r.emp_id for r in staff_keys.staff_sample_rows(spark, base, n=100, seed=1).collect()]
    assert len(a) == len(set(a)) == 100 and set(a) == set(b) and set(a) <= ids
    assert staff_keys.staff_sample_rows(spark, base, n=10 ** 6).count() == len(ids)
    with pytest.raises(ValueError):
        staff_keys.staff_sample_rows(spark, base, n=-1)
    kept = [r.emp_id for r in staff_keys.staff_sample_percent(spark, base, p=10, seed=5).collect()]
    n = len(ids)
    assert abs(len(kept) - n * 0.1) <= 4 * (n * 0.1 * 0.9) ** 0.5 and len(set(kept)) == len(kept)
    groups = Counter(r.grp for r in staff_keys.staff_random_groups(spark, base, k=7, seed=2).collect())
    assert set(groups) == set(range(1, 8)) and max(groups.values()) - min(groups.values()) <= 1
    assert sum(groups.values()) == n


def test_column_profile(spark, base):
    staff = _rows(base, "staff", ", ".join(profiles.STAFF_SCALAR_COLUMNS))
    got = {r.column_name: r for r in profiles.staff_column_profile(spark, base).collect()}
    for j, col in enumerate(profiles.STAFF_SCALAR_COLUMNS):
        values = [row[j] for row in staff]
        present = [v for v in values if v is not None]
        assert got[col].null_frac == pytest.approx((len(values) - len(present)) / len(values))
        exact = len(set(present))
        assert abs(got[col].n_distinct - exact) <= 0.05 * exact + 1
        counts = Counter(_key(v) for v in present)
        tops = got[col].top_values
        assert len(tops) == min(5, len(counts))
        cut = sorted(counts.values(), reverse=True)[len(tops) - 1]
        for t in tops:
            assert t["count"] == counts[_key(t["value"])] and t["count"] >= cut
        if got[col].quartiles is not None:
            ordered = sorted(present)
            for q, text in zip((0.25, 0.5, 0.75), got[col].quartiles):
                positions = [k for k, v in enumerate(ordered) if str(v) == text or _same(v, text)]
                assert positions, (col, text)
                target = q * len(ordered)
                assert min(abs(p - target) for p in positions) <= 0.01 * len(ordered) + 1


def _key(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return str(v)


def _same(v, text):
    try:
        return float(v) == float(text)
    except (TypeError, ValueError):
        return str(v) == text


def test_table_sizes(spark, base):
    got = profiles.table_size_profile(spark, base).where("column_name IS NULL").collect()
    for r in got:
        assert r.rows == _rows(base, r.table_name, "count(*)")[0][0]
        assert r.bytes > 0


def test_printers(spark, base):
    docs = _rows(base, "printer_docs", "doc_id, doc")
    assert sorted(tuple(r) for r in printers.printer_fields(spark, base).collect()) == \
        sorted(xml_plain.fields(i, d) for i, d in docs)
    assert sorted(tuple(r) for r in printers.printer_jobs(spark, base).collect()) == \
        sorted(j for i, d in docs for j in xml_plain.jobs(i, d))
    owners = Counter()
    for i, d in docs:
        for o in {j[3] for j in xml_plain.jobs(i, d)}:
            if o is not None and "user_1" in o.lower():
                owners[o] += 1
    assert {r.owner: r.docs for r in printers.printer_owner_values(spark, base).collect()} == dict(owners)


def test_daily_quantiles(spark, base):
    groups = {}
    rows = duckdb.sql(f"""
        SELECT DISTINCT ON (reading_id) sensor_id, CAST(timezone('UTC', event_time) AS DATE), CAST(temperature AS DOUBLE)
        FROM '{base}/readings.parquet' WHERE temperature IS NOT NULL AND temperature <> -999.99""").fetchall()
    for sensor, day, t in rows:
        groups.setdefault((sensor, day), []).append(t)
    got = readings.readings_daily_quantiles(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.sensor_id, r.day)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [k + 1 for k, x in enumerate(vals) if x == v]
            assert ranks
            assert min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_profile_entries(spark, base):
    want = []
    for emp_id, doc in _rows(base, "staff", "emp_id, profile"):
        obj = _profile(doc)
        if obj is not None:
            want += [(emp_id, k, _text(v)) for k, v in obj.items()]
    got = sorted(tuple(r) for r in staff_documents.staff_profile_entries(spark, base).collect())
    assert got == sorted(want)


def test_hash_partitions(spark, base):
    from relspark.plans import staff
    got = {r.remainder: (r.rows, r.keys) for r in staff.staff_hash_partitions(spark, base, modulus=4).collect()}
    rows = _rows(base, "staff", "manager_id")
    assert sum(v[0] for v in got.values()) == len(rows)
    assert set(got) <= {0, 1, 2, 3}
    assert sum(v[1] for v in got.values()) == len({m for (m,) in rows if m is not None})
    labels = staff.hash_partition(staff.F.col("manager_id"), 4)
    df = spark.createDataFrame([(None,), (7,)], "manager_id bigint").select(labels.alias("r")).collect()
    assert df[0].r == 0
