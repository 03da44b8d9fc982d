"""Tag dictionary jobs checked against plain-Python versions of their rules."""

import os
import tempfile
import unicodedata
import uuid
from collections import Counter

import duckdb
import pytest

from relspark.plans import tags as T
from relspark.streaming.tags import tag_dimension_stream


def _rows(base, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{base}/{table}.parquet'").fetchall()


def _lookup(s):
    return unicodedata.normalize("NFKC", s.strip()).lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_uuid_keys(spark, base):
    got = {r.tag_id: r.uuid for r in T.tag_uuid_keys(spark, base).collect()}
    for tag_id, name in _rows(base, "tags", "tag_id, name"):
        assert got[tag_id] == str(uuid.uuid5(uuid.NAMESPACE_DNS, name))
    assert T.uuid_v5 is not None


def test_uuid_known_answer(spark):
    df = spark.createDataFrame([("www.widgets.com",)], "name string")
    assert df.select(T.uuid_v5(df["name"])).first()[0] == "21f7f8de-8051-5b89-8680-0195ef798b6a"


def test_collisions_and_strict_lookup(spark, base):
    tags = _rows(base, "tags", "tag_id, name")
    counts = Counter(_lookup(n) for _, n in tags)
    want = sorted((i, n, _lookup(n), counts[_lookup(n)]) for i, n in tags if counts[_lookup(n)] > 1)
    assert sorted(tuple(r) for r in T.tag_name_collisions(spark, base).collect()) == want
    reqs = Counter(n for (n,) in _rows(base, "tag_requests", "name") if n is not None)
    want = sorted((n, "NOT_FOUND" if counts[_lookup(n)] == 0 else "TOO_MANY", counts[_lookup(n)], c)
                  for n, c in reqs.items() if _lookup(n) != "" and counts[_lookup(n)] != 1)
    assert sorted(tuple(r) for r in T.tag_lookup_strict(spark, base).collect()) == want


def _wanted_names(base):
    names = set()
    for name, deleted in _rows(base, "tag_requests", "name, deleted"):
        if deleted is True or name is None or name.strip() == "" or len(name) > 50:
            continue
        names.add(name)
    return names


def test_get_or_create_is_idempotent(spark, base):
    tags = dict((n, i) for i, n in _rows(base, "tags", "tag_id, name"))
    out = tempfile.mkdtemp(prefix="goc-")
    first = {r.name: (r.tag_id, r.created) for r in T.tag_get_or_create(spark, base, out=f"{out}/a").collect()}
    assert set(first) == _wanted_names(base)
    top = max(tags.values())
    new_ids = [i for i, created in first.values() if created]
    assert len(set(new_ids)) == len(new_ids) and all(i > top for i in new_ids)
    for name, (tag_id, created) in first.items():
        assert created == (name not in tags)
        if not created:
            assert tag_id == tags[name]
    written = spark.read.parquet(f"{out}/a/tags")
    again = {r.name: (r.tag_id, r.created) for r in T.tag_get_or_create(spark, base, out=f"{out}/b",
                                                                         tags=written).collect()}
    assert again == {n: (i, False) for n, (i, _) in first.items()}


def test_merge_requests(spark, base):
    tags = dict((n, i) for i, n in _rows(base, "tags", "tag_id, name"))
    latest = {}
    for req_id, name, deleted, at in _rows(base, "tag_requests", "req_id, name, deleted, requested_at"):
        if name is None or name == "":
            continue
        if name not in latest or (at, req_id) > latest[name][0]:
            latest[name] = ((at, req_id), bool(deleted))
    deletes = {n: tags[n] for n, (_, d) in latest.items() if d and n in tags}
    inserts = {n for n, (_, d) in latest.items() if not d and n not in tags}
    got = T.tag_merge_requests(spark, base).collect()
    assert {r.name: r.tag_id for r in got if r.action == "DELETE"} == deletes
    new = {r.name: r.tag_id for r in got if r.action == "INSERT"}
    assert set(new) == inserts and min(new.values()) > max(tags.values())


def test_orphans_and_sorted_listing(spark, base):
    requested = {n for (n,) in _rows(base, "tag_requests", "name")}
    want = sorted((i, n) for i, n in _rows(base, "tags", "tag_id, name") if n not in requested)
    assert sorted(tuple(r) for r in T.tag_orphan_sweep(spark, base).collect()) == want
    listing = T.tag_sorted_listing(spark, base).orderBy("position").collect()
    assert [r.position for r in listing] == list(range(1, len(listing) + 1))


def test_collation_order(spark):
    df = spark.createDataFrame([(1, "Storage"), (2, "storage"), (3, "J"), (4, "a"), (5, "éa"), (6, "eb")],
                               "tag_id bigint, name string")
    got = T.number_rows(df, [T.F.collate(T.F.col("name"), "UNICODE").asc(), T.F.col("tag_id").asc()],
                        out="p").orderBy("p").collect()
    assert [r.name for r in got] == ["a", "éa", "eb", "J", "storage", "Storage"]


def test_dimension_stream_survives_restart(spark, base):
    out = tempfile.mkdtemp(prefix="dim-")
    first = sorted(tuple(r) for r in tag_dimension_stream(spark, base, out=out).collect())
    again = sorted(tuple(r) for r in tag_dimension_stream(spark, base, out=out).collect())
    assert first == again
    names = [r[1] for r in first]
    ids = [r[0] for r in first]
    assert len(set(names)) == len(names) and len(set(ids)) == len(ids)
    tags = dict((n, i) for i, n in _rows(base, "tags", "tag_id, name"))
    wanted = set(tags)
    for name, deleted in _rows(base, "tag_requests", "name, deleted"):
        if deleted is not True and name is not None and name.strip() != "":
            wanted.add(name)
    assert set(names) == wanted
    assert all(tags.get(n, i) == i for i, n, _ in first)


def test_uuid_audit(spark, base):
    want = Counter()
    for _, name in _rows(base, "tags", "tag_id, name"):
        u = uuid.uuid5(uuid.NAMESPACE_DNS, name)
        want[(u.version, "rfc4122" if u.variant == uuid.RFC_4122 else "other", bool(u.node >> 40 & 1))] += 1
    got = {(r.version, r.variant, r.multicast): r.keys for r in T.tag_uuid_audit(spark, base).collect()}
    assert got == dict(want)
