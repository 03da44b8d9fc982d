"""Vector searches against brute force, the quality filter and the pipeline. All rows are made up or from the tables."""

import numpy as np
import pytest

import corpus_pipeline
from relspark.llm import norm_buckets, prefix_forest, resampling

SCHEMA = "vec_id long, vector array<double>, score int, dim int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    x = np.floor(rng.standard_normal((900, 12)) * rng.uniform(1, 40, (900, 1)))
    x[5] = x[6] = x[7]
    return x


def table(spark, vectors):
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = [*vectors.tolist(), *odd]
    return spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(rows)], SCHEMA)


def brute(vectors, query, k):
    ids = np.delete(np.arange(len(vectors)), query)
    score = vectors[ids] @ vectors[query]
    return [(int(ids[i]), int(score[i])) for i in np.lexsort((ids, -score))[:k]]


def test_top_products_are_exact(spark, vectors):
    rows = table(spark, vectors)
    got = {}
    for r in norm_buckets.top_products(rows, rows.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: brute(vectors, q, 5) for q in range(0, 900, 10)}


def test_coordinate_pruning_keeps_every_close_direction():
    rng = np.random.default_rng(8)
    x = rng.standard_normal((4000, 5))
    x /= np.sqrt((x * x).sum(1))[:, None]
    for q in x[:50]:
        for cosine in (0.5, 0.8, 0.99):
            assert set(np.flatnonzero(x @ q >= cosine)) <= set(norm_buckets._near_coordinates(x, q, cosine))


def test_forest_recall(spark, vectors):
    rows = table(spark, vectors)
    hits = 0
    for r in prefix_forest.nearest(rows, rows.where("vec_id % 10 = 0"), 10).collect():
        assert r.score == vectors[r.query_id] @ vectors[r.vec_id]
        hits += r.vec_id in {i for i, _ in brute(vectors, r.query_id, 10)}
    assert hits >= 0.9 * 900


@pytest.mark.parametrize("size", [2, 15, 21, 30, 300])
def test_forest_fills_small_blocks(size):
    x = np.random.default_rng(size).standard_normal((size, 12))
    x[size // 2:] = x[-1]
    x /= np.sqrt((x * x).sum(1))[:, None]
    ids = np.arange(size)
    found = prefix_forest.forest_search(1.5)(ids, x, ids, x, 20)
    assert np.bincount(found[0], minlength=size).tolist() == [min(20, size - 1)] * size
    assert not (found[0] == found[1]).any()


def test_resampling_keeps_clean_text(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    kept = {r.doc_id for r in resampling.resampled_documents(spark, sf).collect()}
    clean = {r.doc_id for r in labels.where("quality = 1 and toxic = 0").collect()}
    bad = {r.doc_id for r in labels.collect()} - clean
    assert len(clean & kept) >= 0.98 * len(clean) and len(bad & kept) <= 0.3 * len(bad)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two")], "doc_id long, text string")
    assert resampling.resample(docs, labels.where("false")).count() == 3


def test_resampling_finds_unwanted_text_without_labels(spark):
    """Made-up texts: one in ten is of a kind that no label names. Copies of a clean text stay."""
    rng = np.random.default_rng(5)
    common = np.array([f"plain{i}" for i in range(400)])
    odd = np.array([f"junk{i}" for i in range(20)])
    rows = []
    for i in range(3000):
        words = rng.choice(common, 60, replace=False)
        if i % 10 == 3:
            words[:20] = rng.permutation(odd)
        rows.append((i, " ".join(words) if i % 10 != 4 else "one clean notice that many pages repeat word for word"))
    docs = spark.createDataFrame([*rows, (3000, None), (3001, ""), (3001, "")], "doc_id long, text string")
    labels = docs.where("doc_id % 10 != 3 and doc_id % 3 = 0").selectExpr("doc_id", "1 as quality", "0 as toxic")
    kept = [r.doc_id for r in resampling.resample(docs, labels).collect()]
    assert sorted(kept) == [*(i for i in range(3001) if i % 10 != 3), 3001, 3001]


def test_pipeline_stages_follow_each_other(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns, name
        docs = after
    left = {r.doc_id for r in docs.collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, odd).collect()}
    assert left == packed and 0 < len(left) < 1000
