"""Target sampling, quality rules by group and clustering against plain versions. All rows are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from relspark.llm import curve_clusters, group_rules, target_sampling, text_measures
from relspark.llm.words import chunks

DOCS = "doc_id long, text string, lang string, source string, n_words string, score double, rank int"
ODD_TEXTS = [None, "", " \n ", "one", "A-b Éa\x00x A-b", "a b c a b c", "\na\n\na\n a\na", "a\r\na\r\n", "x\nx",
             "# <b> é é é é é", "ab, " * 50_000, "unbroken" * 20_000]


def docs(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, "n", 0.5, 1) for i, t in enumerate(texts)], DOCS)


def prose(rng, words, n):
    return " ".join(rng.choice(words, n))


# --- target sampling ----------------------------------------------------------------------------

def plain_features(text, longest):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return words, runs


def plain_draw(texts, target, percent, longest, buckets, least_words, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    raw = Counter(bucket(r) for t in texts for r in plain_features(t, longest)[1])
    wanted = Counter(bucket(r) for t in target for r in plain_features(t, longest)[1])
    s, t = sum(raw.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((raw[b] + 1) * (t + buckets))))
    rows, able = [], []
    for i, text in enumerate(texts):
        words, runs = plain_features(text, longest)
        weight = sum(gain(bucket(r)) for r in runs)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(runs), weight, score, None])
        if len(words) >= least_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        rows[i][4] = rank
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 50)])
def test_draw_matches_plain_rule(spark, longest, buckets):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "naïve"]
    texts = [*ODD_TEXTS, *[prose(rng, words, int(n)) for n in rng.integers(1, 60, 200)], "same text " * 12, "same text " * 12]
    target = [prose(rng, words[:20], 30) for _ in range(5)] + [None]
    got = target_sampling.draw_like(docs(spark, texts).repartition(5), docs(spark, target), 25, longest, buckets, 10, 7)
    assert sorted(tuple(r) for r in got.collect()) == plain_draw(texts, target, 25, longest, buckets, 10, 7)


def test_draw_prefers_target_text_and_takes_empty_tables(spark):
    rng = np.random.default_rng(5)
    farm, law = [f"farm{i}" for i in range(50)], [f"law{i}" for i in range(50)]
    texts = [prose(rng, farm if i % 10 else law, 40) for i in range(300)]
    got = target_sampling.draw_like(docs(spark, texts), docs(spark, [prose(rng, law, 400)]))
    assert {r.doc_id for r in got.where("rank is not null").collect()} == set(range(0, 300, 10))
    none = docs(spark, []).where("false")
    assert target_sampling.draw_like(none, none).collect() == []
    assert target_sampling.draw_like(docs(spark, texts), none).count() == 300


# --- quality rules --------------------------------------------------------------------------------

def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_measures_match_plain_counts():
    rng = np.random.default_rng(1)
    parts = ["a", "b", "é", "\n", " ", "\r\n", "#", "word", "\t"]
    texts = [*ODD_TEXTS, *["".join(rng.choice(parts, int(n))) for n in rng.integers(0, 200, 300)]]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    for limit in (100, 1 << 22):
        got = [row for b in chunks([batch], limit=limit) for row in np.column_stack(text_measures.measure(b["text"])).tolist()]
        assert got == [plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def judged(spark):
    rng = np.random.default_rng(2)
    short, long = [f"w{i}" for i in range(900)], [f"longerword{i}" for i in range(900)]
    rows = []
    for i in range(900):
        words = short if i % 3 else long  # the second language has words three times as long
        text = prose(rng, words, 120)
        if i % 30 == 0:  # German text whose words are as short as in the other language
            text = prose(rng, short, 120)
        if i % 30 == 1:
            text += " ###" * 10
        rows.append((i, text, "de" if i % 3 == 0 else "en", "hot" if i % 5 else f"s{i % 4}", "n", 0.5, 1))
    rows += [(900 + i, t, None, None, "n", 0.5, 1) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, DOCS).repartition(4)
    return rows, table, {r.doc_id: r for r in group_rules.judge(table).collect()}


def test_limits_follow_the_language(judged):
    rows, _, got = judged
    assert len(got) == len(rows)
    assert {i for i in range(900) if not got[i].kept} == {i for i in range(900) if i % 30 in (0, 1)}
    for i, text in enumerate(ODD_TEXTS):
        n_words, *_, repeated = plain_counts(text)
        assert got[900 + i].base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not got[900 + i].kept


def test_sketches_merge_exactly_and_hold_quantiles(spark, judged):
    measured = text_measures.with_measures(judged[1].where("doc_id < 900"), ["doc_id", "lang", "source"])
    whole = group_rules.sketches(measured)
    parts = group_rules.sketches(measured.where("doc_id % 2 = 0")).union(group_rules.sketches(measured.where("doc_id % 2 = 1")))
    limits = [{r.lang: r.allowed for r in group_rules.limits(s, ["lang"]).collect()} for s in (whole, parts)]
    assert limits[0] == limits[1]
    rate = np.sort([r.word_chars / r.n_words for r in measured.where("lang = 'en'").collect()])
    a, b = rate[math.ceil(0.25 * len(rate)) - 1], rate[math.ceil(0.75 * len(rate)) - 1]
    low, high = limits[0]["en"]["word_chars"]
    assert low + high == pytest.approx(a + b, rel=2 * group_rules.ERROR)


def test_rules_take_empty_tables(spark):
    assert group_rules.judge(docs(spark, []).where("false")).collect() == []


# --- clustering ---------------------------------------------------------------------------------------

def test_curve_visits_neighbours():
    for dim, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dim, indexing="ij"), -1).reshape(-1, dim)
        places = [p.tobytes() for p in curve_clusters.curve_places(cells, bits)]
        assert len(set(places)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def plain_clusters(vectors, k, rounds, seed):
    """k-means in Python integers over ``{vec_id: vector}``."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda: {i: min((far(v, c), j) for j, c in enumerate(centroids)) for i, v in vectors.items()}
    for _ in range(rounds):
        groups = {}
        for i, (_, j) in place().items():
            groups.setdefault(j, []).append(vectors[i])
        for j, mine in groups.items():
            centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (j, d, hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, (d, j) in place().items()}


@pytest.mark.parametrize("scale,size", [(30, 900), (1_000_000, 200), (30, 3)])
def test_clusters_match_plain_rule(spark, scale, size):
    rng = np.random.default_rng(size)
    middles = rng.integers(-3 * scale, 3 * scale, (6, 4))
    x = middles[rng.integers(0, 6, size)] + rng.integers(-scale, scale, (size, 4))
    x[: size // 3] = x[0]  # one vector holds a third of all rows
    vectors = dict(enumerate(x.tolist()))
    odd = [None, [], [1.0, 2.0], [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1e300] * 4]
    rows = [(i, [float(c) for c in v], "x") for i, v in vectors.items()] + [(size + i, v, "x") for i, v in enumerate(odd)]
    got = curve_clusters.cluster(spark.createDataFrame(rows, "vec_id long, vector array<double>, cluster string"), 4, 5, 4)
    want = plain_clusters(vectors, 5, 4, 2)
    got = got.collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want
    total = Counter()
    for j, d, _ in want.values():
        total[j] += d
    assert {(r.cluster, r.cluster_inertia, r.inertia) for r in got} == {(j, n, sum(total.values())) for j, n in total.items()}


def test_boxes_rule_out_far_centroids_only():
    rng = np.random.default_rng(9)
    ruled_out = 0
    for _ in range(200):
        x = rng.integers(-20, 20, (30, 3)) + rng.integers(-100, 100, 3)
        centroids = rng.integers(-120, 120, (12, 3))
        able = curve_clusters.box_candidates(x.min(0), x.max(0), centroids)
        assert set(curve_clusters.nearest(x, centroids)[0]) <= set(able)
        ruled_out += 12 - len(able)
    assert ruled_out > 1200


def test_clusters_take_empty_tables(spark):
    assert curve_clusters.cluster(spark.createDataFrame([], "vec_id long, vector array<double>"), 4).collect() == []
