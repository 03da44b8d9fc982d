"""Text operators against plain-Python versions of their rules. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from relspark.llm import byte_bpe, context_tree, near_duplicates, packing, page_text, resampling, shared_passages
from relspark.llm import word_languages
from relspark.llm import words as W
from relspark.llm.components import components
from relspark.llm.phrase_index import PhraseIndex
from relspark.llm.transducer import Lexicon, compile_lexicon

SCHEMA = "doc_id long, text string, anchor string, ids int, bands int, length int, sequence_id int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def table(spark, texts):
    """Texts with ids from 0 on and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None, 7, 3) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(3000)]
    base = [rng.choices(words, k=rng.randrange(60, 400)) for _ in range(30)]
    out = [" ".join(b) for b in base]
    for b in base[:12]:  # near copies
        c = list(b)
        for _ in range(rng.randrange(0, 6)):
            c[rng.randrange(len(c))] = "changed"
        out.append("\n".join(c).upper())
    shared = " ".join(base[3][:55])
    out += [f"{' '.join(rng.choices(words, k=30))} {shared} tail {i}" for i in range(5)]
    return [*out, out[0], out[0], None, "", "  \t", "one", "One", "two three", "é" * 30000, "a b c d e", "\x00 \x1c \x85x"]


def test_near_duplicates_match_all_pairs(spark, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_crowds_of_near_copies_keep_every_link(spark, percent):
    """Made-up crowd: copies of one text with 0 to 40 words changed, so that few pairs are links."""
    rng = random.Random(percent)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(240):
        copy = list(base)
        for at in rng.sample(range(300), rng.choice([1, 8, 14, 20, 40])):
            copy[at] = f"x{rng.randrange(400)}"
        texts.append(" ".join(copy))
    texts += [" ".join(t.split()[:-3]) for t in texts[::9]]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b)]
    for _ in range(20):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(table(spark, texts), percent).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    members = spark.createDataFrame([(0, i, i) for i in range(len(texts))], "crowd long, x long, part long")
    proposed = near_duplicates._crowd_pairs(members, table(spark, texts), percent)
    assert proposed.count() < 0.4 * len(texts) ** 2 / 2


@pytest.mark.parametrize("links", [
    [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(1000)], [(500, i) for i in range(400)], [(3, 2), (2, 3), (9, 5)], []])
def test_components_need_few_jobs(spark, links):
    """A chain in mixed order, a star, repeated links and none."""
    root = {x: x for link in links for x in link}
    for _ in root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    sc = spark.sparkContext
    table = spark.createDataFrame(links, "a long, b long").coalesce(1)
    sc.setJobGroup(f"components-{len(links)}", "")
    found = components(table)
    jobs = sc.statusTracker().getJobIdsForGroup(f"components-{len(links)}")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert {r.node: r.component for r in found.collect()} == root
    assert 0 < len(jobs) <= 12


def test_counting_ngrams_takes_little_memory():
    column = pa.array([" ".join(f"w{i}x{j}" for j in range(250)) for i in range(4000)])
    batch = pa.record_batch([column], names=["text"])
    tracemalloc.start()
    for _ in resampling._count_buckets(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 160 << 20


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_rarely_miss_a_pair_at_the_threshold(percent):
    column = pa.array(["one two three four five six"])
    rows = near_duplicates.band_rows(percent / 100)
    batch = next(near_duplicates._describe([pa.record_batch([pa.array([1]), column], names=["doc_id", "text"])], rows))
    assert (1 - (percent / 100) ** rows) ** len(batch.column("bands")[0]) < 1e-6


def test_repeated_passages_match_all_windows(spark, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for a in range(len(words) - 49):
            window = tuple(words[a:a + 50])
            if seen.setdefault(window, i) < i:
                gone |= set(range(a, a + 50))
        want[i] = (len(words), len(gone), b" ".join(w for a, w in enumerate(words) if a not in gone).decode())
    got = shared_passages.without_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    kept = {r.doc_id: r.kept for r in shared_passages.without_repeats(table(spark, texts), keep_layout=True).collect()}
    assert kept[len(texts) - 7] == "  \t" and kept[0] == texts[0]


def test_phrase_index_finds_smallest_owner():
    rng = np.random.default_rng(3)
    strings, owners = rng.integers(0, 6, (500, 3)), rng.integers(0, 99, 500)
    asked = rng.integers(0, 8, (300, 3))
    want = [min((o for s, o in zip(strings.tolist(), owners.tolist()) if s == a), default=-1) for a in asked.tolist()]
    assert PhraseIndex(strings, owners).smallest_owner(asked, -1).tolist() == want


def test_lexicon_holds_exactly_its_words():
    rng = random.Random(2)
    words = sorted({bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) for _ in range(300)})
    lexicon = Lexicon(compile_lexicon(words, [[i, i + 1] for i in range(len(words))]))
    others = [b"", b"abcabcabc", b"z"]
    assert lexicon.find([*words, *others]) == [np.array([i, i + 1], "<u4").tobytes() for i in range(len(words))] + [None] * 3


def test_byte_bpe_matches_tokenizer_and_round_trips(spark, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, "a<|endoftext|> b", "x  y\n\n z ", "it's we'll 12 ½ \xa0 　中😀"]
    got = byte_bpe.decode(byte_bpe.encode(table(spark, odd), path, lexicon_words=500), path).collect()
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (odd[r.doc_id] or "")
    assert len(got) == len(odd)


def test_packing_fills_sequences_without_gaps(spark, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(table(spark, texts), path)
    rows = packing.pack(pieces).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: r.start):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


@pytest.mark.parametrize("cached", [3, 1000])
def test_words_share_token_ids(monkeypatch, cached):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "CACHED_WORDS", cached)
    ids, encoded = packing.WordIds(Path(path).read_text(encoding="utf-8")), []

    class Counted:
        normalizer, pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer

        def encode(self, text, **options):
            encoded.append(text)
            return tokenizer.encode(text, **options)

    ids.tokenizer = Counted()
    # Made-up words: letters whose marks stay with the punctuation, special tokens, contractions.
    words = ["tree", "Tree,", "TREE", "tree.", "don't.", "IT'S", "İ.", "H̱.", "été,", "中.", "a<|endoftext|>", "<|endoftext|>.", "A1.", "''"]
    for word in words * 3:
        assert np.frombuffer(ids[word.encode()], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids
        assert len(ids) <= cached
    assert not {"Tree,", "TREE", "tree."} & set(encoded)


@pytest.mark.parametrize("low,high,slack", [(1, 4097, 1.01), (1000, 3000, 1.01), (4096, 4097, 1), (1365, 1366, 1)])
def test_packing_plan_is_near_the_bound(low, high, slack):
    lengths = np.random.default_rng(1).integers(low, high, 9000)
    plan = packing.packing_plan(dict(Counter(lengths.tolist())))
    used = int((plan[:, 2] + (plan[:, 1] - plan[:, 0] - 1) // plan[:, 3]).max()) + 1
    bound = max(-(-int(lengths.sum()) // 4096), int((lengths > 2048).sum()), -(-len(lengths) // (4096 // low)))
    assert used <= math.ceil(bound * slack)


def test_workers_forget_token_ids_with_other_work(spark, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    assert packing.token_pieces(table(spark, texts).repartition(8), path).count() >= len(texts)

    def held(batches):
        import gc
        n = sum(isinstance(o, packing.WordIds) for o in gc.get_objects())
        yield from (pa.RecordBatch.from_arrays([pa.array([n] * b.num_rows)], names=["n"]) for b in batches)

    assert spark.range(0, 64, 1, 64).mapInArrow(held, "n long").where("n > 0").isEmpty()


def test_word_model_and_context_tree(spark, texts):
    training = texts[::2]
    counts = Counter(w for t in training for w in (t or "").encode().lower().split()) + Counter({None: len(training)})
    total, kinds = sum(counts.values()), len(counts)
    for r in context_tree.score(table(spark, texts), table(spark, training)).collect():
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert r.score < 0


def test_context_tree_chances_sum_to_one():
    import pyarrow as pa

    from relspark.llm import words as W
    seen, n = np.unique(context_tree.grams(W.texts(pa.array(["the cat sat", "the hat"] * 5)))[0], return_counts=True)
    tree = context_tree.grow(seen, n)
    for context in (b"\xff\xffthe", b"zzzzz", b"cat s"):
        grams = np.array([int.from_bytes(bytes([b]) + context[::-1] + b"\0\0", "big") for b in range(256)], np.uint64)
        assert (10 ** tree.prices(grams)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("cached", [0, 50, 4_000_000])
def test_context_tree_keeps_every_count(spark, texts, monkeypatch, cached):
    from relspark.llm import words as W
    monkeypatch.setattr(context_tree, "CACHED_GRAMS", cached)
    monkeypatch.setattr(context_tree, "SHARD_GRAMS", 2000)
    split = lambda text: (text or "").encode().lower().split()
    of = lambda tokens: context_tree.grams(W.texts(pa.array([b"".join(w + b" " for w in t).decode() for t in tokens])))[0]
    training = [split(t) for t in texts[::2]]
    tree = context_tree.grow(*np.unique(of(training), return_counts=True))
    counts = Counter(w for t in training for w in t)
    total = sum(counts.values()) + len(training) + len(counts) + 2
    want = []
    for tokens in map(split, texts):
        price, ends = tree.prices(of([tokens])), np.cumsum([len(w) + 1 for w in tokens] + [1])
        spelled = [price[a:b].sum() for a, b in zip([0, *ends], ends)]
        plain = [math.log10((n + 1) / total) for n in [*(counts[w] for w in tokens), len(training)]]
        want.append(sum(max(a, b) + math.log10((1 + 10 ** -abs(a - b)) / 2) for a, b in zip(spelled, plain)))
    got = {r.doc_id: r.score for r in context_tree.score(table(spark, texts), table(spark, texts[::2])).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, rel=1e-5)


def test_new_words_cost_little_more_than_in_the_word_model(spark, texts):
    fresh = [" ".join(f"{t[::-1]}{i}q" for t in text.split()[:80]) for i, text in enumerate(texts[:10])]
    for r in context_tree.score(table(spark, [*fresh, *texts[:10]]), table(spark, texts[10:30])).collect():
        assert math.isfinite(r.score) and r.score >= r.base_score - r.n_tokens * math.log10(2) - 1e-6


def test_languages_on_held_out_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    right = (word_languages.document_languages(spark, sf).where("held_out").join(docs, "doc_id")
             .selectExpr("avg(int(lang = lang_pred))").first()[0])
    assert right > 0.95
    field = word_languages.train(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the of and")], "doc_id long, text string")
    assert [r.lang_pred for r in word_languages.identify(odd, field).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]
    assert word_languages.identify(odd, None).where("lang_pred <> 'und' or score <> 0").isEmpty()


def test_page_text_leaves_out_what_is_no_article(spark, sf):
    weights = page_text.learn_weights(spark.read.parquet(f"{sf}/pages.parquet"))
    page = """<html><head><title>T</title><style>p{}</style></head><body><ul id="menu"><li><a href=x>Home</a></ul>
      <div><h1>Rain &amp; wind</h1><p>It   rained <b>hard</b> and<br>long last night.<script>if (a < b) {}</script></p>
      <aside>Also read this</aside><p>Roads were closed, 1 &lt; 2 of them for hours.<div class="cookie-notice">Cookies</div>
      <section class="comments"><p>Nice one!</p></section></div><footer>(c) us</footer>"""
    want = "Rain & wind\n\nIt rained hard and long last night.\n\nRoads were closed, 1 < 2 of them for hours."
    assert page_text.main_text(page, weights) == want
    assert [page_text.main_text(p, weights) for p in ("", "<p>", "plain words")] == ["", "", "plain words"]
    rows = spark.createDataFrame([(1, "u", None, 5), (2, None, page, 6)], "page_id long, url string, html string, text int")
    assert [r.text for r in page_text.extract(rows).orderBy("page_id").collect()][0] == ""


@pytest.mark.parametrize("open_, close", [
    ('<body class="has-sidebar"><div>', "</div></body>"), ('<body class="no-sidebar"><div>', "</div></body>"),
    ('<body class="widget"><div>', "</div></body>"), ('<body><article class="post has-header-image">', "</article></body>"),
    ('<body><div class="with-sidebar">', "</div></body>"), ('<body><div class="widget"><div id="banner">', "</div></div></body>")])
def test_page_text_keeps_articles_in_wrappers(open_, close):
    page = f"""<html>{open_}<nav>Home News Sport Weather Contact</nav><p>It rained hard and long last night.</p>
      <div class="ad">Buy now</div><p>Roads were closed for hours.</p>{close}<footer>(c) us</footer></html>"""
    assert page_text.main_text(page, {}) == "It rained hard and long last night.\n\nRoads were closed for hours."


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicates(empty).isEmpty()
    assert shared_passages.without_repeats(empty).isEmpty()
    assert context_tree.score(empty, empty).isEmpty()
    assert byte_bpe.encode(empty, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).isEmpty()
    assert packing.pack(packing.token_pieces(empty, os.path.join(TOKENIZERS, "word_bpe_49k.json"))).isEmpty()
    assert word_languages.train(empty.selectExpr("doc_id", "text", "text as lang")) is None


def test_digests_of_document_tokens(spark, sf):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").limit(20).collect()}
    got = {r.doc_id: r for r in byte_bpe.document_tokens(spark, sf).collect()}
    for i, text in docs.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    pieces = {(r.doc_id, r.piece): r for r in packing.packed_documents(spark, sf).collect()}
    words = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    i, text = next(iter(docs.items()))
    ids = np.array([*words.encode(text, add_special_tokens=False).ids, 1], "<u4")[:4096]
    assert pieces[i, 0].ids_crc32 == zlib.crc32(ids.tobytes())


ARTICLE = "<h1>Rain</h1><p>It rained hard and long last night.</p>"
ARTICLE_TEXT = "Rain\n\nIt rained hard and long last night."


@pytest.mark.parametrize("name", ["cookie-bar", "ad-slot", "comment-list", "comments-area", "site-footer", "related-posts",
                                  "cookie-consent", "share-buttons", "sidebar-left", "main-nav", "x ad"])
def test_page_text_leaves_out_parts_by_one_word_of_their_class(name):
    part = f'<div class="{name}">' + "<p>Other words that are no part of it.</p>" * 12 + "</div>"
    assert page_text.main_text(f"<body><article>{ARTICLE}</article>{part}</body>", {}) == ARTICLE_TEXT
    assert page_text.main_text(f"<body>{part}<div>{ARTICLE}{part}</div></body>", {}) == ARTICLE_TEXT


@pytest.mark.parametrize("tag", ['article class="entry hidden-comments"', 'article title="The hidden valley"', 'div class="post hidden-print"',
                                 'div class="no-sidebar"', 'div class="layout has_header_image"', 'div id="ad-free" data-x=""', "div class=a\"b"])
def test_page_text_keeps_articles_whose_attributes_name_other_parts(tag):
    assert page_text.main_text(f"<body><{tag}>{ARTICLE}</{tag.split()[0]}></body>", {}) == ARTICLE_TEXT


def test_page_text_leaves_out_comments_that_are_articles():
    comments = '<ol class="comments">' + '<li><article class="comment"><p>Nice one, thanks!</p></article>' * 9 + "</ol>"
    assert page_text.main_text(f"<body><article>{ARTICLE}</article>{comments}</body>", {}) == ARTICLE_TEXT


@pytest.mark.parametrize("piece", ["<script ", "<a href=\"", "<a '", "<div><i></b>", "<!-- ", "<", "<p class=\"ad\">", "</script", "<a =\" >"])
def test_page_text_takes_time_in_proportion_to_the_page(piece):
    for end in ("", ">", "\">"):
        start = time.perf_counter()
        page_text.main_text(piece * (200_000 // len(piece)) + end, {})
        assert time.perf_counter() - start < 3


def test_languages_of_text_without_spaces_and_across_chains():
    rng = random.Random(3)
    words = {"x": ["".join(rng.choices("abcdefg", k=6)) for _ in range(80)], "y": ["".join(rng.choices("qrstuvw", k=6)) for _ in range(80)]}
    say = lambda lang, n, gap=" ": gap.join(rng.choices(words[lang], k=n))
    field = word_languages.learn(pa.array([say("x", 50), say("y", 50)] * 20), ["x", "y"] * 20)
    # made-up text without spaces that changes its language after 2 KB
    read = word_languages.Read(W.texts(pa.array([say("x", 350, "") + say("y", 1000, ""), "é" * 3000, ""])))
    shares = read.chances(field)
    assert 0.7 < shares[:read.first[1], 1].mean() < 0.8
    assert read.first[3] - read.first[2] == 0 and read.first[2] - read.first[1] == 250
    # an unknown word takes the language around it, at every place of a chain
    for at in range(20, 80):
        mixed = [*rng.choices(words["y"], k=at), "zzzzzz", *rng.choices(words["y"], k=40)]
        assert word_languages.Read(W.texts(pa.array([" ".join(mixed)]))).chances(field)[at, 1] > 0.8


def test_numbers_are_no_letters(spark):
    field = word_languages.learn(pa.array(["the of and", "der die das"]), ["en", "de"])
    odd = spark.createDataFrame(list(enumerate(["½", "① 2", "Ⅷ", "中"])), "doc_id long, text string")
    found = [r.lang_pred for r in word_languages.identify(odd, field).orderBy("doc_id").collect()]
    assert found[:3] == ["und"] * 3 and found[3] != "und"


def test_recognising_languages_takes_little_memory():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(30_000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(2000)]  # made-up words, 4 MB
    batch = pa.record_batch([pa.array(range(2000)), pa.array(texts)], names=["doc_id", "text"])
    field = word_languages.learn(pa.array(["the of and", "der die das"]), ["en", "de"])
    tracemalloc.start()
    assert sum(b.num_rows for b in word_languages.recognise(iter([batch]), field)) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
