"""Text jobs checked against plain-Python versions of the same rules."""

import os
import random
from collections import defaultdict

import duckdb
import pytest
import regex

from relspark.functions.stem import STOP_WORDS, normalize_token, stem
from relspark.functions.text import similarity, trigram_words, trigrams, word_similarity


def _lines(base):
    return duckdb.sql(f"SELECT line_id, line, source FROM '{base}/fortune_lines.parquet'").fetchall()


def _tokens(line):
    if line is None:
        return []
    return [m.replace("\u0130", "i").lower() for m in _words(line)]


def _words(text):
    return regex.findall(r"[\p{L}\p{N}]+", text)


def _english(base):
    out = defaultdict(list)
    for line_id, line, _ in _lines(base):
        for pos, tok in enumerate(_tokens(line), start=1):
            lex = normalize_token(tok)
            if lex is not None:
                out[(line_id, lex)].append(pos)
    return out


@pytest.mark.parametrize("word,expected", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "tie"), ("agreed", "agre"), ("hopping", "hop"),
    ("hoping", "hope"), ("generously", "generous"), ("relational", "relat"), ("conditional", "condit"),
    ("consignment", "consign"), ("dying", "die"), ("news", "news"), ("abilities", "abil"),
    ("generalization", "general"), ("napping", "nap"), ("journey", "journey"), ("crying", "cri"),
])
def test_porter2_known_stems(word, expected):
    assert stem(word) == expected


def test_stop_words_are_dropped():
    assert normalize_token("The") is None and "the" in STOP_WORDS
    assert normalize_token("Napping") == "nap"
    assert normalize_token("東京") == "東京"


def test_trigram_similarity_examples():
    assert similarity("he", "she") == pytest.approx(1 / 6)
    assert similarity("", "") == 0.0
    assert word_similarity(set(trigrams("He looks good")), "She is beautiful") == pytest.approx(1 / 14)
    assert word_similarity(set(trigrams("kaiueo")), "aiueo") == pytest.approx(4 / 7)
    assert word_similarity(set(trigrams("aiueo")), "kaiueo") == pytest.approx(2 / 3)


def _naive_word_similarity(phrase, text, strict):
    a = set(trigrams(phrase))
    words = trigram_words(text)
    best = 0.0
    if strict:
        for s in range(len(words)):
            for e in range(s, len(words)):
                r = set(g for w in words[s:e + 1] for g in w)
                best = max(best, len(a & r) / len(a | r))
        return best
    seq = [g for w in words for g in w]
    for s in range(len(seq)):
        for e in range(s, len(seq)):
            r = set(seq[s:e + 1])
            best = max(best, len(a & r) / len(a | r))
    return best


def test_word_similarity_matches_brute_force():
    rng = random.Random(7)
    vocab = ["so", "much", "for", "the", "plan", "planet", "forest", "sour", "a", "muchness", "then"]
    for _ in range(300):
        text = " ".join(rng.choice(vocab) for _ in range(rng.randint(1, 8)))
        for strict in (False, True):
            want = _naive_word_similarity("So much for the plan", text, strict)
            got = word_similarity(set(trigrams("So much for the plan")), text, strict)
            assert got == pytest.approx(want)
            pruned = word_similarity(set(trigrams("So much for the plan")), text, strict, at_least=0.5)
            assert (pruned >= 0.5) == (want >= 0.5)
            if want >= 0.5:
                assert pruned == pytest.approx(want)
