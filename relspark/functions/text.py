"""Text columns: word tokens, trigram sets and a case- and width-folded lookup form.

Trigram rule: lower-case the text, split it into words of Unicode letters and
digits (anything else separates), pad each word with two spaces in front and
one behind, and take the set of its three-character substrings. Similarity is
the Jaccard ratio of two sets, 0 when both are empty. The Column builders run
in the JVM; :func:`trigrams` is the same rule in Python for literal phrases.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_PATTERN = r"[\p{L}\p{N}]+"
_WORD = regex.compile(WORD_PATTERN)


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, in order (NULL text gives NULL)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def fold_case(text: Column) -> Column:
    """Lower-case with the simple (one-to-one) Unicode mapping.

    Spark's ``lower`` uses the full mapping, which turns the dotted capital I
    into two characters; the simple mapping, used for matching here, gives
    ``i``.
    """
    return F.lower(F.translate(text, "\u0130", "i"))


def fold_text(text: str) -> str:
    """:func:`fold_case` for Python strings."""
    return text.replace("\u0130", "i").lower()


def word_trigrams(word: Column) -> Column:
    """The trigrams of one (lower-case) word, in order: ``'  w'``, ``' wo'``, .., ``'d '``."""
    padded = F.concat(F.lit("  "), word, F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substr(padded, i, F.lit(3)))


def trigram_list(text: Column) -> Column:
    """All trigrams of ``text`` in text order, word by word (repeats kept)."""
    return F.flatten(F.transform(words(fold_case(text)), word_trigrams))


def trigram_set(text: Column) -> Column:
    return F.array_distinct(trigram_list(text))


def jaccard(a: Column, b: Column) -> Column:
    """``|a ∩ b| / |a ∪ b|`` of two distinct arrays, 0 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def trigrams(text: str | None) -> list[str]:
    """The trigram rule in Python (order of first appearance, no repeats)."""
    out: list[str] = []
    seen = set()
    for w in _WORD.findall(fold_text(text or "")):
        p = "  " + w + " "
        for i in range(len(w) + 1):
            g = p[i:i + 3]
            if g not in seen:
                seen.add(g)
                out.append(g)
    return out


def trigram_words(text: str | None) -> list[list[str]]:
    """The trigram list of every word of ``text``, in order."""
    out = []
    for w in _WORD.findall(fold_text(text or "")):
        p = "  " + w + " "
        out.append([p[i:i + 3] for i in range(len(w) + 1)])
    return out


def similarity(a: str | None, b: str | None) -> float:
    x, y = set(trigrams(a)), set(trigrams(b))
    u = len(x | y)
    return 0.0 if u == 0 else len(x & y) / u


def lookup_text(name: str | None) -> str | None:
    """Trim white space, NFKC-normalize, lower-case."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name.strip()).lower()


@F.pandas_udf(T.StringType())
def lookup_form(names: pd.Series) -> pd.Series:
    """Arrow-batched :func:`lookup_text`; apply it to distinct names, then join back."""
    return names.map(lookup_text)


def is_blank(text: Column) -> Column:
    """NULL, empty or only Unicode white space."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def word_similarity(phrase_set: set[str], text: str | None, strict: bool = False,
                    at_least: float = 0.0) -> float:
    """Best ``|A ∩ R| / |A ∪ R|`` over contiguous runs ``R`` of ``text``'s trigram sequence.

    ``A`` is ``phrase_set``. With ``strict`` a run must start at the first
    trigram of a word and end at the last trigram of a word. A best run
    starts and ends on a trigram of ``A`` (trimming others never lowers the
    ratio), so only those ends are tried. With ``at_least`` > 0 the result is
    exact when it reaches ``at_least``: a run holding more than
    ``|A| / at_least - |A|`` trigrams outside ``A`` cannot reach it, so runs
    stop growing there.
    """
    per_word = trigram_words(text)
    a = len(phrase_set)
    if a == 0 or not per_word:
        return 0.0
    max_extra = a / at_least - a if at_least > 0 else float("inf")
    best = 0.0
    if strict:
        for s in range(len(per_word)):
            if not any(g in phrase_set for g in per_word[s]):
                continue
            run: set[str] = set()
            shared = 0
            for e in range(s, len(per_word)):
                for g in per_word[e]:
                    if g not in run:
                        run.add(g)
                        if g in phrase_set:
                            shared += 1
                extra = len(run) - shared
                if extra > max_extra:
                    break
                if shared:
                    best = max(best, shared / (a + extra))
        return best
    seq = [g for w in per_word for g in w]
    hits = [i for i, g in enumerate(seq) if g in phrase_set]
    for s in hits:
        run = set()
        shared = 0
        for j in range(s, len(seq)):
            g = seq[j]
            if g not in run:
                run.add(g)
                if g in phrase_set:
                    shared += 1
                elif len(run) - shared > max_extra:
                    break
            if g in phrase_set:
                best = max(best, shared / (a + len(run) - shared))
    return best
