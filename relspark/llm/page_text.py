"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as one row of words and tags. Words of article text score above zero, tags and words of menus,
adverts and footers below. The weights are learned from pages that label their own content with an
``article`` element; pages without one are scored by the same weights. One linear scan finds the contiguous
run with the highest sum, which is the content region.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import words as W
from relspark.sources.tables import read_table

LABELLED_PAGES = 2000
LEAST_SEEN = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_PARTS = re.compile(r"[^_-]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements that never hold article text.
OUTSIDE = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Elements that hold the page or the article, whatever their class says.
WHOLE = {"html", "body", "main", "article"}
#: A class, id or role with one of these words marks such parts in other elements.
OUTSIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                 "comments", "cookie", "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar",
                 "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social",
                 "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words before a listed one that say what else the page has, as in ``no-sidebar``.
ABOUT_PAGE = {"has", "no", "with", "without", "hide", "hidden"}
COMMENTS = {"comment", "comments"}
#: On a page without heading or article element, a part with this share of its words is a wrapper.
WRAPPER_SHARE = 0.75


def attributes(rest: str) -> dict[str, str]:
    """Attribute names of a tag in lower case with their values."""
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(rest)}


def part_words(found: dict[str, str]) -> tuple[list[str], set[str]]:
    """The words of an element's class, id and role, and those that mark it as a part outside the article."""
    words, listed = set(), set()
    for name in " ".join(found.get(key, "") for key in ("class", "id", "role")).lower().split():
        parts = _PARTS.findall(name)
        words.update(parts)
        listed.update(part for before, part in zip(["", *parts], parts) if part in OUTSIDE_NAMES and before not in ABOUT_PAGE)
    return sorted(words), listed


@dataclass
class Parts:
    """Where marked elements begin that hold the heading or article; the words in each marked element but comments,
    and in the page (-1), without those in elements that never hold article text; and whether there is a heading."""

    wrappers: set[int]
    words: dict[int, int]
    headed: bool


def tokens(html: str) -> list[tuple[str, str, str]]:
    """The page as ``(kind, where, text)``: text runs, and tags (``break`` for block tags, ``tag`` for others).

    ``where`` names the innermost block element with its class, or the nearest part outside the article. An element
    that holds the page's heading or article is a wrapper, whatever its class says.
    """
    parts = Parts(set(), {}, False)
    row = list(_read(html, frozenset(), parts))
    wrappers = parts.wrappers
    if not parts.headed:
        wrappers = {begin for begin, words in parts.words.items() if begin >= 0 and 0 < words >= WRAPPER_SHARE * parts.words[-1]}
    return list(_read(html, wrappers, Parts(set(), {}, False))) if wrappers else row


def _read(html: str, wrappers: Set[int], parts: Parts) -> Iterator[tuple[str, str, str]]:
    """The tokens, where the class of the elements that begin at ``wrappers`` marks nothing.

    Fills ``parts``. Time is in proportion to the page: tags are only looked for up to the last ``>``, so each of them
    ends, and open elements are counted by name.
    """
    open_: list[tuple[str, str, int, bool]] = [("", "", -1, False)]
    depth: Counter = Counter()
    suspects: list[tuple[int, bool]] = []  # marked elements still open, and whether they hold comments
    at = words = 0

    def close(place: int) -> None:
        for name, _, begin, _ in open_[place:]:
            depth[name] -= 1
            if begin in parts.words:
                parts.words[begin] = words - parts.words[begin]
        while suspects and suspects[-1][0] >= open_[place][2]:
            suspects.pop()
        del open_[place:]

    last = html.rfind(">") + 1
    for m in _TOKEN.finditer(html, 0, last):
        if m.start() > at:
            words += 0 if open_[-1][3] else len(html[at:m.start()].split())
            yield "text", open_[-1][1], html[at:m.start()]
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            place = next(i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag) if depth[tag] > 0 else 0
            name = open_[place][1] if place else tag
            if place:
                close(place)
        else:
            has = attributes(m["rest"])
            names, listed = part_words(has)
            if tag in {"h1", "main", "article"} and not listed & COMMENTS:
                parts.headed = True
                parts.wrappers.update(begin for begin, comments in suspects if tag != "article" or not comments)
                suspects = [s for s in suspects if s[0] not in parts.wrappers]
            marked = bool(listed) and tag not in WHOLE and m.start() not in wrappers
            never = tag in OUTSIDE or "hidden" in has or has.get("aria-hidden", "").lower() == "true"
            drop = marked or never
            name = " ".join(["outside" if drop else "in", tag, *names]) if tag not in INLINE or drop else open_[-1][1]
            if tag not in INLINE and open_[-1][0] == "p":
                close(len(open_) - 1)  # a block element ends an open paragraph
            if open_[-1][1].startswith("outside"):
                name = open_[-1][1]
            if tag not in VOID and not m["rest"].endswith("/"):
                open_.append((tag, name, m.start(), never or open_[-1][3]))
                depth[tag] += 1
                if marked:
                    suspects.append((m.start(), bool(listed & COMMENTS)))
                    if not open_[-1][3] and not listed & COMMENTS:
                        parts.words[m.start()] = words
        yield "tag" if tag in INLINE else "break", f"{m['end']}{tag} {name}", tag
    if at < len(html):
        rest = html[at:].partition("<")[0] if re.match(r"<[a-zA-Z/]", html[at:]) else html[at:]
        words += 0 if open_[-1][3] else len(rest.split())
        yield "text", open_[-1][1], rest
    if len(open_) > 1:
        close(1)
    parts.words[-1] = words


def label_counts(html: str) -> Counter:
    """Words and tags of a labelled page by kind, place and whether they lie in its ``article`` element."""
    seen, depth = Counter(), 0
    for kind, where, text in tokens(html):
        if kind != "text":
            if text == "article":
                depth += -1 if where[0] == "/" else 1
                continue
            seen[kind, where, depth > 0] += 1
        else:
            seen[kind, where, depth > 0] += len(text.split())
    return seen


def learn_weights(pages: DataFrame, labelled: int = LABELLED_PAGES) -> dict[tuple[str, str], float]:
    """Weights of words and tags by place, from at most ``labelled`` pages that hold an ``article`` element."""
    marked = pages.where(F.col("html").contains("<article") & F.col("html").contains("</article>"))
    # Ids are chosen first, so that no task receives the pages themselves.
    chosen = marked.select("page_id", F.xxhash64("html").alias("key")).orderBy("key", "page_id").limit(labelled)
    sample = marked.join(F.broadcast(chosen.select("page_id").distinct()), "page_id", "left_semi").select("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                total.update(label_counts(html))
        rows = [(*k, n) for k, n in total.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("kind", "place", "inside", "n"), r)) for r in rows], pa.schema(
            [("kind", pa.string()), ("place", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    counts = (sample.mapInArrow(run, "kind string, place string, inside boolean, n long")
              .groupBy("kind", "place").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("yes"),
                                            F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN))
    return {(r["kind"], r["place"]): weight(r["kind"], r["yes"], r["n"]) for r in counts.toLocalIterator()}


def weight(kind: str, inside: int, seen: int) -> float:
    """The log odds of lying inside; tags never score above zero."""
    odds = log((inside + 0.5) / (seen - inside + 0.5))
    return max(-3.0, min(1.0, odds)) if kind == "text" else max(-6.0, min(-0.1, odds))


def main_text(html: str, weights: dict[tuple[str, str], float]) -> str:
    """The blocks of the best region, joined by an empty line; empty when no run scores above zero."""
    row = tokens(html)
    best, start, end, total, begin = 0.0, 0, 0, 0.0, 0
    for i, (kind, where, text) in enumerate(row):
        score = weights.get((kind, where), 1.0 if kind == "text" else -0.1) * (len(text.split()) if kind == "text" else 1)
        if where.startswith("outside") or " outside " in where:
            score = -0.1  # left out below, so it may lie between two parts of an article
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, start, end = total, begin, i + 1
    blocks, block = [], []
    for kind, where, text in [*row[start:end], ("break", "", "")]:
        if kind == "text":
            block.append("" if where.startswith("outside") else unescape(text))
        elif kind == "tag":
            block.append(" " if text == "br" else "")
        else:
            if words := "".join(block).split():
                blocks.append(" ".join(words))
            block = []
    return "\n\n".join(blocks)


def extract(pages: DataFrame, labelled: int = LABELLED_PAGES) -> DataFrame:
    """``page_id, url`` and the main ``text`` of every page.

    Script, style, form, menu, advert, notice and comment elements inside the region are left out. White space
    within a block becomes one space. Null or empty html, and pages without content, give an empty text.
    """
    pages = pages.select("page_id", "url", "html")
    weights = pages.sparkSession.sparkContext.broadcast(learn_weights(pages, labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "html"):
            out = [main_text(html or "", weights.value) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(out, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.mapInArrow(run, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text and its length in characters for the whole ``pages`` table."""
    return extract(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
