"""Label paths (``Top.Kari.Mosor``) as Column expressions.

A path is read as the array of its labels. Ancestry is a prefix test on that
array, whole-path patterns compile to one anchored regular expression, and
Boolean label tests compile to ``exists`` over the labels. Everything stays
inside Spark's generated code; no per-row Python runs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels(path: Column) -> Column:
    return F.split(path, r"\.", -1)


def is_valid(path: Column) -> Column:
    """Not NULL, not empty, and no empty label (``a..b`` is invalid)."""
    return F.coalesce(path.isNotNull() & (path != F.lit(""))
                      & ~F.exists(labels(path), lambda lab: lab == F.lit("")), F.lit(False))


def split_path(text: str) -> list[str]:
    return text.split(".") if text else []


def starts_with(labs: Column, prefix: list[str]) -> Column:
    """The label array begins with all of ``prefix`` (a path is its own descendant)."""
    if not prefix:
        return F.lit(True)
    return (F.size(labs) >= len(prefix)) & (F.slice(labs, 1, len(prefix)) == F.array(*[F.lit(x) for x in prefix]))


def proper_prefix_of(labs: Column, path: list[str]) -> Column:
    """The label array is a proper prefix of ``path`` (a strict ancestor of it)."""
    n = F.size(labs)
    target = F.array(*[F.lit(x) for x in path]) if path else F.array().cast("array<string>")
    return (n < len(path)) & (n > 0) & (labs == F.slice(target, F.lit(1), n))


def _quote(label: str) -> str:
    return r"\Q" + label.replace(r"\E", r"\E\\E\Q") + r"\E"


_STAR = re.compile(r"^\*(?:\{(\d+)(?:(,)(\d*))?\})?$")


def pattern_regex(items: list[str]) -> str:
    """Anchored regex over ``path + '.'`` for a whole-path pattern.

    Items: a label (suffix ``@`` ignores case), ``*`` (any number of labels,
    none included), ``*{n}`` exactly n labels, ``*{n,}`` at least n and
    ``*{n,m}`` between n and m.
    """
    parts = []
    for item in items:
        m = _STAR.match(item)
        if m:
            lo, comma, hi = m.groups()
            if lo is None:
                parts.append(r"(?:[^.]+\.)*")
            elif comma is None:
                parts.append(rf"(?:[^.]+\.){{{int(lo)}}}")
            else:
                parts.append(rf"(?:[^.]+\.){{{int(lo)},{hi}}}")
        elif item.endswith("@"):
            parts.append(r"(?iu:" + _quote(item[:-1]) + r"\.)")
        else:
            parts.append(_quote(item) + r"\.")
    return "^" + "".join(parts) + "$"


def matches_pattern(path: Column, items: list[str]) -> Column:
    return F.concat(path, F.lit(".")).rlike(pattern_regex(items))


# --- Boolean label tests -----------------------------------------------------------

_TOKEN = re.compile(r"\s*(?:(?P<op>[&|!()])|(?P<term>[^\s&|!()]+))")


def _term(labs: Column, term: str) -> Column:
    prefix = fold = False
    while term and term[-1] in "*@":
        if term[-1] == "*":
            prefix = True
        else:
            fold = True
        term = term[:-1]

    def test(lab: Column) -> Column:
        value, want = (F.lower(lab), F.lit(term.lower())) if fold else (lab, F.lit(term))
        return value.startswith(want) if prefix else value == want

    return F.exists(labs, test)


def label_test(labs: Column, expr: str) -> Column:
    """Compile a test like ``Kari* & !Mosor@`` over the labels of a path.

    ``&`` binds tighter than ``|``; ``!`` negates; parentheses group. A term
    holds when some label equals it; suffix ``*`` matches a label prefix and
    ``@`` ignores case.
    """
    tokens: list[tuple[str, str]] = []
    pos = 0
    text = expr.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"cannot read label test at {pos}: {expr!r}")
        tokens.append(("op", m.group("op")) if m.group("op") else ("term", m.group("term")))
        pos = m.end()
    i = 0

    def peek():
        return tokens[i] if i < len(tokens) else (None, None)

    def parse_or() -> Column:
        nonlocal i
        left = parse_and()
        while peek() == ("op", "|"):
            i += 1
            left = left | parse_and()
        return left

    def parse_and() -> Column:
        nonlocal i
        left = parse_not()
        while peek() == ("op", "&"):
            i += 1
            left = left & parse_not()
        return left

    def parse_not() -> Column:
        nonlocal i
        kind, val = peek()
        if (kind, val) == ("op", "!"):
            i += 1
            return ~parse_not()
        if (kind, val) == ("op", "("):
            i += 1
            inner = parse_or()
            if peek() != ("op", ")"):
                raise ValueError(f"missing ')' in {expr!r}")
            i += 1
            return inner
        if kind == "term":
            i += 1
            return _term(labs, val)
        raise ValueError(f"unexpected end of label test {expr!r}")

    out = parse_or()
    if i != len(tokens):
        raise ValueError(f"unexpected text in label test {expr!r}")
    return out


def find_run(labs: Column, run: list[str], offset: int = 0) -> Column:
    """0-based position of the first occurrence of ``run`` at or after ``offset``, else -1.

    A negative ``offset`` counts from the end (-1 is the last label).
    """
    n = len(run)
    if n == 0:
        return F.lit(0)
    size = F.size(labs)
    start = F.greatest(F.lit(0), F.lit(offset) if offset >= 0 else size + F.lit(offset))
    last = size - F.lit(n)
    want = F.array(*[F.lit(x) for x in run])
    hits = F.filter(F.sequence(start, F.greatest(last, start)),
                    lambda i: (i <= last) & (F.slice(labs, i + 1, n) == want))
    return F.coalesce(F.array_min(hits), F.lit(-1)).cast("int")


def common_proper_ancestor(paths: Column) -> Column:
    """Longest label prefix shared by all label arrays in ``paths`` and shorter than each, as text.

    NULL when there is none.
    """
    first = F.element_at(paths, 1)
    shortest = F.array_min(F.transform(paths, lambda p: F.size(p)))
    differs = F.filter(F.sequence(F.lit(1), F.greatest(shortest, F.lit(1))),
                       lambda i: (i <= shortest)
                       & ~F.forall(paths, lambda p: F.element_at(p, i) == F.element_at(first, i)))
    shared = F.coalesce(F.array_min(differs) - 1, shortest)
    k = F.least(shared, shortest - 1)
    return F.when(k > 0, F.array_join(F.slice(first, F.lit(1), k), "."))
