"""Brute-force reading of printer documents with the standard library, to check the Spark jobs."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET


def parse(doc):
    if doc is None:
        return None
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return None
    return root


def _text(el):
    return None if el is None else (el.text or "")


def fields(doc_id, doc):
    root = parse(doc)
    if root is None:
        return (doc_id, False, None, None, None, None, None, None)
    jobs = root.findall("./jobs/job")
    return (doc_id, True, root.get("id"), _text(root.find("name")), _text(root.find("ip")),
            _text(root.find("model")), len(jobs), _text(jobs[0].find("owner")) if jobs else None)


def _int(t):
    return int(t.strip()) if t is not None and re.fullmatch(r"\s*[+-]?\d+\s*", t) else None


def _bool(t):
    t = None if t is None else t.strip()
    return {"true": True, "false": False}.get(t)


def jobs(doc_id, doc):
    root = parse(doc)
    if root is None:
        return []
    out = []
    for i, job in enumerate(root.findall("./jobs/job"), start=1):
        out.append((doc_id, i, _int(job.get("id")), _text(job.find("owner")), _int(_text(job.find("pages"))),
                    _bool(_text(job.find("color")))))
    return out
