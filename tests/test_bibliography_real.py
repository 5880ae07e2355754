"""Flattened bibliography at sf0.01 against an independent ElementTree parse."""

import re
import xml.etree.ElementTree as ET

import duckdb

from patmine.plans import queries as Q

START = re.compile(r"<exchange-document[\s>]")
END = "</exchange-document>"


def _records(body):
    out, pos = [], 0
    while True:
        end = body.find(END, pos)
        if end < 0:
            return out
        piece = body[pos:end]
        starts = [m.start() for m in START.finditer(piece)]
        if starts:
            out.append(piece[starts[-1]:] + END)
        pos = end + len(END)


def _text(el):
    return None if el is None else (el.text or "")


def _flatten(record):
    doc = ET.fromstring(record)
    if doc.get("country") != "EP":
        return []
    bib = doc.find("bibliographic-data")
    ids = [d for d in bib.iter("document-id") if d.get("document-id-type") == "epodoc"]
    titles = [t for t in bib.findall("invention-title") if t.get("lang") == "en"]
    cpc = []
    for c in bib.iter("patent-classification"):
        parts = [c.find(p) for p in ("section", "class", "subclass", "main-group", "subgroup")]
        if all(p is not None for p in parts):
            cpc.append("".join(_text(p) for p in parts[:4]) + "/" + _text(parts[4]))
    abstracts = doc.findall("abstract")
    rows = []
    for d in ids:
        for t in titles:
            rows.append((
                doc.get("country"), doc.get("doc-number"), doc.get("family-id"), doc.get("kind"), doc.get("system"),
                d.get("document-id-type"), _text(d.find("country")), _text(d.find("doc-number")), _text(d.find("kind")),
                _text(d.find("date")), tuple(cpc), t.text or "", t.get("lang"),
                tuple(a.get("lang") for a in abstracts), tuple(tuple(p.text or "" for p in a.findall("p")) for a in abstracts),
            ))
    return rows


def _as_tuple(r):
    return tuple(tuple(tuple(x) for x in v) if isinstance(v, list) and v and isinstance(v[0], list)
                 else tuple(v) if isinstance(v, list) else v for v in r)


def test_flatten_matches_elementtree(spark, sf001):
    bodies = duckdb.sql(f"SELECT body FROM '{sf001}/search_responses.parquet'").fetchall()
    want = sorted((row for (body,) in bodies for rec in _records(body or "") for row in _flatten(rec)), key=repr)
    got = sorted((_as_tuple(r) for r in Q.bibliography_rows(spark, sf001).collect()), key=repr)
    assert len(want) > 100
    assert got == want
