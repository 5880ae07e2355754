"""Bibliography and label reports at sf0.01 against plain Python over the same inputs."""

import datetime as dt
import hashlib
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import duckdb

from patmine.plans import queries as Q

from test_bibliography_real import _records

CODES = {"Y02W30/62", "Y02W30/80", "Y02W90/10", "C08J11/14", "B29B17/00"}


def _date(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def _quarter(d):
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def _in_search(r):
    d = _date(r["publ_document_date"])
    return d is not None and dt.date(2013, 1, 1) <= d <= dt.date(2020, 12, 31) and bool(CODES & set(r["cpc"]))


def test_bibliography_reports(spark, sf001):
    bib = [r.asDict() for r in Q.bibliography_rows(spark, sf001).collect()]
    per_q = defaultdict(set)
    for r in bib:
        if _in_search(r):
            per_q[_quarter(_date(r["publ_document_date"]))].add(r["publ_document_number"])
    got = {r.quarter_start: r.n for r in Q.count_by_quarter(spark, sf001).collect()}
    assert len(got) == 32 and all(n == len(per_q.get(q, ())) for q, n in got.items())

    codes = defaultdict(set)
    pub_codes = defaultdict(set)
    for r in bib:
        d = _date(r["publ_document_date"])
        for c in set(r["cpc"]):
            codes[(c, d.year if d else None)].add(r["publ_document_number"])
        pub_codes[r["publ_document_number"]] |= set(r["cpc"])
    assert {(r.code, r.year): r.n for r in Q.cpc_code_counts(spark, sf001).collect()} == {k: len(v) for k, v in codes.items()}
    pairs = defaultdict(int)
    for cs in pub_codes.values():
        s = sorted(cs)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    assert {(r.code_a, r.code_b): r.n for r in Q.cpc_cooccurrence(spark, sf001).collect()} == dict(pairs)


def test_audit_and_families(spark, sf001):
    rows = duckdb.sql(f"SELECT search_id, response_file, http_status, body FROM '{sf001}/search_responses.parquet'").fetchall()
    declared, present, files = {}, defaultdict(set), defaultdict(lambda: defaultdict(bool))
    families = defaultdict(lambda: [set(), set(), None])
    for sid, rf, status, body in rows:
        recs = _records(body or "")
        counts = [int(m) for m in re.findall(r'total-result-count="([0-9]+)"', body or "")]
        if counts:
            declared[sid] = max(counts + ([declared[sid]] if declared.get(sid) is not None else []))
        files[sid][rf] |= status == 200 and len(recs) > 0
        for rec in recs:
            e = ET.fromstring(rec)
            key = (e.get("country"), e.get("doc-number"), e.get("kind"))
            present[sid].add(key)
            fam = e.get("family-id")
            if fam is not None:
                families[fam][0].add(key)
                families[fam][1].add(e.get("country"))
                for d in e.iter("document-id"):
                    if d.get("document-id-type") == "docdb" and d.find("date") is not None:
                        v = d.find("date").text or ""
                        families[fam][2] = v if families[fam][2] is None else min(families[fam][2], v)
    want = {sid: (declared.get(sid), len(present[sid]),
                  None if declared.get(sid) is None else declared[sid] - len(present[sid]),
                  sum(1 for ok in files[sid].values() if not ok)) for sid in files}
    got = {r.search_id: (r.declared, r.present, r.missing, r.failed_files) for r in Q.audit_xml_batches(spark, sf001).collect()}
    assert got == want
    fam_want = {f: (len(v[0]), sorted(v[1]), v[2]) for f, v in families.items()}
    fam_got = {r.family_id: (r.n_publications, list(r.countries), r.earliest_date) for r in Q.family_rollup(spark, sf001).collect()}
    assert fam_got == fam_want


def test_label_reports(spark, sf001):
    found = {r.EPDocNumber: r.found_count for r in Q.pattern_counts(spark, sf001).collect()}
    numbers = {r.publ_document_number for r in Q.bibliography_rows(spark, sf001).collect()
               if r.publ_document_number and r.publ_document_number.startswith("EP")}
    pred = {k: int(v > 0) for k, v in found.items() if k in numbers}
    values = defaultdict(list)
    for k, g in duckdb.sql(f"SELECT EPDocNumber, greenPlastic FROM '{sf001}/patent_labels.parquet'").fetchall():
        values[k].append(None if g is None else g.replace('"', "").strip())
    status = {}
    for k, vs in values.items():
        usable = {v for v in vs if v in ("0", "1")}
        status[k] = ("conflict", None) if len(usable) == 2 else ("ok", int(usable.pop())) if usable else ("invalid", None)
    tp = fp = fn = tn = 0
    for k, (s, label) in status.items():
        if s == "ok" and k in pred:
            p = pred[k]
            tp += label == 1 and p == 1
            fp += label == 0 and p == 1
            fn += label == 1 and p == 0
            tn += label == 0 and p == 0
    m = Q.binary_metrics(spark, sf001).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (tp, fp, fn, tn)
    queue = {(k, s, label if s == "ok" else None, pred.get(k)) for k, (s, label) in status.items()
             if s == "conflict" or (s == "ok" and k in pred and pred[k] != label)}
    assert queue == {(r.EPDocNumber, r.status, r.label, r.prediction) for r in Q.label_review_queue(spark, sf001).collect()}
    strata = defaultdict(list)
    for k, v in found.items():
        if k in numbers and status.get(k, ("",))[0] != "ok":
            s = "none" if v == 0 else "some" if v <= 4 else "many"
            strata[s].append((hashlib.md5(f"7|{k}".encode()).hexdigest(), k, v))
    sample = {(s, i, k, v) for s, lst in strata.items() for i, (_, k, v) in enumerate(sorted(lst)[:50], 1)}
    assert sample == {(r.stratum, r.rank, r.EPDocNumber, r.found_count) for r in Q.sample_for_labelling(spark, sf001).collect()}


def test_cpc_findings_by_year(spark, sf001):
    mined = {r.EPDocNumber: (r.found_count, r.totalWords) for r in Q.hit_density(spark, sf001).collect()}
    pairs = set()
    for r in Q.bibliography_rows(spark, sf001).collect():
        if r.publ_document_number and r.publ_document_number.startswith("EP") and r.publ_document_number in mined:
            d = _date(r.publ_document_date)
            for c in r.cpc:
                pairs.add((r.publ_document_number, d.year if d else None, c))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for pub, year, code in pairs:
        found, words = mined[pub]
        w = want[(code, year)]
        w[0] += 1
        w[1] += found > 0
        w[2] += found
        w[3] += words
    got = {(r.code, r.year): [r.publications, r.with_hits, r.hits, r.words] for r in Q.cpc_findings_by_year(spark, sf001).collect()}
    assert got == {k: v for k, v in want.items()}


def test_pattern_trends(spark, sf001):
    dates = {r.EPDocNumber: r.Date for r in Q.patents(spark, sf001).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in Q.pattern_counts(spark, sf001).collect():
        d = dates[r.EPDocNumber]
        year = int(d[:4]) if d and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) and _valid_iso(d) else None
        for i, hits in enumerate(r.patterns_count_amount):
            w = want[(i + 1, year)]
            w[0] += 1
            w[1] += hits > 0
            w[2] += hits
    got = {(r.pattern_no, r.year): [r.publications, r.with_hits, r.hits] for r in Q.pattern_trends(spark, sf001).collect()}
    assert got == dict(want)


def _valid_iso(d):
    try:
        dt.date(int(d[:4]), int(d[5:7]), int(d[8:10]))
        return True
    except ValueError:
        return False
