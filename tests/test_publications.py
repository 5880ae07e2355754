"""Claims, text history and the judged corpus, against plain Python over the same rows."""

import os

import pytest

from patmine.functions.text import strip_markup
from patmine.operators import proximity, sections
from patmine.plans import classification as C
from patmine.plans import green
from patmine.plans import queries as Q
from patmine.sources import tables

from test_classifier_queries import optimum


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_text_history_equals_assembly_on_each_date(spark, folder):
    rows = tables.patent_sections(spark, folder)
    dates = [None, *sorted(r.Date for r in rows.select("Date").distinct().collect() if r.Date)]
    history = {}
    for r in sections.text_history(rows.unionAll(rows.limit(50))).collect():
        history.setdefault(r.EPDocNumber, []).append((r.valid_from, r.valid_to, (r.Title, r.Abstr, r.Descr)))
    for spans in history.values():
        spans.sort(key=lambda x: x[0] or "")
        assert [x[1] for x in spans] == [*(x[0] for x in spans[1:]), None]
        assert all(a[2] != b[2] for a, b in zip(spans, spans[1:]))
    assert max(map(len, history.values())) > 1
    for date in [None, *dates[1::len(dates) // 5], dates[-1]]:
        seen = rows.where("Date is null" if date is None else f"Date is null or Date <= '{date}'")
        want = {r.EPDocNumber: (r.Title, r.Abstr, r.Descr) for r in sections.assemble_patents(seen).collect()}
        got = {k: text for k, spans in history.items() for start, end, text in spans if (start or "") <= (date or "") and (end is None or (date or "") < end)}
        assert got == want


def test_claims_are_told_from_descriptions(spark, folder):
    rows, pats = tables.patent_sections(spark, folder), Q.default_patterns(spark, folder)
    latest = {}
    for r in rows.where("Lang = 'en' and Section = 'CLAIM'").collect():
        key = r.Entity + r.EPNumber
        latest[key] = max(latest.get(key, ("", "", None)), (r.Date or "", r.Detail or "", r.Detail), key=lambda x: x[:2])
    text = spark.createDataFrame([(k, v[2]) for k, v in latest.items()], "EPDocNumber string, Descr string")
    claims = {r.EPDocNumber: r.patterns_count_amount for r in proximity.mine_documents(text.withColumn("Descr", strip_markup("Descr")), pats, "Descr").collect()}
    described = {r.EPDocNumber: r.found_count for r in Q.pattern_counts(spark, folder).collect()}
    got = {r.EPDocNumber: r for r in Q.claim_scope(spark, folder).collect()}
    assert set(got) == set(described) and len({r.scope for r in got.values()}) > 1
    for key, r in got.items():
        found = claims.get(key)
        assert r.claim_hits == (None if found is None else sum(found)) and r.description_hits == described[key]
        assert r.claimed_patterns == [i for i, n in enumerate(found or [], 1) if n]
        assert r.scope == ("claimed" if r.claim_hits else "described" if r.description_hits else "none")


def test_green_patents(spark, folder):
    corpus = {}
    for r in Q.build_corpus(spark, folder).collect():
        corpus.setdefault(r.EPDocNumber, (r.Date, r.Title, set()))[2].update(r.cpc)
    clean = {r.EPDocNumber: r.label for r in Q.clean_labels(spark, folder).collect()}
    hits = {r.EPDocNumber: r.found_count for r in Q.pattern_counts(spark, folder).collect()}
    text = {r.EPDocNumber: r.text for r in Q.keyword_text(spark, folder).collect()}
    got = {r.EPDocNumber: r for r in green.find_green_patents(spark, folder).collect()}
    assert set(got) == set(corpus)
    train = [r for r in C.prepared_text(spark, folder).collect() if r.Descr is not None]
    keys = [k for k in got if k not in clean]
    exact = dict(zip(keys, optimum([r.WOstopwords for r in train], [int(r.greenPlastic) for r in train], [text[k] for k in keys])))
    for key, r in got.items():
        date, title, codes = corpus[key]
        assert (r.Date, r.Title, r.cpc, r.found_count) == (date, title, sorted(codes), hits[key])
        if key in clean:
            assert (r.source, r.probability, r.green) == ("label", None, clean[key] == 1)
        else:
            assert r.source == "model" and abs(r.probability - exact[key]) < 0.02 and r.green == (r.probability >= 0.5)
