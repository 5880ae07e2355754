"""Stored pattern sets and mined PDFs, against plain Python."""

import os

import pytest

from patmine.operators import proximity
from patmine.plans import incremental
from patmine.plans import queries as Q
from patmine.sources import tables
from patmine.streaming import jobs as streams


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_unusable_patterns_have_a_reason(spark, folder):
    seen, want = {}, {}
    for r in sorted(tables.term_patterns(spark, folder).collect(), key=lambda r: r.pattern_id):
        lowered = None if r.terms is None else tuple(t and t.lower() for t in r.terms)
        reason = "duplicate" if (r.set_name, lowered) in seen else None
        seen[r.set_name, lowered] = True
        if r.max_distance is None or r.max_distance < 1:
            reason = "distance"
        if lowered is not None and len(set(lowered)) < len(lowered):
            reason = "repeat_term"
        if lowered is None or len(lowered) < 2:
            reason = "terms"
        want[r.pattern_id] = (reason is None, reason)
    assert {r.pattern_id: (r.valid, r.reason) for r in Q.validate_pattern_set(spark, folder).collect()} == want
    assert {reason for _, reason in want.values()} >= {None, "terms", "repeat_term"}


def test_a_stored_set_is_mined_like_its_hits(spark, folder):
    hits = proximity.proximity_hits(Q._sentence_rows(spark, folder), ["EPDocNumber"], Q.patterns.load_pattern_set(
        tables.term_patterns(spark, folder), "packaging"), pattern_col="pattern_id").groupBy("EPDocNumber").count().collect()
    got = {r.EPDocNumber: r for r in Q.mine_pattern_set(spark, folder).collect()}
    assert {k: r.found_count for k, r in got.items() if r.found_count} == {r.EPDocNumber: r["count"] for r in hits}
    for r in got.values():
        assert sum(r.counts) == r.found_count
        assert r.density is None if not r.totalWords else abs(r.density - 100 * r.found_count / r.totalWords) < 1e-9


def test_pdf_texts_are_mined_like_descriptions(spark, folder):
    texts = Q.scan_pdf_text(spark, folder).select("path", "text")
    want = {r.path: r.found_count for r in proximity.mine_documents(texts, Q.default_patterns(spark, folder), "text").collect()}
    got = Q.pdf_text_findings(spark, folder).collect()
    assert {r.path: r.found_count for r in got} == want and len(got) == len(want)
    assert all(r.EPDocNumber.startswith("EP") and r.EPDocNumber in r.path for r in got)


def test_streams_keep_the_tables_current_across_a_restart(spark, folder, scratch):
    rows = tables.patent_sections(spark, folder)
    pats = Q.default_patterns(spark, folder)
    for wave, part in enumerate(rows.randomSplit([0.5, 0.5], 3)):
        part.repartition(2).write.parquet(f"{scratch}/in/w{wave}")
        streams.mine(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/table", f"{scratch}/progress", pats, max_files=1).awaitTermination()
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert same(incremental.patent_text(spark, f"{scratch}/table"), Q.patents(spark, folder))
    assert same(incremental.findings_table(spark, f"{scratch}/table"), proximity.findings(Q.patents(spark, folder), pats))
