"""Reports over findings and keywords, against plain Python over the rows they summarise."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from patmine.operators import keywords, proximity, sections
from patmine.plans import queries as Q
from patmine.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def mined(spark, folder):
    rows = Q.mined_patents(spark, folder, evidence=True).collect()
    assert any(r.found_count for r in rows)
    return {r.EPDocNumber: r for r in rows}


@pytest.fixture(scope="module")
def bibliography(spark, folder):
    return Q.bibliography_rows(spark, folder).collect()


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_pattern_totals(spark, folder, mined):
    expected = [(sum(r.patterns_count_amount[i] > 0 for r in mined.values()), sum(r.patterns_count_amount[i] for r in mined.values()))
                for i in range(33)]
    got = sorted(Q.pattern_totals(spark, folder).collect(), key=lambda r: r.pattern_no)
    assert [(r.publications, r.hits) for r in got] == expected


def test_density_reports(spark, folder, mined):
    dense = sorted((r for r in mined.values() if r.occurrencesPer100Words is not None),
                   key=lambda r: (-r.occurrencesPer100Words, -r.found_count, r.EPDocNumber))
    top = sorted(Q.top_patents_by_density(spark, folder, k=7).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.EPDocNumber) for r in top] == [(n, r.EPDocNumber) for n, r in enumerate(dense[:7], 1)]
    values = sorted(r.occurrencesPer100Words for r in dense)
    for r in Q.approx_density_quantiles(spark, folder).collect():
        assert r.value == values[max(0, -int(-r.q * len(values) // 1) - 1)]


def test_findings_by_code_and_quarter(spark, folder, mined, bibliography):
    codes = defaultdict(set)
    for r in bibliography:
        for code in r.cpc:
            codes[code].add(r.publ_document_number)
    expected = Counter()
    for code, numbers in codes.items():
        hits = [mined[n].found_count for n in numbers if n in mined]
        if hits:
            expected[code, len(hits), sum(h > 0 for h in hits), sum(hits)] += 1
    assert _rows(Q.findings_by_cpc(spark, folder)) == expected

    quarters = defaultdict(list)
    for r in mined.values():
        if r.Date:
            day = dt.date.fromisoformat(r.Date)
            quarters[day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)].append(r)
    got = Q.findings_by_quarter(spark, folder).select("quarter_start", "publications", "with_hits", "hits", "words")
    assert _rows(got) == Counter(
        (q, len(rs), sum(r.found_count > 0 for r in rs), sum(r.found_count for r in rs), sum(r.totalWords for r in rs)) for q, rs in quarters.items())


def test_findings_repeat_for_every_bibliography_row(spark, folder, mined, bibliography):
    matches = Counter(r.publ_document_number for r in bibliography)
    assert max(matches.values()) > 1
    expected = Counter({(n, r.found_count): matches[n] for n, r in mined.items() if matches[n]})
    assert _rows(Q.mine_patterns(spark, folder).select("EPDocNumber", "found_count")) == expected
    unmatched = {r.EPDocNumber for r in Q.patents_without_classification(spark, folder).collect()}
    assert unmatched == {n for n in mined if not matches[n]}


def test_families_by_code(spark, folder, bibliography):
    families = defaultdict(set)
    for r in bibliography:
        for code in r.cpc:
            families[code].add(r["_family_id"])
    for r in Q.approx_distinct_families_by_cpc(spark, folder).collect():
        assert abs(r.families - len(families[r.code])) <= 0.05 * len(families[r.code])


def test_keyword_reports(spark, folder):
    words = {r.EPDocNumber: [w for w in (r.text or "").split(" ") if w] for r in Q.keyword_text(spark, folder).collect()}
    total = Counter(w for ws in words.values() for w in ws)
    documents = Counter(w for ws in words.values() for w in set(ws))
    assert _rows(Q.corpus_term_frequency(spark, folder)) == Counter((w, documents[w], n) for w, n in total.items())
    frequent = {r.term for r in Q.approx_frequent_terms(spark, folder).collect()}
    assert frequent == {w for w, n in total.items() if n >= 0.001 * sum(total.values())}
    expected = Counter()
    for number, ws in words.items():
        # most_common keeps the order of first occurrence among equal counts
        for rank, (word, n) in enumerate(Counter(ws).most_common(5), 1):
            expected[number, rank, word, n] += 1
    assert _rows(Q.top_keywords(spark, folder)) == expected


def test_findings_delta(spark, folder, mined):
    rows = tables.patent_sections(spark, folder)
    pats = Q.default_patterns(spark, folder)
    old = {r.EPDocNumber: r for r in proximity.mine_documents(sections.assemble_patents(rows.where("Type not like 'B%'")), pats).collect()}
    got = {r.EPDocNumber: r for r in Q.findings_delta(spark, folder).collect()}
    assert set(got) == set(mined) and {r.change for r in got.values()} == {"new", "text", "none"}
    for key, r in got.items():
        now, then = mined[key], old.get(key)
        assert r.change == ("new" if then is None else "none" if then.Descr == now.Descr else "text")
        assert (r.found_before, r.found_after) == (then and then.found_count, now.found_count)
        gained, lost = set(now.evidence), set(then.evidence if then else ())
        assert r.added == sorted(gained - lost, key=str.encode) and r.removed == sorted(lost - gained, key=str.encode)
    assert any(r.added for r in got.values() if r.change == "text")


def test_mined_corpus_rows(spark, folder, mined, bibliography):
    matches = Counter(r.publ_document_number for r in bibliography)
    got = Counter((r.EPDocNumber, r.found_count, tuple(r.patterns_count_amount), tuple(r.sentences)) for r in Q.mine_patterns(spark, folder).collect())
    assert got == Counter({(k, r.found_count, tuple(r.patterns_count_amount), ("", *r.evidence)): matches[k] for k, r in mined.items() if matches[k]})


def test_frequent_terms_from_a_small_sketch(spark):
    """Invented terms: a long tail of rare ones beside a few frequent ones."""
    words = [f"rare{i}" for i in range(60_000)] + [f"often{i}" for i in range(20) for _ in range(400 + 50 * i)]
    random.Random(2).shuffle(words)
    df = spark.createDataFrame([(" ".join(words[i::40]),) for i in range(40)], "text string").repartition(8)
    exact, least = Counter(words), 0.01 * len(words)
    got = {r.term: r.estimate for r in keywords.frequent_terms(df, 0.01).collect()}
    assert {w for w, n in exact.items() if n >= least} <= set(got) <= {w for w, n in exact.items() if n >= least / 2}
    assert all(abs(n - exact[w]) <= least / 2 for w, n in got.items())
    assert keywords.frequent_terms(df.limit(0)).count() == 0
