import datetime as dt

from patmine import schemas
from patmine.operators import bibliography


def _rows(spark, specs):
    rows = []
    for number, date, cpc in specs:
        rows.append(("EP", number, "1", "A1", "x", "epodoc", None, "EP" + number, None, date, cpc, "t", "en", [], []))
    return spark.createDataFrame(rows, schemas.BIBLIOGRAPHY)


def test_quarter_edges(spark):
    specs = [("0000001", "20130331", ["Y02W30/62"]), ("0000002", "20130401", ["B29B17/00"]),
             ("0000003", "20201231", ["C08J11/14"]), ("0000004", "20210101", ["Y02W30/62"]),
             ("0000005", "20131399", ["Y02W30/62"]), ("0000006", "20130402", ["A01B1/00"]),
             ("0000002", "20130401", ["B29B17/00", "Y02W30/80"]), ("0000007", None, ["Y02W30/62"])]
    got = {r.quarter_start: (r.quarter_end, r.n) for r in bibliography.count_by_quarter(_rows(spark, specs)).collect()}
    assert len(got) == 32
    assert got[dt.date(2013, 1, 1)] == (dt.date(2013, 3, 31), 1)
    assert got[dt.date(2013, 4, 1)] == (dt.date(2013, 6, 30), 1)
    assert got[dt.date(2020, 10, 1)] == (dt.date(2020, 12, 31), 1)
    assert sum(n for _, n in got.values()) == 3
    kept = bibliography.search_cpc_dates(_rows(spark, specs)).collect()
    assert sorted(r.publ_document_number for r in kept) == ["EP0000001", "EP0000002", "EP0000002", "EP0000003"]


def test_cap_and_pages(spark):
    specs = [(f"{i:07d}", "20150105", ["Y02W30/62"]) for i in range(101)]
    specs += [(f"{i:07d}", "20150705", ["Y02W30/62"]) for i in range(1000, 1007)]
    ranked = bibliography.harvest_pages(_rows(spark, specs), cap=20, page_size=5).collect()
    q1 = sorted((r.rank, r.page, r.publ_document_number) for r in ranked if r.quarter_start == dt.date(2015, 1, 1))
    q3 = [r for r in ranked if r.quarter_start == dt.date(2015, 7, 1)]
    assert len(q1) == 20 and q1[0] == (1, 1, "EP0000000") and q1[-1] == (20, 4, "EP0000019")
    assert len(q3) == 7 and max(r.page for r in q3) == 2
    full = bibliography.harvest_pages(_rows(spark, specs)).collect()
    assert max(r.page for r in full if r.quarter_start == dt.date(2015, 1, 1)) == 2
