import re

import pytest

from patmine import schemas
from patmine.operators import keywords, labels, sections

SECTION_ROWS = [
    ("EP", "0000001", "A1", "2013-01-09", "en", "TITLE", "1", "<b>Film</b>"),
    ("EP", "0000001", "A1", "2013-01-09", "de", "TITLE", "1", "Folie"),
    ("EP", "0000001", "A1", "2013-01-09", "en", "ABSTR", "1", "<p>A film.</p>"),
    ("EP", "0000001", "A1", "2013-01-09", "en", "DESCR", "1", '<p id="p1">Plastic is recycled.</p>'),
    ("EP", "0000001", "A1", "2013-01-09", "en", "DESCR", "2", '<p id="p1">Plastic is recycled.</p>'),
    ("EP", "0000001", "A1", "2013-01-09", "en", "CLAIM", "1", "Ignored"),
    ("EP", "0000002", "A1", "2014-03-31", "en", "TITLE", "1", "Old title"),
    ("EP", "0000002", "B1", "2016-04-01", "en", "TITLE", "1", "New title"),
    ("EP", "0000002", "A1", "2014-03-31", "en", "DESCR", "1", "<p>One.</p><p>Two</p>"),
    ("EP", "0000003", "A1", "2015-06-30", "en", "TITLE", "1", "No description"),
    ("EP", "0000003", "A1", "2015-06-30", "en", "ABSTR", "1", "Dropped"),
    ("EP", "0000004", "A1", "2015-07-01", "en", "DESCR", "1", "No title"),
    ("EP", "0000005", "A1", None, "en", "TITLE", "1", None),
    ("EP", "0000005", "A1", None, "en", "DESCR", "1", "x < 5 and b > y &amp; z"),
    ("EP", "0000006", "A1", "2015-07-01", "EN", "TITLE", "1", "Upper-case language"),
    ("EP", "0000006", "A1", "2015-07-01", "EN", "DESCR", "1", "ignored"),
]


def test_assembly_fixture(spark):
    df = spark.createDataFrame(SECTION_ROWS, schemas.SECTIONS)
    got = {r.EPDocNumber: tuple(r) for r in sections.assemble_patents(df).collect()}
    assert got == {
        "EP0000001": ("EP0000001", "2013-01-09", "<b>Film</b>", "A film.", "Plastic is recycled.", "EP", "0000001", "en"),
        "EP0000002": ("EP0000002", "2016-04-01", "New title", None, "One.Two", "EP", "0000002", "en"),
        "EP0000005": ("EP0000005", None, None, None, "x  y &amp; z", "EP", "0000005", "en"),
    }
    cov = {r.EPNumber: r for r in sections.section_coverage(df).collect()}
    assert cov["0000001"].n_rows == 6 and cov["0000001"].assembled
    assert not cov["0000003"].assembled and not cov["0000006"].assembled
    replaced = sections.assemble_patents(df, replacement="\n").where("EPDocNumber = 'EP0000002'").first()
    assert replaced.Descr == "\nOne.\n\nTwo\n"


def test_keyword_variants(spark):
    rows = [("a", "The bottles are recycled."), ("b", "Steel gears of 2.5 mm, heat-treated."), ("c", None), ("d", "")]
    df = spark.createDataFrame(rows, "EPDocNumber string, Descr string")
    kept = keywords.remove_stopwords(df, "Descr", "text")
    lemmas = spark.createDataFrame([("bottles", "bottle"), ("recycled", "recycle"), ("gears", "gear"), ("gears", "gear")], "form string, lemma string")
    out = {r.EPDocNumber: (r.text, r.lemmas) for r in keywords.lemmatize(kept, lemmas, "text", "lemmas").collect()}
    assert out == {
        "a": ("the bottles recycled", "the bottle recycle"),
        "b": ("steel gears mm", "steel gear mm"),
        "c": (None, None),
        "d": ("", ""),
    }


def test_label_cleaning(spark):
    # made-up labels in the dirty shapes the hand-labelled table holds
    rows = [("EP1", '"1"'), ("EP1", " 1 "), ("EP2", "0"), ("EP2", "1"), ("EP3", "n/a"), ("EP3", None), ("EP4", "1.0"), ("ep5", "1")]
    df = spark.createDataFrame(rows, "EPDocNumber string, greenPlastic string")
    got = {r.EPDocNumber: (r.n_rows, r.label, r.status) for r in labels.validate_labels(df).collect()}
    assert got == {"EP1": (2, 1, "ok"), "EP2": (2, None, "conflict"), "EP3": (2, None, "invalid"),
                   "EP4": (1, None, "invalid"), "ep5": (1, 1, "ok")}


@pytest.mark.parametrize("in_row", [True, False])
def test_lemmas_from_a_large_table(spark, monkeypatch, in_row):
    monkeypatch.setattr(keywords, "FORMS_IN_ROW", 10_000 if in_row else 100)
    rows = [("a", "the bottles recycled bottles"), ("b", ""), ("c", None), ("d", "gears  gears"), ("e", "gears  gears"), ("f", "w7 none w2999")]
    df = spark.createDataFrame(rows, "EPDocNumber string, text string")
    forms = [("bottles", "bottle"), ("gears", "gear"), ("gears", "gear"), ("recycled", "recycle"), (None, "x"), ("the", None)]
    forms += [(f"w{n}", f"word{n}") for n in range(3000)]
    lemmas = spark.createDataFrame(forms, "form string, lemma string")
    done = keywords.lemmatize(df, lemmas, "text", "out")
    assert {r.EPDocNumber: r.out for r in done.collect()} == {
        "a": "the bottle recycle bottle", "b": "", "c": None, "d": "gear  gear", "e": "gear  gear", "f": "word7 none word2999"}
    plan = done._jdf.queryExecution().executedPlan().toString()
    if in_row:  # no text is moved
        assert not re.search("Join|Exchange", plan.split("Subquery")[0])
        return
    kept = re.search(r"Generate explode\(.*\), \[([^]]*)\], false", plan).group(1)
    assert re.fullmatch(r"_text#\d+", kept)


def test_section_row_checks(spark):
    rows = [
        ("EP", "093011", "A1", "2015-01-01", "en", "TITLE", "1", "x"),       # six digits
        ("EP", "0930117", "A1", "2015-02-30", "en", "TITLE", "1", "x"),      # no such day
        ("EP", "0930117", "A1", None, "xx", "TITLE", "1", "x"),              # date checked before language
        ("EP", "0930117", "A1", "2015-1-01", "en", "TITLE", "1", "x"),       # not yyyy-MM-dd
        ("EP", "0930117", "A1", "2015-01-01", "EN", "TITLE", "1", "x"),
        ("EP", "0930117", "A1", "2015-01-01", "en", "title", "1", "x"),
        ("EP", "0930117", "A1", "2015-01-01", "en", "CLAIM", "1", ""),
        ("EP", "0930117", "A1", "2015-01-01", "en", "DESCR", "1", "fine"),
    ]
    df = spark.createDataFrame(rows, schemas.SECTIONS)
    valid, quarantine = sections.validate_section_rows(df)
    assert [r.reason for r in quarantine.collect()] == ["number", "date", "date", "date", "lang", "section", "detail"]
    assert [tuple(r) for r in valid.collect()] == [rows[-1]]


def test_paragraph_split(spark):
    rows = [
        ("EP", "0000001", "A1", "2015-01-01", "en", "DESCR", "1", '<p id="p1">One.</p><p>Two</p>'),
        ("EP", "0000002", "A1", "2015-01-01", "en", "DESCR", "1", ""),
        ("EP", "0000003", "A1", "2015-01-01", "en", "DESCR", "1", None),
        ("EP", "0000004", "A1", "2015-01-01", "en", "TITLE", "1", "<p>skipped</p>"),
    ]
    got = {r.EPNumber: r.parts for r in sections.split_paragraphs(spark.createDataFrame(rows, schemas.SECTIONS)).collect()}
    assert got == {"0000001": ["", "One.", "", "Two", ""], "0000002": [""], "0000003": None}
