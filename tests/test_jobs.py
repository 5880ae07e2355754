import os
from collections import Counter

from patmine import schemas
from patmine.operators import corpus
from patmine.plans import jobs
from patmine.sources import delimited, xml

from test_sources import RECORD, _response


def test_build_corpus_from_raw_files(spark, scratch):
    sections = [
        ("EP", "0000001", "A1", "2013-01-09", "en", "TITLE", "1", "Film"),
        ("EP", "0000001", "A1", "2013-01-09", "en", "DESCR", "1", "<p>Plastic is recycled.</p>"),
        ("EP", "0000002", "A1", "2013-01-09", "en", "TITLE", "1", "Other"),
        ("EP", "0000002", "A1", "2013-01-09", "en", "DESCR", "1", "No match."),
    ]
    delimited.write_sections_tsv(spark.createDataFrame(sections, schemas.SECTIONS), scratch + "/dump/part")
    os.makedirs(scratch + "/harvest/q1")
    with open(scratch + "/harvest/q1/range-0001-0100.xml", "w") as f:
        # two responses saved back to back, as a retried page leaves them
        f.write(_response([RECORD], 1) + _response([RECORD], 1))
    with open(scratch + "/harvest/q1/range-0101-0200.xml", "w") as f:
        f.write(_response([RECORD[:300]], 1))
    report = jobs.build_corpus_job(spark, scratch + "/dump", scratch + "/harvest", scratch + "/out",
                                   sections_format="tsv", responses_format="xml")
    corpus = spark.read.parquet(scratch + "/out").collect()
    assert report["section_rows"] == 4 and report["records"] == 2 and report["corrupt_records"] == 0
    assert report["cut_off_records"] == 1
    assert report["corpus_rows"] == 2
    assert {r.EPDocNumber for r in corpus} == {"EP0000001"}
    assert corpus[0].cpc == ["Y02W30/62", "B29B17/00"] and corpus[0].Descr == "Plastic is recycled."
    files = xml.read_response_files(spark, scratch + "/harvest").collect()
    assert {f.response_file.rsplit("/", 1)[-1] for f in files} == {"range-0001-0100.xml", "range-0101-0200.xml"}


def test_mine_job_rejects_patterns_before_reading(spark, scratch):
    import pytest

    from patmine.operators.patterns import Pattern

    missing = scratch + "/no-such-corpus"
    for bad in ([], [Pattern(1, ("plastic",), 10)], [Pattern(1, ("plastic", "PLASTIC"), 10)]):
        with pytest.raises(ValueError):
            jobs.mine_job(spark, missing, scratch + "/out", bad)


def test_mine_job_writes_delimited_findings(spark, scratch):
    from patmine.operators.patterns import numbered

    rows = [("EP0000001", "2013-01-09", "Film", "A film.", "Plastic is recycled. Green plastic.", "EP", "0000001", "en", ["Y02W30/62"]),
            ("EP0000002", "2013-01-09", "Other", None, None, "EP", "0000002", "en", [])]
    spark.createDataFrame(rows, schemas.CORPUS).write.parquet(scratch + "/corpus")
    jobs.mine_job(spark, scratch + "/corpus", scratch + "/findings", numbered([["plastic", "recycl"], ["green", "plastic"]]),
                  output_format="delimited")
    back = {r.EPDocNumber: r for r in delimited.read_delimited(
        spark, scratch + "/findings", ["EPDocNumber", "Abstr", "found_count", "sentences", "pattern_counts",
                                       "totalSentences", "totalWords", "occurrencesPer100Words", "patterns_count_amount"]).collect()}
    assert back["EP0000001"].found_count == "2" and back["EP0000001"].patterns_count_amount == "[1,1]"
    assert back["EP0000001"].sentences == '["","Plastic is recycled.","Green plastic."]'
    assert back["EP0000002"].found_count == "0" and back["EP0000002"].occurrencesPer100Words is None
    assert back["EP0000002"].Abstr is None


def test_a_publication_in_every_harvest_joins_in_few_rows(spark):
    """Invented harvests: one publication comes in each of them, with two sets of codes."""
    rows = [("EP0000001", ["A"] if i % 3 else ["A", "B"]) for i in range(3000)] + [(f"EP{i:07d}", ["C"]) for i in range(2, 300)] + [(None, ["D"])]
    bibliography = spark.createDataFrame(rows, "publ_document_number string, cpc array<string>").repartition(6)
    patents = spark.createDataFrame([(f"EP{i:07d}", "EP", f"{i:07d}", "text") for i in range(1, 400)], "EPDocNumber string, Entity string, IDNumber string, Descr string")
    per_number = corpus.distinct_matches(bibliography).groupBy("publ_document_number").count()
    assert per_number.agg({"count": "max"}).first()[0] == 2
    got = Counter((r.EPDocNumber, tuple(r.cpc)) for r in corpus.enrich_patents(patents, bibliography).collect())
    assert got == Counter((number, tuple(cpc)) for number, cpc in rows if number)
