"""Plan shape: shuffles, Python nodes and pruning of the main jobs."""

from patmine.plans import queries as Q
from patmine.sources import xml

from test_sources import RECORD, _response


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_assembly_has_one_shuffle_and_pruned_scan(spark, sf001):
    plan = _plan(Q.patents(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(Lang), EqualTo(Lang,en), In(Section" in plan
    assert "Type" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_mining_stays_in_the_jvm(spark, sf001):
    for df in (Q.pattern_counts(spark, sf001), Q.corpus_findings(spark, sf001), Q.proximity_hits(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    # mining adds no shuffle beyond assembly's
    assert _plan(Q.pattern_counts(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_xml_file_reader(spark, scratch):
    with open(scratch + "/one.xml", "w") as f:
        f.write(_response([RECORD, RECORD.replace('doc-number="0000001"', 'doc-number="0000002"', 1)], 2))
    rows = xml.read_xml_files(spark, scratch).collect()
    assert [r["_doc-number"] for r in rows] == ["0000001", "0000002"]
    assert rows[0]["bibliographic-data"]["invention-title"][1]["_VALUE"] == "Film & foil"


def test_enrichment_reuses_assembly_partitioning(spark, sf001):
    from patmine.operators import corpus

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = corpus.enrich_patents(Q.patents(spark, sf001), Q.bibliography_rows(spark, sf001))
        exchanges = [line for line in _plan(df).split("\n") if "Exchange hashpartitioning" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The text moves once; the other two carry classifications, counted and then cut.
    assert len(exchanges) == 3 and sum("Entity" in e and "EPNumber" in e for e in exchanges) == 1
    assert any("publ_document_number" in e for e in exchanges) and any("_office" in e for e in exchanges)


def test_each_text_is_mined_once(spark, sf001):
    for query in (Q.evidence_sentences, Q.top_patents_by_density, Q.approx_density_quantiles, Q.pattern_totals, Q.distance_sweep, Q.pattern_trends):
        plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(regexp_replace(") == 1, query.__name__


def test_each_record_is_parsed_once(spark, sf001):
    for query in (Q.search_cpc_dates, Q.family_rollup):
        plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml(") + plan.count("xmltostructs(") == 1, query.__name__
