import os
import time

import pytest
from pyspark.sql import functions as F

from patmine import schemas
from patmine.operators import proximity, sections
from patmine.operators.patterns import numbered
from patmine.plans import incremental, merged

from test_sections_keywords import SECTION_ROWS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_batches(spark, scratch):
    table = scratch + "/text"
    newer_first = [r for r in SECTION_ROWS if r[1] != "0000002" or r[2] == "B1"]
    older_later = [r for r in SECTION_ROWS if r not in newer_first]
    seen = []
    for batch in (newer_first, older_later):
        seen += batch
        incremental.upsert_sections(spark, spark.createDataFrame(batch, schemas.SECTIONS), table)
        want = sections.assemble_patents(spark.createDataFrame(seen, schemas.SECTIONS))
        assert _same(incremental.patent_text(spark, table), want)
    before = incremental.patent_text(spark, table).collect()
    incremental.upsert_sections(spark, spark.createDataFrame(older_later, schemas.SECTIONS), table)
    assert sorted(map(tuple, incremental.patent_text(spark, table).collect())) == sorted(map(tuple, before))
    titles = {r.EPDocNumber: r.Title for r in before}
    assert titles["EP0000002"] == "New title"


def test_batches_only_add_files_and_a_failed_read_stops(spark, scratch):
    table = scratch + "/text"
    listed = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
    incremental.upsert_sections(spark, spark.createDataFrame(SECTION_ROWS, schemas.SECTIONS), table)
    files = listed()
    incremental.upsert_sections(spark, spark.createDataFrame(SECTION_ROWS[:2], schemas.SECTIONS), table)
    assert files.items() <= listed().items()
    with open(os.path.join(os.path.dirname(next(iter(files))), "part-broken.parquet"), "wb") as f:
        f.write(b"deliberately damaged for this test")
    with pytest.raises(Exception):
        incremental.patent_text(spark, table).collect()
    assert files.keys() <= listed().keys()


def test_many_batches_leave_few_parts(spark, scratch, monkeypatch):
    """Invented numbers: each batch replaces some rows of earlier ones."""
    monkeypatch.setattr(merged, "MERGED_AT_ONCE", 3)
    latest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    schema = spark.createDataFrame([], "k long, v long").schema
    want = {}
    for n in range(20):
        rows = [(k % 7, 100 * n + k) for k in range(n % 5)]
        want.update(rows)
        assert merged.append(spark.createDataFrame(rows, schema), scratch + "/t", latest) == n
        parts = merged.current_parts(spark, scratch + "/t")
        assert [p.first for p in parts] == [0, *(p.last + 1 for p in parts[:-1])] and parts[-1].last == n and len(parts) <= 6
        assert {r.k: r.v for r in latest(merged.read(spark, scratch + "/t", schema)).collect()} == want
    # A merge that a crash cut short has no mark of its end, and a second attempt covers the same batches.
    os.makedirs(scratch + "/t/000000000-000000019.unfinished")
    latest(merged.read(spark, scratch + "/t", schema)).write.parquet(scratch + "/t/000000000-000000017.again")
    assert {r.k: r.v for r in latest(merged.read(spark, scratch + "/t", schema)).collect()} == want
    replaced = set(merged.replaced_parts(spark, scratch + "/t"))
    assert replaced and not replaced & {p.path for p in merged.current_parts(spark, scratch + "/t")}


def test_findings_follow_the_order_of_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(merged, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(time, "time_ns", lambda: 0)  # a clock that is behind must not matter
    text = lambda date, detail: [("EP", "0000001", "A1", date, "en", part, "1", detail) for part in ("TITLE", "DESCR")]
    pats = numbered([["plastic", "recycl"]])
    for n, batch in enumerate([text("2013", "Plastic is recycled."), text("2015", "Nothing."), text("2016", "Plastic recycled. Recycled plastic."), text("2014", "Old.")]):
        incremental.upsert_findings(spark, spark.createDataFrame(batch, schemas.SECTIONS), scratch, pats)
        want = proximity.findings(incremental.patent_text(spark, scratch), pats).collect()
        assert incremental.findings_table(spark, scratch).collect() == want and len(want) == 1
        assert want[0].found_count == [1, 0, 2, 2][n]


def test_only_new_text_is_mined(spark, scratch):
    """A batch with claims and a German title alone leaves the findings as they are."""
    row = lambda lang, part: ("EP", "0000001", "A1", "2013", lang, part, "1", "Plastic is recycled.")
    pats = numbered([["plastic", "recycl"]])
    added = []
    for batch in ([row("en", "TITLE"), row("en", "DESCR")], [row("en", "CLAIM"), row("de", "TITLE")], [row("en", "ABSTR")]):
        incremental.upsert_findings(spark, spark.createDataFrame(batch, schemas.SECTIONS), scratch, pats)
        added.append(merged.read(spark, scratch + "/findings", schemas.FINDINGS_BY_BATCH).count())
        assert incremental.findings_table(spark, scratch).collect() == proximity.findings(incremental.patent_text(spark, scratch), pats).collect()
    assert added == [1, 1, 2]
