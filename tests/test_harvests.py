"""Records of saved responses, read whole, merged and in pieces, against plain Python."""

import os
import random
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from patmine.operators import bibliography
from patmine.sources import tables, xml

START, END = r"<exchange-document(?=[\s>])", "</exchange-document>"
FIELDS = ["section", "class", "subclass", "main-group", "subgroup", "classification-value"]


def starts(body):
    """(record or None if cut off) for every record start of a body."""
    return [END.join(p.split(END)[:1]) + END if END in p else None for p in re.split(f"(?={START})", body) if re.match(START, p)]


def plain_row(record):
    """A parsed record as nested tuples, or the reason why there is none."""
    if record is None:
        return "cut off"
    try:
        doc = ET.fromstring(re.sub("(</?)ops:", r"\1", record))
    except ET.ParseError:
        return "malformed"
    text = lambda e: (e.text or None) if e is not None else None
    return (
        *(doc.get(n) for n in ("country", "doc-number", "family-id", "kind", "system")),
        [(i.get("document-id-type"), *(text(i.find(n)) for n in ("country", "doc-number", "kind", "date"))) for i in doc.findall("bibliographic-data/publication-reference/document-id")],
        [tuple(text(c.find(n)) for n in FIELDS) for c in doc.findall("bibliographic-data/patent-classifications/patent-classification")],
        [(t.get("lang"), text(t)) for t in doc.findall("bibliographic-data/invention-title")],
        [(a.get("lang"), [text(p) for p in a.findall("p")]) for a in doc.findall("abstract")])


def made_up_bodies():
    """Invented responses with cut-off, malformed and empty parts."""
    good = ('<exchange-document country="US" kind="" system="s"><bibliographic-data><publication-reference><document-id document-id-type="docdb"><country/>'
            '<date>2013</date></document-id></publication-reference><invention-title lang="en"> A &amp; B&#233; </invention-title><invention-title/></bibliographic-data>'
            '<abstract lang="de"><p>x</p><p/></abstract><abstract/></exchange-document>')
    return ["", "<fault/>", good, f"<exchange-documents>{good}<exchange-document\ncountry='EP'><a>{good}{good[:40]}", "<exchange-document><a></b></exchange-document>" + good,
            "<exchange-document>&nope;</exchange-document>", "x</exchange-document><exchange-document", f"\n{good}</exchange-document>"]


def as_tuples(x):
    if isinstance(x, list):
        return [as_tuples(y) for y in x]
    return tuple(as_tuples(y) for y in x) if isinstance(x, tuple) else x


@pytest.mark.parametrize("source", ["sf0.01", None])
def test_every_record_start_is_a_row(spark, data_root, source):
    if source:
        responses = tables.search_responses(spark, os.path.join(data_root, source))
    else:
        responses = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(made_up_bodies())], "response_file string, body string")
    want = Counter()
    for r in responses.collect():
        want.update((r.response_file, n, str(plain_row(x))) for n, x in enumerate(starts(r.body), 1))
    got = Counter()
    for r in bibliography.scan_records(responses).collect():
        values = as_tuples(tuple(r)[3:])
        if r.status != "ok":
            assert set(values) == {None}
        got[r.response_file, r.start_no, str(values) if r.status == "ok" else r.status] += 1
    assert got == want and len({x[2] for x in want} & {"cut off"}) == 1


def test_files_are_shared_between_tasks(spark, data_root, scratch):
    bodies = [r.body for r in tables.search_responses(spark, os.path.join(data_root, "sf0.01")).collect()] + made_up_bodies()
    random.Random(1).shuffle(bodies)
    os.makedirs(scratch + "/a/b")
    for name, own in (("/one.xml", bodies[::2]), ("/a/b/two.xml", bodies[1::2])):
        with open(scratch + name, "w", encoding="utf-8", newline="") as f:
            f.write("".join(own))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        pieces = xml.read_response_files(spark, scratch)
        assert pieces.rdd.getNumPartitions() > 10
        got = Counter(r.record for r in xml.cut_records(pieces, keep=()).collect())
        begun = sum(r.n for r in pieces.select(xml.record_starts("body").alias("n")).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [x for own in (bodies[::2], bodies[1::2]) for x in starts("".join(own))]
    assert got == Counter(x for x in want if x) and begun == len(want)


def test_merged_harvests_equal_plain_python(spark, data_root):
    responses = tables.search_responses(spark, os.path.join(data_root, "sf0.01"))
    last = {}
    for r in responses.collect():
        for record in filter(None, starts(r.body)):
            row = plain_row(record)
            if row != "malformed" and row[0] == "EP":
                for kind, _, number, _, date in row[5]:
                    if kind == "epodoc" and number:
                        new = (r.fetched_at, record, date or "", row)
                        last[number, row[3]] = max(last.get((number, row[3]), new), new, key=lambda x: (x[0], x[1].encode(), x[2]))
    numbers = defaultdict(list)
    for (number, kind), (_, _, date, row) in last.items():
        numbers[number].append((date, kind or "", row))
    want = set()
    for number, found in numbers.items():
        row = max(found, key=lambda x: x[:2])[2]
        codes = {f"{c[0]}{c[1]}{c[2]}{c[3]}/{c[4]}" for _, _, x in found for c in x[6] if None not in c[:5]}
        want.add((number, row[2], tuple(sorted({k for _, k, _ in found if k})), next((t for lang, t in row[7] if lang == "en"), None), tuple(sorted(codes))))
    twice = responses.unionAll(responses).repartition(7)
    for given in (responses, twice):
        got = [(r.EPDocNumber, r.family_id, tuple(r.kinds), r.title, tuple(r.cpc)) for r in bibliography.merge_harvests(given).collect()]
        assert len(got) == len(want) and set(got) == want
