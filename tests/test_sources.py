import zlib

from pyspark.sql import functions as F

from patmine import schemas
from patmine.operators import bibliography
from patmine.sources import delimited, pdf, xml

RECORD = (
    '<exchange-document system="example" family-id="900" country="EP" doc-number="0000001" kind="A1">'
    "<bibliographic-data><publication-reference>"
    '<document-id document-id-type="docdb"><country>EP</country><doc-number>0000001</doc-number><kind>A1</kind><date>20130109</date></document-id>'
    '<document-id document-id-type="epodoc"><doc-number>EP0000001</doc-number><date>20130109</date></document-id>'
    "</publication-reference><patent-classifications>"
    "<patent-classification><section>Y</section><class>02</class><subclass>W</subclass><main-group>30</main-group><subgroup>62</subgroup></patent-classification>"
    "<patent-classification><section>B</section><class>29</class><subclass>B</subclass><main-group>17</main-group><subgroup>00</subgroup></patent-classification>"
    "<patent-classification><section>C</section><class>08</class><subclass>J</subclass><main-group>11</main-group></patent-classification>"
    '</patent-classifications><invention-title lang="de">Folie</invention-title><invention-title lang="en">Film &amp; foil</invention-title>'
    '</bibliographic-data><abstract lang="en"><p>A film.</p></abstract></exchange-document>'
)


def _response(records, total):
    return (
        '<?xml version="1.0"?><ops:world-patent-data xmlns:ops="urn:x"><ops:biblio-search total-result-count="%d">'
        "<exchange-documents>%s</exchange-documents></ops:biblio-search></ops:world-patent-data>" % (total, "".join(records))
    )


def test_cut_and_flatten(spark):
    us = RECORD.replace('country="EP"', 'country="US"')
    cut_off = RECORD[:200]
    two_back_to_back = _response([RECORD], 1) + _response([RECORD, us], 2)
    bodies = [("f1", two_back_to_back), ("f2", _response([cut_off], 5) + _response([RECORD], 1)), ("f3", "")]
    df = spark.createDataFrame(bodies, "response_file string, body string").withColumn("fetched_at", F.current_timestamp())
    records = xml.cut_records(df).collect()
    assert [(r.response_file, r.record_no, r.country) for r in records] == [
        ("f1", 1, "EP"), ("f1", 2, "EP"), ("f1", 3, "US"), ("f2", 1, "EP")]
    flat = bibliography.flatten_bibliography(df).collect()
    assert len(flat) == 3
    row = flat[0]
    assert row.publ_document_number == "EP0000001" and row.publ_document_date == "20130109"
    assert row.publ_document_country is None and row.publ_document_kind is None
    assert row.cpc == ["Y02W30/62", "B29B17/00"]
    assert row.invention_title == "Film & foil" and row.abstract == [["A film."]] and row.abstract_lang == ["en"]


def test_delimited_round_trip(spark, scratch):
    rows = [("a╬b", 'say "hi"', "back\\slash", "two\nlines", "  padded  ", "", None, "0930117")]
    df = spark.createDataFrame(rows, schemas.SECTIONS)
    delimited.write_delimited(df, scratch + "/x/y")
    back = delimited.read_delimited(spark, scratch, schemas.SECTION_COLUMNS)
    assert [tuple(r) for r in back.collect()] == rows


def test_sections_tsv(spark, scratch):
    df = spark.createDataFrame([("EP", "0000001", "A1", None, "en", "TITLE", "1", "")], schemas.SECTIONS)
    delimited.write_sections_tsv(df, scratch + "/t")
    back = delimited.read_sections_tsv(spark, scratch + "/t").collect()
    assert [tuple(r) for r in back] == [("EP", "0000001", "A1", None, "en", "TITLE", "1", None)]


def _pdf(pages, compress=False):
    objs = ["<< /Type /Catalog /Pages 2 0 R >>", None]
    kids = []
    for text in pages:
        stream = ("BT /F1 10 Tf 40 800 Td (%s) Tj ET" % text).encode()
        if compress:
            stream = zlib.compress(stream)
            objs.append(b"<< /Length %d /Filter /FlateDecode >>\nstream\n" % len(stream) + stream + b"\nendstream")
        else:
            objs.append(b"<< /Length %d >>\nstream\n" % len(stream) + stream + b"\nendstream")
        objs.append("<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % len(objs))
        kids.append(len(objs))
    objs[1] = "<< /Type /Pages /Kids [%s] /Count %d >>" % (" ".join("%d 0 R" % k for k in kids), len(kids))
    out = b"%PDF-1.4\n"
    for n, o in enumerate(objs, 1):
        body = o if isinstance(o, bytes) else o.encode()
        out += b"%d 0 obj\n" % n + body + b"\nendobj\n"
    return out + b"trailer << /Root 1 0 R >>\n%%EOF\n"


def test_pdf_text_and_errors(spark):
    good = _pdf(["Page one (a) ", "page two"])
    rows = [("a.pdf", good), ("b.pdf", _pdf(["zipped"], compress=True)), ("c.pdf", good[:-40]),
            ("d.pdf", b""), ("e.pdf", b"<html>error</html>"), ("f.pdf", good)]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = {r.path: r for r in pdf.extract_text(files).collect()}
    assert got["a.pdf"].n_pages == 2 and "".join(got["a.pdf"].text.split()) == "Pageone(a)pagetwo"
    assert got["b.pdf"].text == "zipped"
    for bad in ("c.pdf", "d.pdf", "e.pdf"):
        assert got[bad].text is None and got[bad].n_pages is None and got[bad].error
    assert got["f.pdf"].text == got["a.pdf"].text


def test_labelled_text_reader(spark, scratch):
    # made-up descriptions and labels in the dirty shapes hand-labelled files hold
    rows = [('The "best" film╬x', '"1"'), ("Two\nlines", " 0 "), ("decimal", "1.0"), ("unknown", "n/a"),
            ("missing", None), ("", "0")]
    df = spark.createDataFrame(rows, "Descr string, greenPlastic string")
    delimited.write_delimited(df, scratch + "/labelled")
    got = sorted((r.Descr, r.label) for r in delimited.read_labelled_text(spark, scratch + "/labelled").collect())
    assert got == sorted([("The best film╬x", 1), ("Two\nlines", 0), ("decimal", None), ("unknown", None),
                          ("missing", None), ("", 0)])
