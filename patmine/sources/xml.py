"""Saved bibliographic search responses: cut bodies into records and parse them.

A saved response file may hold several responses back to back, a response
cut off in the middle of a record, or an error document.  Spark's XML file
reader silently loses records in such files, so records are cut from the
text instead: a record starts at ``<exchange-document`` followed by white
space or ``>`` (so the ``<exchange-documents>`` wrapper is not one) and ends
at the next ``</exchange-document>``.  A start that is followed by another
start before any closing tag belongs to a cut-off record and yields nothing.

Large files are read in pieces that begin at start tags, so several tasks can
share one file.

Each record is then parsed with ``from_xml`` and a declared schema, so no
pass over the data is spent discovering the shape.  Records that fail to
parse keep their text in ``_corrupt_record`` and can be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine import schemas
from patmine.functions.text import col_of

RECORD_TAG = "exchange-document"

# A complete record: a start tag, then text without another start tag, then
# the first closing tag.
COMPLETE_RECORD = (
    r"(?s)<exchange-document(?=[\s>])(?:(?!<exchange-document[\s>]).)*?</exchange-document>"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}


CLOSING_TAG = "</exchange-document>"

# Within the text before one closing tag: the last start tag and what follows.
_LAST_START = r"(?s)^.*(<exchange-document[\s>].*)$"


def complete_records(body) -> Column:
    """array<string> of the complete records of a body, in text order.

    The body is split at each closing tag; the record ending there starts at
    the last start tag before it.  The piece after the final closing tag has
    no closing tag and is dropped.  This equals matching ``COMPLETE_RECORD``
    left to right, in one linear pass.
    """
    pieces = F.split(col_of(body), CLOSING_TAG, -1)
    closed = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    starts = F.transform(closed, lambda p: F.regexp_extract(p, _LAST_START, 1))
    return F.transform(F.filter(starts, lambda r: r != F.lit("")), lambda r: F.concat(r, F.lit(CLOSING_TAG)))


def record_starts(body) -> Column:
    """Number of records that begin in a body; those beyond its complete ones were cut off."""
    return F.coalesce(F.regexp_count(col_of(body), F.lit(r"<exchange-document[\s>]")), F.lit(0))


def record_texts(responses: DataFrame, keep=("response_file",)) -> DataFrame:
    """One row per record start: the ``keep`` columns, start_no (from 1) and record.

    ``record`` is the text up to the first closing tag, or null if another start
    or the end of the body comes before it.
    """
    pieces = F.split(F.col("body"), r"(?=<exchange-document[\s>])", -1)
    begun = F.filter(pieces, lambda p: p.rlike(r"^<exchange-document[\s>]"))
    rows = responses.select(*keep, F.posexplode(begun).alias("_pos", "_piece"))
    whole = F.concat(F.substring_index("_piece", CLOSING_TAG, 1), F.lit(CLOSING_TAG))
    return rows.select(*keep, (F.col("_pos") + 1).cast("int").alias("start_no"),
                       F.when(F.contains("_piece", F.lit(CLOSING_TAG)), whole).alias("record"))


def start_tag_attribute(record, name: str) -> Column:
    """Value of attribute ``name`` on the record's start tag, or null."""
    start = F.regexp_extract(col_of(record), r"^<[^>]*>", 0)
    rx = r"\s" + name + r"""\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    present = start.rlike(rx)
    value = F.concat(F.regexp_extract(start, rx, 1), F.regexp_extract(start, rx, 2))
    return F.when(present, value)


def cut_records(responses: DataFrame, keep=("response_file", "fetched_at")) -> DataFrame:
    """One row per complete record per response row.

    Columns: the ``keep`` columns, record_no (1-based among the body's complete
    records), country and doc_number (start-tag attributes) and record (the
    exact text from start to end tag).
    """
    exploded = responses.select(*keep, F.posexplode(complete_records("body")).alias("_pos", "record"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        start_tag_attribute("record", "country").alias("country"),
        start_tag_attribute("record", "doc-number").alias("doc_number"),
        "record",
    )


def parse_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``doc``: the parsed record as a struct of the declared schema.

    A generator adds it, so that filters on its fields do not parse the record again.
    """
    doc = F.from_xml(F.col(record), schemas.EXCHANGE_DOCUMENT, XML_OPTIONS)
    return records.select("*", F.inline(F.array(F.struct(doc.alias("doc")))))


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved response files as rows (response_file, body), one row per record start.

    Files of any size may hold any number of responses.  They are read in pieces
    that begin at start tags: Spark shares a large file between tasks, and a
    record that was cut off never takes in the next one.  The text before the
    first record of a response is a row of its own.  The folder tree is read
    recursively.
    """
    opening = f"<{RECORD_TAG}"
    pieces = spark.read.option("lineSep", opening).option("recursiveFileLookup", "true").text(path)
    # What follows the tag name: white space and an attribute, or the end of the tag.  A file may begin
    # with white space too, but then with markup after it.
    is_start = F.col("value").rlike(r"^(?:>|\s++(?!<))")
    return pieces.select(
        F.col("_metadata.file_path").alias("response_file"),
        F.when(is_start, F.concat(F.lit(opening), "value")).otherwise(F.col("value")).alias("body"))


def read_xml_files(spark: SparkSession, path: str, row_tag: str = RECORD_TAG, schema=schemas.EXCHANGE_DOCUMENT) -> DataFrame:
    """One nested row per ``row_tag`` element of well-formed XML files, with a declared schema.

    Spark's XML reader is fine for files holding one response each; files with
    responses back to back or cut off should go through :func:`read_response_files`
    and :func:`cut_records` instead.  Unparsable records keep their text in
    ``_corrupt_record``.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).schema(schema)
    for k, v in XML_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.option("recursiveFileLookup", "true").load(path)
