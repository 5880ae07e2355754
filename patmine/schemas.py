"""Declared schemas of the tables the jobs read and write.

Every identifier, number and date is kept as text: inference would turn
publication numbers such as ``0930117`` into integers and lose the zeros.
"""

from pyspark.sql import types as T

S = T.StringType()

SECTION_COLUMNS = ["Entity", "EPNumber", "Type", "Date", "Lang", "Section", "Published", "Detail"]

SECTIONS = T.StructType([T.StructField(c, S) for c in SECTION_COLUMNS])

PATENT_TEXT_COLUMNS = ["EPDocNumber", "Date", "Title", "Abstr", "Descr", "Entity", "IDNumber", "Lang"]

PATENT_TEXT = T.StructType([T.StructField(c, S) for c in PATENT_TEXT_COLUMNS])

CORPUS = T.StructType(PATENT_TEXT.fields + [T.StructField("cpc", T.ArrayType(S))])

LABELS = T.StructType([T.StructField("EPDocNumber", S), T.StructField("greenPlastic", S)])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_file", S),
    T.StructField("search_id", S),
    T.StructField("query", S),
    T.StructField("range_begin", T.IntegerType()),
    T.StructField("range_end", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

TERM_PATTERNS = T.StructType([
    T.StructField("pattern_id", T.LongType()),
    T.StructField("set_name", S),
    T.StructField("terms", T.ArrayType(S)),
    T.StructField("max_distance", T.IntegerType()),
])

LEMMA_FORMS = T.StructType([T.StructField("form", S), T.StructField("lemma", S)])

# One <exchange-document> record as the search service returns it.  Repeatable
# elements are declared as arrays, so a single element reads as a list of one.
_DOCUMENT_ID = T.StructType([
    T.StructField("_document-id-type", S),
    T.StructField("country", S),
    T.StructField("doc-number", S),
    T.StructField("kind", S),
    T.StructField("date", S),
])
_CLASSIFICATION = T.StructType([
    T.StructField(n, S) for n in ["section", "class", "subclass", "main-group", "subgroup", "classification-value"]
])
EXCHANGE_DOCUMENT = T.StructType([
    T.StructField("_country", S),
    T.StructField("_doc-number", S),
    T.StructField("_family-id", S),
    T.StructField("_kind", S),
    T.StructField("_system", S),
    T.StructField("bibliographic-data", T.StructType([
        T.StructField("publication-reference", T.StructType([
            T.StructField("document-id", T.ArrayType(_DOCUMENT_ID))])),
        T.StructField("patent-classifications", T.StructType([
            T.StructField("patent-classification", T.ArrayType(_CLASSIFICATION))])),
        T.StructField("invention-title", T.ArrayType(T.StructType([
            T.StructField("_VALUE", S), T.StructField("_lang", S)]))),
    ])),
    T.StructField("abstract", T.ArrayType(T.StructType([
        T.StructField("_lang", S), T.StructField("p", T.ArrayType(S))]))),
    T.StructField("_corrupt_record", S),
])

BIBLIOGRAPHY_COLUMNS = [
    "_country", "_doc_number", "_family_id", "_kind", "_system",
    "publ_attr_document_type", "publ_document_country", "publ_document_number",
    "publ_document_kind", "publ_document_date", "cpc", "invention_title",
    "invention_title_lang", "abstract_lang", "abstract",
]

BIBLIOGRAPHY = T.StructType(
    [T.StructField(c, S) for c in BIBLIOGRAPHY_COLUMNS[:10]]
    + [
        T.StructField("cpc", T.ArrayType(S)),
        T.StructField("invention_title", S),
        T.StructField("invention_title_lang", S),
        T.StructField("abstract_lang", T.ArrayType(S)),
        T.StructField("abstract", T.ArrayType(T.ArrayType(S))),
    ]
)

# What an incremental table keeps of each section, and of each publication it mines.
SECTION_VERSIONS = T.StructType([
    T.StructField("share", T.IntegerType()),
    *[T.StructField(c, S) for c in ["Entity", "EPNumber", "Section"]],
    T.StructField("v", T.StructType([T.StructField("Date", S), T.StructField("Detail", S)])),
])

FINDINGS = T.StructType([
    T.StructField("EPDocNumber", S),
    T.StructField("Abstr", S),
    T.StructField("found_count", T.LongType()),
    T.StructField("sentences", T.ArrayType(S)),
    T.StructField("pattern_counts", T.MapType(S, T.LongType())),
    T.StructField("totalSentences", T.DoubleType()),
    T.StructField("totalWords", T.LongType()),
    T.StructField("occurrencesPer100Words", T.DoubleType()),
    T.StructField("patterns_count_amount", T.ArrayType(T.LongType())),
])
FINDINGS_BY_BATCH = T.StructType(FINDINGS.fields + [T.StructField("batch", T.IntegerType())])
