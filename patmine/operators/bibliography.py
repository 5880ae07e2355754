"""Bibliography: flat rows from parsed search records, and reports over them.

Flattening is row-local (two generators over pre-filtered arrays), so it
needs no shuffle.  Reports aggregate with map-side partial aggregation,
which keeps a publication that appears in every harvest from loading one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patmine.functions.cpc import DEFAULT_CODES, format_cpc, has_any_code, parse_compact_date
from patmine.sources.xml import complete_records, cut_records, parse_records, record_texts, start_tag_attribute

QUARTER_SHARES = 64


def flatten_records(parsed: DataFrame, country: str = "EP", id_type: str = "epodoc", title_lang: str = "en") -> DataFrame:
    """Parsed records -> bibliography rows.

    Keeps records of ``country``; one row per record x publication id of type
    ``id_type`` x invention title in ``title_lang``.  A record lacking either
    yields nothing.  CPC codes are rendered in document order.
    """
    doc = F.col("doc")
    bib = doc["bibliographic-data"]
    ids = F.filter(bib["publication-reference"]["document-id"], lambda d: d["_document-id-type"] == F.lit(id_type))
    titles = F.filter(bib["invention-title"], lambda t: t["_lang"] == F.lit(title_lang))
    abstracts = F.coalesce(doc["abstract"], F.array().cast("array<struct<_lang:string,p:array<string>>>"))
    staged = parsed.where(doc["_country"] == F.lit(country)).select(
        doc["_country"].alias("_country"),
        doc["_doc-number"].alias("_doc_number"),
        doc["_family-id"].alias("_family_id"),
        doc["_kind"].alias("_kind"),
        doc["_system"].alias("_system"),
        format_cpc(bib["patent-classifications"]["patent-classification"]).alias("cpc"),
        F.transform(abstracts, lambda a: a["_lang"]).alias("abstract_lang"),
        F.transform(abstracts, lambda a: F.coalesce(a["p"], F.array().cast("array<string>"))).alias("abstract"),
        F.explode(ids).alias("_id"),
        titles.alias("_titles"),
    )
    return staged.select("*", F.explode("_titles").alias("_title")).select(
        "_country", "_doc_number", "_family_id", "_kind", "_system",
        F.col("_id._document-id-type").alias("publ_attr_document_type"),
        F.col("_id.country").alias("publ_document_country"),
        F.col("_id.doc-number").alias("publ_document_number"),
        F.col("_id.kind").alias("publ_document_kind"),
        F.col("_id.date").alias("publ_document_date"),
        "cpc",
        F.col("_title._VALUE").alias("invention_title"),
        F.col("_title._lang").alias("invention_title_lang"),
        "abstract_lang",
        "abstract",
    )


def flatten_bibliography(responses: DataFrame, country: str = "EP") -> DataFrame:
    """Response rows (with ``body``) -> bibliography rows.  Only records of ``country`` are parsed."""
    return flatten_records(parse_records(cut_records(responses, keep=()).where(F.col("country") == country)), country)


def scan_records(responses: DataFrame) -> DataFrame:
    """Every record start of every response as a nested row, whatever its country or state.

    ``status`` is 'ok', 'malformed' (complete, but not well-formed XML) or 'cut off'
    (not closed before the next start or the end of the body); ``start_no`` numbers
    the starts of a body.  The other columns are null unless the status is 'ok':
    the record's attributes, and all its ids, classifications, titles and abstracts
    in document order, as empty lists if it has none.  Empty elements are null.
    """
    doc = F.col("doc")
    bib = doc["bibliographic-data"]
    status = F.when(F.col("record").isNull(), "cut off").when(doc["_corrupt_record"].isNotNull(), "malformed").otherwise("ok")

    def filled(c) -> Column:
        return F.nullif(c, F.lit(""))

    def elements(*names: str):
        return lambda x: [filled(x[n]).alias(n.replace("-", "_")) for n in names]

    def nested(items, fields) -> Column:
        return F.coalesce(F.transform(items, lambda x: F.struct(*fields(x))), F.array())

    columns = {
        **{name.replace("-", "_"): doc[f"_{name}"] for name in ("country", "doc-number", "family-id", "kind", "system")},
        "ids": nested(bib["publication-reference"]["document-id"], lambda x: [
            x["_document-id-type"].alias("document_id_type"), *elements("country", "doc-number", "kind", "date")(x)]),
        "classifications": nested(bib["patent-classifications"]["patent-classification"], elements(
            "section", "class", "subclass", "main-group", "subgroup", "classification-value")),
        "titles": nested(bib["invention-title"], lambda x: [x["_lang"].alias("lang"), filled(x["_VALUE"]).alias("text")]),
        "abstracts": nested(doc["abstract"], lambda x: [
            x["_lang"].alias("lang"), F.coalesce(F.transform(x["p"], filled), F.array()).alias("p")]),
    }
    return parse_records(record_texts(responses)).withColumn("status", status).select(
        "response_file", "start_no", "status", *[F.when(F.col("status") == "ok", c).alias(name) for name, c in columns.items()])


def merge_harvests(responses: DataFrame, country: str = "EP") -> DataFrame:
    """Current bibliography over repeated harvests: one row per publication number.

    Of the records with the same epodoc number and kind only the one fetched last
    counts (then the greatest text).  Columns: EPDocNumber, family_id and title of
    the latest publication, and the distinct kinds and cpc codes of all kinds.
    Saving a response twice changes nothing.  Both steps are combinable, so a
    publication in every harvest is reduced before the shuffle.
    """
    records = cut_records(responses, keep=("fetched_at",)).where(F.col("country") == country)
    doc = F.col("doc")
    bib = doc["bibliographic-data"]
    ids = F.filter(bib["publication-reference"]["document-id"], lambda d: (d["_document-id-type"] == "epodoc") & d["doc-number"].isNotNull())
    title = F.get(F.filter(bib["invention-title"], lambda t: t["_lang"] == "en"), F.lit(0))["_VALUE"]
    found = parse_records(records).select(
        F.inline(F.transform(ids, lambda d: F.struct(d["doc-number"].alias("EPDocNumber"), d["date"].alias("date")))),
        doc["_kind"].alias("kind"), "fetched_at", "record",
        F.struct(doc["_family-id"].alias("family_id"), title.alias("title"), format_cpc(
            bib["patent-classifications"]["patent-classification"]).alias("cpc")).alias("facts"))
    # The text is compared before what was parsed from it, which is equal for equal texts.
    current = found.groupBy("EPDocNumber", "kind").agg(F.max(F.struct("fetched_at", "record", "date", "facts")).alias("last"))
    merged = current.select("EPDocNumber", "kind", "last.date", "last.facts").groupBy("EPDocNumber").agg(
        F.max(F.struct("date", "kind", "facts.family_id", "facts.title")).alias("latest"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("facts.cpc")))).alias("cpc"))
    return merged.select("EPDocNumber", "latest.family_id", "kinds", "latest.title", "cpc")


def search_cpc_dates(bibliography: DataFrame, codes=DEFAULT_CODES, start: str = "2013-01-01", end: str = "2020-12-31") -> DataFrame:
    """Rows carrying any of ``codes`` and published within [start, end]."""
    date = parse_compact_date("publ_document_date")
    return bibliography.where(
        has_any_code("cpc", codes) & date.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )


def quarters(spark, first_year: int, last_year: int) -> DataFrame:
    """Calendar quarters of a span of years: quarter_start, quarter_end."""
    span = F.sequence(
        F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(last_year), F.lit(10), F.lit(1)),
        F.expr("INTERVAL 3 MONTHS"),
    )
    return spark.range(1).select(F.explode(span).alias("quarter_start")).select(
        "quarter_start", F.last_day(F.add_months("quarter_start", 2)).alias("quarter_end")
    )


def count_by_quarter(bibliography: DataFrame, first_year: int = 2013, last_year: int = 2020, codes=DEFAULT_CODES) -> DataFrame:
    """Distinct matching publications per calendar quarter, zero-filled."""
    spark = bibliography.sparkSession
    hits = search_cpc_dates(bibliography, codes, f"{first_year}-01-01", f"{last_year}-12-31")
    per_quarter = hits.groupBy(F.trunc(parse_compact_date("publ_document_date"), "quarter").alias("quarter_start")).agg(
        F.count_distinct("publ_document_number").alias("n")
    )
    return (
        quarters(spark, first_year, last_year)
        .join(per_quarter, "quarter_start", "left")
        .select("quarter_start", "quarter_end", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def harvest_pages(bibliography: DataFrame, cap: int = 2000, page_size: int = 100, codes=DEFAULT_CODES,
                  start: str = "2013-01-01", end: str = "2020-12-31") -> DataFrame:
    """Per quarter, the first ``cap`` matching publications numbered in pages.

    Publications are ranked within shares of a quarter first, and only the
    first ``cap`` of each share are ranked again for the quarter.  So no task
    sorts a whole quarter, however busy it is.
    """
    distinct = bibliography.select("publ_document_number", "publ_document_date", "cpc").distinct()
    hits = search_cpc_dates(distinct, codes, start, end).withColumn(
        "quarter_start", F.trunc(parse_compact_date("publ_document_date"), "quarter")
    )
    order = ("publ_document_date", "publ_document_number", F.col("cpc").cast("string"))
    share = F.pmod(F.xxhash64("publ_document_number"), F.lit(QUARTER_SHARES))
    first = Window.partitionBy("quarter_start", share).orderBy(*order)
    ranked = hits.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= cap)
    whole = Window.partitionBy("quarter_start").orderBy(*order)
    ranked = ranked.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= cap)
    return ranked.select(
        "quarter_start",
        F.col("rank").cast("int").alias("rank"),
        (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page"),
        "publ_document_number",
        "publ_document_date",
        "cpc",
    )


def cpc_code_counts(bibliography: DataFrame) -> DataFrame:
    """Distinct publications per (CPC code, publication year)."""
    year = F.year(parse_compact_date("publ_document_date"))
    codes = bibliography.select(
        "publ_document_number", year.alias("year"), F.explode(F.array_distinct("cpc")).alias("code")
    )
    return codes.groupBy("code", "year").agg(F.count_distinct("publ_document_number").alias("n"))


def publication_codes(bibliography: DataFrame) -> DataFrame:
    """Distinct (publ_document_number, code) pairs over all rows of each publication."""
    return bibliography.select("publ_document_number", F.explode("cpc").alias("code")).distinct()


def cpc_cooccurrence(bibliography: DataFrame) -> DataFrame:
    """Publications carrying both codes, per unordered pair of distinct codes."""
    per_pub = publication_codes(bibliography).groupBy("publ_document_number").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )
    pairs = per_pub.select(
        F.explode(
            F.flatten(F.transform("codes", lambda a, i: F.transform(F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.code_a").alias("code_a"), F.col("pair.code_b").alias("code_b")).agg(
        F.count(F.lit(1)).alias("n")
    )


def family_rollup(records: DataFrame) -> DataFrame:
    """Per family-id: distinct publications, sorted countries, earliest docdb date."""
    parsed = parse_records(records)
    doc = F.col("doc")
    docdb = F.filter(doc["bibliographic-data"]["publication-reference"]["document-id"], lambda d: d["_document-id-type"] == F.lit("docdb"))
    rows = parsed.select(
        doc["_family-id"].alias("family_id"),
        F.struct(doc["_country"].alias("c"), doc["_doc-number"].alias("n"), doc["_kind"].alias("k")).alias("pub"),
        doc["_country"].alias("country"),
        F.array_min(F.transform(docdb, lambda d: d["date"])).alias("date"),
    ).where(F.col("family_id").isNotNull())
    return rows.groupBy("family_id").agg(
        F.count_distinct("pub").alias("n_publications"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min("date").alias("earliest_date"),
    )


def audit_searches(responses: DataFrame) -> DataFrame:
    """Per search: declared result count, distinct records present, missing, failed files.

    ``declared`` is the greatest total-result-count in the search's bodies;
    ``present`` counts distinct (country, doc-number, kind) among complete
    records; a file fails when none of its rows is a 200 with a complete record.
    """
    records = cut_records(responses, keep=("search_id",))
    present = records.groupBy("search_id").agg(
        F.count_distinct(F.struct("country", "doc_number", start_tag_attribute("record", "kind").alias("kind"))).alias("present")
    )
    declared_counts = F.regexp_extract_all("body", F.lit(r'total-result-count="([0-9]+)"'), 1)
    per_row = responses.select(
        "search_id",
        "response_file",
        F.array_max(F.transform(declared_counts, lambda s: s.cast("long"))).alias("declared"),
        ((F.col("http_status") == 200) & (F.size(complete_records("body")) > 0)).alias("good"),
    )
    per_file = per_row.groupBy("search_id", "response_file").agg(
        F.max("declared").alias("declared"), F.bool_or("good").alias("good")
    )
    per_search = per_file.groupBy("search_id").agg(
        F.max("declared").alias("declared"),
        F.count_if(~F.col("good")).alias("failed_files"),
    )
    n_present = F.coalesce("present", F.lit(0)).cast("long")
    return per_search.join(present, "search_id", "left").select(
        "search_id",
        F.col("declared").cast("long"),
        n_present.alias("present"),
        (F.col("declared") - n_present).alias("missing"),
        F.col("failed_files").cast("long"),
    )


def refetch_list(responses: DataFrame) -> DataFrame:
    """Saved pages that still lack a good copy, with attempts and the last status."""
    good = (F.col("http_status") == 200) & F.regexp_replace("body", r"(?U)\s+$", "").endswith("</ops:world-patent-data>")
    return responses.groupBy("response_file").agg(
        F.bool_or(good).alias("_good"),
        F.min("search_id").alias("search_id"),
        F.min("range_begin").alias("range_begin"),
        F.min("range_end").alias("range_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "http_status")).alias("_last"),
    ).where(~F.col("_good")).select(
        "response_file", "search_id", "range_begin", "range_end", "attempts",
        F.col("_last.http_status").alias("last_status"),
    )


# Independent SQL (DuckDB dialect) for refetch_list.
REFETCH_LIST_SQL = """
SELECT response_file, min(search_id) AS search_id, min(range_begin) AS range_begin, min(range_end) AS range_end,
       count(*) AS attempts, arg_max(http_status, (fetched_at, http_status)) AS last_status
FROM search_responses
GROUP BY response_file
HAVING NOT coalesce(bool_or(http_status = 200 AND rtrim(body, ' ' || chr(9) || chr(10) || chr(13)) LIKE '%</ops:world-patent-data>'), false)
"""
