"""Named queries over a folder of the project's Parquet tables.

Each function takes a session and the folder holding ``patent_sections``,
``search_responses``, ``patent_labels``, ``term_patterns``, ``lemma_forms``
and ``pdf_files``, and returns a DataFrame.  Queries compose the operators;
the ones that must write a table write it under the session's shared
checkpoint directory and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine import paths
from patmine.functions.cpc import parse_iso_date
from patmine.operators import bibliography, corpus, keywords, labels, patterns, proximity, sections, term_pairs
from patmine.operators.patterns import Pattern
from patmine.plans import jobs
from patmine.sources import delimited, export, tables, xml

DEFAULT_SET = "default"
DEFAULT_DISTANCE = 10

# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def patents(spark: SparkSession, root: str) -> DataFrame:
    """Assembled patent text rows."""
    return sections.assemble_patents(tables.patent_sections(spark, root))


def bibliography_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flattened bibliography rows."""
    return bibliography.flatten_bibliography(tables.search_responses(spark, root))


def default_patterns(spark: SparkSession, root: str, max_distance: int | None = DEFAULT_DISTANCE) -> list[Pattern]:
    """The 'default' pattern set (green-plastics term pairs) at distance 10."""
    return patterns.load_pattern_set(tables.term_patterns(spark, root), DEFAULT_SET, max_distance)


def mined_patents(spark: SparkSession, root: str, evidence: bool = False) -> DataFrame:
    """Every assembled publication mined once with the default pairs."""
    pats = default_patterns(spark, root)
    return proximity.mine_documents(patents(spark, root), pats, "Descr", evidence=evidence)


def corpus_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the corpus: one row per corpus row, each publication mined once."""
    pats = default_patterns(spark, root)
    mined = proximity.findings(patents(spark, root), pats, keys=("EPDocNumber", "Abstr", "Entity", "IDNumber"))
    return corpus.repeat_per_match(mined, bibliography_rows(spark, root)).drop("Entity", "IDNumber")


def keyword_text(spark: SparkSession, root: str) -> DataFrame:
    """Keywords without stop words per publication: EPDocNumber, text."""
    return keywords.remove_stopwords(patents(spark, root).select("EPDocNumber", "Descr"), "Descr", "text").select(
        "EPDocNumber", "text"
    )


def _sentence_rows(spark: SparkSession, root: str) -> DataFrame:
    return proximity.split_sentences(patents(spark, root).select("EPDocNumber", "Descr"), ["EPDocNumber"])


# ---------------------------------------------------------------------------
# Sections
# ---------------------------------------------------------------------------


def assemble_patents(spark: SparkSession, root: str) -> DataFrame:
    """Run the assembly job on the section table and return the written patent text."""
    out = paths.fresh_dir(spark, "patent_text")
    jobs.assemble_job(spark, paths.table_path(root, "patent_sections"), out)
    return spark.read.parquet(out)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each section of each publication, chosen deterministically."""
    return sections.dedup_by_key(tables.patent_sections(spark, root))


def section_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per publication: rows, kinds, which English sections exist, and whether it assembles."""
    return sections.section_coverage(tables.patent_sections(spark, root))


def validate_section_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined section rows with the first failed check; writes the valid rows and the quarantine."""
    valid, quarantine = sections.validate_section_rows(tables.patent_sections(spark, root))
    valid.write.parquet(paths.fresh_dir(spark, "valid_sections"))
    out = paths.fresh_dir(spark, "section_quarantine")
    quarantine.write.parquet(out)
    return spark.read.parquet(out)


def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    """Every section row with markup tags removed."""
    return sections.markup_free(tables.patent_sections(spark, root))


def patent_text_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each English text of a publication was current."""
    return sections.text_history(tables.patent_sections(spark, root))


def split_column(spark: SparkSession, root: str) -> DataFrame:
    """Description rows split into paragraph pieces at <p> tags."""
    return sections.split_paragraphs(tables.patent_sections(spark, root))


# ---------------------------------------------------------------------------
# Bibliography
# ---------------------------------------------------------------------------


def scan_xml_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every complete record of every saved response body, with its position and identity."""
    return xml.cut_records(tables.search_responses(spark, root)).select(
        "response_file", "fetched_at", "record_no", "country", "doc_number", "record"
    )


def flatten_bibliography(spark: SparkSession, root: str) -> DataFrame:
    """Run the flattening job on the saved responses and return the written table."""
    out = paths.fresh_dir(spark, "bibliography")
    jobs.flatten_job(spark, paths.table_path(root, "search_responses"), out)
    return spark.read.parquet(out)


def enrich_patents(spark: SparkSession, root: str) -> DataFrame:
    """Run the enrichment job over written patent text and bibliography tables."""
    text_dir = paths.fresh_dir(spark, "enrich_input", "patent_text")
    biblio_dir = paths.fresh_dir(spark, "enrich_input", "bibliography")
    jobs.assemble_job(spark, paths.table_path(root, "patent_sections"), text_dir)
    jobs.flatten_job(spark, paths.table_path(root, "search_responses"), biblio_dir)
    out = paths.fresh_dir(spark, "corpus_enriched")
    jobs.enrich_job(spark, text_dir, biblio_dir, out)
    return spark.read.parquet(out)


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to the written corpus in one job."""
    out = paths.fresh_dir(spark, "corpus")
    jobs.build_corpus_job(
        spark, paths.table_path(root, "patent_sections"), paths.table_path(root, "search_responses"), out
    )
    return spark.read.parquet(out)


def patents_without_classification(spark: SparkSession, root: str) -> DataFrame:
    """Assembled publications that no bibliography row classifies."""
    return corpus.without_classification(patents(spark, root), bibliography_rows(spark, root))


def scan_xml(spark: SparkSession, root: str) -> DataFrame:
    """Every record start of the saved responses as a nested row; cut-off and malformed ones are counted and logged."""
    out = paths.fresh_dir(spark, "records")
    jobs.scan_records_job(spark, paths.table_path(root, "search_responses"), out)
    return spark.read.parquet(out)


def merge_harvests(spark: SparkSession, root: str) -> DataFrame:
    """Current bibliography with one row per EP publication, merged over all harvests and written."""
    out = paths.fresh_dir(spark, "merged_bibliography")
    jobs.merge_harvests_job(spark, paths.table_path(root, "search_responses"), out)
    return spark.read.parquet(out)


def search_cpc_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bibliography rows with a default green-plastics CPC code published 2013-2020."""
    return bibliography.search_cpc_dates(bibliography_rows(spark, root))


def count_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matching publications per quarter of 2013-2020, zero-filled."""
    return bibliography.count_by_quarter(bibliography_rows(spark, root))


def harvest_quarterly_results(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, up to 2,000 matching publications numbered in pages of 100."""
    return bibliography.harvest_pages(bibliography_rows(spark, root))


def cpc_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct publications per CPC code and publication year."""
    return bibliography.cpc_code_counts(bibliography_rows(spark, root))


def cpc_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Publications carrying both codes, for every pair of codes assigned together."""
    return bibliography.cpc_cooccurrence(bibliography_rows(spark, root))


def family_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per patent family: publications, countries and earliest publication date."""
    return bibliography.family_rollup(xml.cut_records(tables.search_responses(spark, root), keep=()))


def audit_xml_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per search: declared versus present records, and files without a good copy."""
    return bibliography.audit_searches(tables.search_responses(spark, root))


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Saved pages that still lack a good copy, for the harvest to request again."""
    return bibliography.refetch_list(tables.search_responses(spark, root))


def approx_distinct_families_by_cpc(spark: SparkSession, root: str) -> DataFrame:
    """Distinct families per CPC code from mergeable HLL sketches (lgK 14, ~0.8% error).

    The sketch keeps exact coupons while a code has few families, so small
    counts come out exact; only fixed-size sketches cross the shuffle.
    """
    rows = bibliography_rows(spark, root).select("_family_id", F.explode(F.array_distinct("cpc")).alias("code"))
    return rows.groupBy("code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("_family_id"), 14)).cast("long").alias("families")
    )


# ---------------------------------------------------------------------------
# Proximity mining
# ---------------------------------------------------------------------------


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Numbered sentences of every assembled description."""
    return _sentence_rows(spark, root)


def tokenize_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Positioned tokens of every sentence, with a punctuation flag."""
    return proximity.tokenize_sentences(_sentence_rows(spark, root), ["EPDocNumber"])


def match_terms(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that begin with one of the default pattern terms."""
    pats = default_patterns(spark, root)
    terms = proximity._distinct_terms(pats)
    return proximity.match_terms(_sentence_rows(spark, root), ["EPDocNumber"], terms)


def proximity_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every default-pair hit: publication, pattern, sentence, anchoring token and term."""
    pats = default_patterns(spark, root)
    return proximity.proximity_hits(_sentence_rows(spark, root), ["EPDocNumber"], pats)


def validate_pattern_set(spark: SparkSession, root: str) -> DataFrame:
    """Every stored pattern with the first reason it is unusable, if any."""
    return patterns.pattern_problems(tables.term_patterns(spark, root))


def proximity_hits_nary(spark: SparkSession, root: str, set_name: str = "recovery") -> DataFrame:
    """Hits of the patterns of a stored set (default 'recovery'), any number of terms."""
    pats = patterns.load_pattern_set(tables.term_patterns(spark, root), set_name)
    return proximity.proximity_hits(_sentence_rows(spark, root), ["EPDocNumber"], pats, pattern_col="pattern_id")


def mine_pattern_set(spark: SparkSession, root: str, set_name: str = "packaging") -> DataFrame:
    """Hit counts and density per publication for a stored, validated pattern set."""
    pats = patterns.load_pattern_set(tables.term_patterns(spark, root), set_name)
    mined = proximity.mine_documents(patents(spark, root).select("EPDocNumber", "Descr"), pats, "Descr", evidence=False)
    return mined.select(
        "EPDocNumber", "found_count", F.col("patterns_count_amount").alias("counts"), "totalWords",
        F.col("occurrencesPer100Words").alias("density"),
    )


def pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """Default-pair hits per publication as a total, a map and a vector."""
    return mined_patents(spark, root).select("EPDocNumber", "found_count", "pattern_counts", "patterns_count_amount")


def evidence_sentences(spark: SparkSession, root: str) -> DataFrame:
    """The sentence of every hit, in pattern order, for publications with hits."""
    mined = mined_patents(spark, root, evidence=True)
    return mined.where(F.col("found_count") > 0).select(
        "EPDocNumber", F.size("evidence").cast("long").alias("n"), F.col("evidence")
    )


def hit_density(spark: SparkSession, root: str) -> DataFrame:
    """Hits per hundred words of every assembled description."""
    return mined_patents(spark, root).select("EPDocNumber", "totalWords", "found_count", "occurrencesPer100Words")


def mine_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every corpus row with the default pairs: the jobs from raw tables to the written findings."""
    text, biblio, out = (paths.fresh_dir(spark, "mine_patterns", name) for name in ("patent_text", "bibliography", "findings"))
    pats = default_patterns(spark, root)
    jobs.assemble_job(spark, paths.table_path(root, "patent_sections"), text)
    jobs.flatten_job(spark, paths.table_path(root, "search_responses"), biblio)
    jobs.mine_job(spark, text, out, pats, bibliography_path=biblio)
    return spark.read.parquet(out)


def findings_delta(spark: SparkSession, root: str) -> DataFrame:
    """How the grant texts (kinds ``B``) change the findings of each publication."""
    rows = tables.patent_sections(spark, root)
    before = sections.assemble_patents(rows.where(~F.coalesce(F.col("Type").startswith("B"), F.lit(False))))
    return proximity.findings_delta(before, sections.assemble_patents(rows), default_patterns(spark, root))


def export_findings_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Findings written as '╬'-separated text with JSON for nested columns, read back."""
    found = corpus_findings(spark, root)
    out = paths.fresh_dir(spark, "findings_delimited")
    delimited.write_delimited(found.select(*export.jsonify_columns(found)), out)
    return delimited.read_delimited(spark, out, found.columns)


def claim_scope(spark: SparkSession, root: str) -> DataFrame:
    """Publications that claim a default pair, apart from those that only describe one."""
    return proximity.claim_scope(sections.with_claims(tables.patent_sections(spark, root)), default_patterns(spark, root))


def pattern_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per default pair: publications with hits and total hits, zeros included."""
    pats = default_patterns(spark, root)
    counts = mined_patents(spark, root).select(F.posexplode("patterns_count_amount").alias("i", "hits"))
    totals = counts.groupBy("i").agg(
        F.count_if(F.col("hits") > 0).alias("publications"), F.sum("hits").alias("hits")
    )
    catalogue = spark.createDataFrame(
        [(n, p.no, list(p.terms)) for n, p in enumerate(pats)], "i int, pattern_no int, terms array<string>"
    )
    return catalogue.join(totals, "i", "left").select(
        "pattern_no", "terms",
        F.coalesce("publications", F.lit(0)).cast("long").alias("publications"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
    )


def distance_sweep(spark: SparkSession, root: str, max_d: int = 15) -> DataFrame:
    """Total hits and publications with hits for each distance 1..max_d."""
    pats = default_patterns(spark, root)
    prof = proximity.distance_profile(patents(spark, root).select("EPDocNumber", "Descr"), pats, max_d)
    per_d = prof.select(F.posexplode("hits_by_d").alias("i", "hits"))
    return per_d.groupBy((F.col("i") + 1).cast("int").alias("max_distance")).agg(
        F.sum("hits").cast("long").alias("hits"), F.count_if(F.col("hits") > 0).cast("long").alias("publications")
    )


def top_patents_by_density(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` publications with the densest hits (a top-k report)."""
    # A text has a density if it has a word; asked of the text, that needs no count of all its words.
    dens = mined_patents(spark, root).where(F.col("Descr").rlike(r"(?U)\S"))
    top = dens.orderBy(F.col("occurrencesPer100Words").desc(), F.col("found_count").desc(), F.col("EPDocNumber").asc()).limit(k)
    from pyspark.sql import Window

    order = Window.orderBy(F.col("occurrencesPer100Words").desc(), F.col("found_count").desc(), F.col("EPDocNumber").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "EPDocNumber", "found_count", "totalWords", "occurrencesPer100Words"
    )


def findings_by_cpc(spark: SparkSession, root: str) -> DataFrame:
    """Per CPC code: publications, publications with hits, and their hits."""
    biblio = corpus.classified_numbers(bibliography_rows(spark, root))
    codes = bibliography.publication_codes(biblio).withColumnRenamed("publ_document_number", "EPDocNumber")
    found = mined_patents(spark, root).select("EPDocNumber", "found_count")
    joined = codes.join(found, "EPDocNumber", "inner")
    return joined.groupBy("code").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_if(F.col("found_count") > 0).alias("with_hits"),
        F.sum("found_count").cast("long").alias("hits"),
    )


def findings_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per publication quarter: publications, with hits, hits, words and hits per 100 words."""
    mined = mined_patents(spark, root)
    q = F.trunc(parse_iso_date("Date"), "quarter")
    per_q = mined.where(q.isNotNull()).groupBy(q.alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_if(F.col("found_count") > 0).alias("with_hits"),
        F.sum("found_count").cast("long").alias("hits"),
        F.sum("totalWords").cast("long").alias("words"),
    )
    return per_q.withColumn("per_100_words", proximity.density(F.col("hits"), F.col("words")))


def approx_density_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of hits per 100 words (rank error <= 0.01%)."""
    qs = [0.5, 0.9, 0.99]
    dens = hit_density(spark, root).where(F.col("occurrencesPer100Words").isNotNull())
    approx = dens.agg(F.percentile_approx("occurrencesPer100Words", qs, 10000).alias("v"))
    return approx.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("double"))


# ---------------------------------------------------------------------------
# Labels
# ---------------------------------------------------------------------------


def validate_labels(spark: SparkSession, root: str) -> DataFrame:
    """One clean label per publication, with conflicting and unusable labels flagged."""
    return labels.validate_labels(tables.patent_labels(spark, root))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    corpus_rows = jobs.build_corpus_frame(tables.patent_sections(spark, root), tables.search_responses(spark, root))
    return labels.training_set(corpus_rows, tables.patent_labels(spark, root))


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Corpus text joined with hand labels; runs the training-set job over a written corpus.

    Only labelled publications can reach the training set, so the corpus it
    reads is built for them alone (sections and bibliography are semi-joined
    with the label keys before assembly).
    """
    from patmine.plans.classification import labelled_corpus

    corpus_dir = paths.fresh_dir(spark, "training_input", "corpus")
    labelled_corpus(spark, root).write.parquet(corpus_dir)
    out = paths.fresh_dir(spark, "training_set")
    jobs.training_set_job(spark, corpus_dir, paths.table_path(root, "patent_labels"), out)
    return spark.read.parquet(out)


def labelled_patents(spark: SparkSession, root: str) -> DataFrame:
    """Assembled publications that have a label row."""
    return sections.assemble_patents(labels.labelled_sections(tables.patent_sections(spark, root), tables.patent_labels(spark, root)))


def clean_labels(spark: SparkSession, root: str) -> DataFrame:
    """``label`` of each publication that has a single usable one."""
    return labels.validate_labels(tables.patent_labels(spark, root)).where(F.col("status") == "ok").select("EPDocNumber", "label")


def labelled_findings(spark: SparkSession, root: str) -> DataFrame:
    """Default-pair hits of the labelled publications of the corpus; no others are mined."""
    found = corpus.in_corpus(labelled_patents(spark, root), bibliography_rows(spark, root))
    return proximity.mine_documents(found, default_patterns(spark, root), "Descr", evidence=False)


def rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled corpus publication: 1 when its description has any default-pair hit."""
    return labels.rule_predictions(labelled_findings(spark, root).select("EPDocNumber", "found_count"))


def evaluate_patterns(spark: SparkSession, root: str) -> DataFrame:
    """How each default pair finds green and other labelled publications, alone and with the others."""
    mined = labelled_findings(spark, root).select("EPDocNumber", "patterns_count_amount").join(clean_labels(spark, root), "EPDocNumber")
    return labels.pattern_cover(mined, default_patterns(spark, root))


def suggest_term_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs of labelled publications with their contrast between green and other ones."""
    rows = labelled_patents(spark, root).select("EPDocNumber", "Descr").join(clean_labels(spark, root), "EPDocNumber")
    out = paths.fresh_dir(spark, "term_pairs")
    term_pairs.pair_counts(rows).write.parquet(out)
    return term_pairs.contrast(spark.read.parquet(out), default_patterns(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    ok = labels.validate_labels(tables.patent_labels(spark, root)).where(F.col("status") == "ok")
    scored = ok.join(rule_predictions(spark, root), "EPDocNumber", "inner")
    return labels.binary_metrics(scored, "label", "prediction")


def label_review_queue(spark: SparkSession, root: str) -> DataFrame:
    validated = labels.validate_labels(tables.patent_labels(spark, root))
    return labels.review_queue(validated, rule_predictions(spark, root))


def sample_for_labelling(spark: SparkSession, root: str) -> DataFrame:
    ok = labels.validate_labels(tables.patent_labels(spark, root)).where(F.col("status") == "ok").select("EPDocNumber")
    found = corpus.in_corpus(mined_patents(spark, root).select("EPDocNumber", "Entity", "IDNumber", "found_count"), bibliography_rows(spark, root))
    candidates = found.join(ok, "EPDocNumber", "left_anti")
    return labels.stratified_sample(candidates)


# ---------------------------------------------------------------------------
# Keywords
# ---------------------------------------------------------------------------


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case keywords of every description without English stop words."""
    return keyword_text(spark, root)


def lemmatize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Keywords replaced by their lemmas: the classifier's second text variant."""
    return keywords.lemmatize(keyword_text(spark, root), tables.lemma_forms(spark, root))


def corpus_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For every keyword: publications using it and total occurrences."""
    return keywords.term_frequency(keyword_text(spark, root))


def approx_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    """Keywords that make up at least 0.1% of all keyword occurrences."""
    return keywords.frequent_terms(keyword_text(spark, root), 0.001)


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent keywords of each description."""
    return keywords.top_keywords(keyword_text(spark, root), 5)


# ---------------------------------------------------------------------------
# Full-text PDFs
# ---------------------------------------------------------------------------


def scan_pdf_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of every stored PDF, pages in order; unreadable files give an error."""
    from patmine.sources import pdf

    return pdf.extract_text(tables.pdf_files(spark, root))


def pdf_text_findings(spark: SparkSession, root: str) -> DataFrame:
    """PDF text mined with the default pairs, as descriptions are mined.

    One row per file: path, EPDocNumber (from the file name), n_pages, error,
    found_count, patterns_count_amount, pattern_counts, totalWords and
    occurrencesPer100Words.  Unreadable files keep zero counts.
    """
    from patmine.sources import pdf

    texts = pdf.extract_text(tables.pdf_files(spark, root)).withColumn("EPDocNumber", pdf.publication_number("path"))
    mined = proximity.mine_documents(texts, default_patterns(spark, root), "text", evidence=False)
    return mined.select(
        "path", "EPDocNumber", "n_pages", "error", "found_count", "patterns_count_amount",
        "pattern_counts", "totalWords", "occurrencesPer100Words",
    )


def cpc_findings_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per CPC code and publication year: publications, those with hits, hits and hits per 100 words.

    A publication counts once per (code, year) it carries in the bibliography;
    year comes from the bibliography's publication date (null when invalid).
    Shows which classifications carry the green-plastics vocabulary over time.
    """
    from patmine.functions.cpc import parse_compact_date

    biblio = bibliography_rows(spark, root).where(F.col("publ_document_number").startswith("EP"))
    codes = biblio.select(
        F.col("publ_document_number").alias("EPDocNumber"),
        F.year(parse_compact_date("publ_document_date")).alias("year"),
        F.explode("cpc").alias("code"),
    ).distinct()
    found = mined_patents(spark, root).select("EPDocNumber", "found_count", "totalWords")
    per = codes.join(found, "EPDocNumber", "inner").groupBy("code", "year").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_if(F.col("found_count") > 0).alias("with_hits"),
        F.sum("found_count").cast("long").alias("hits"),
        F.sum("totalWords").cast("long").alias("words"),
    )
    return per.withColumn("per_100_words", proximity.density(F.col("hits"), F.col("words")))


def pattern_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per default term pair and publication year: publications, those with hits, and hits.

    Year is taken from the assembled Date (yyyy-MM-dd; null when invalid).
    Every (pair, year) with at least one assembled publication is listed, so
    themes can be compared year by year, zeros included.
    """
    pats = default_patterns(spark, root)
    mined = mined_patents(spark, root).select(
        F.year(parse_iso_date("Date")).alias("year"), F.posexplode("patterns_count_amount").alias("i", "hits")
    )
    per = mined.groupBy("i", "year").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_if(F.col("hits") > 0).alias("with_hits"),
        F.sum("hits").cast("long").alias("hits"),
    )
    catalogue = spark.createDataFrame(
        [(n, p.no, list(p.terms)) for n, p in enumerate(pats)], "i int, pattern_no int, terms array<string>"
    )
    return per.join(catalogue, "i").select("pattern_no", "terms", "year", "publications", "with_hits", "hits")
