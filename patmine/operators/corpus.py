"""Corpus: patent text enriched with CPC codes, and mining it without repeats.

Patent text rows carry ``EPDocNumber = Entity || IDNumber`` and come out of
assembly hash-partitioned by (Entity, IDNumber).  Joining on EPDocNumber would
shuffle all that text again.  Instead every bibliography number ``b`` is cut
in each of its ``len(b) + 1`` places into an (office, number) pair; exactly
one cut of ``b`` equals a patent's (Entity, IDNumber) when the patent's key is
``b``.  The join then runs on (Entity, IDNumber), which the text already has,
so only the small bibliography side moves; the EPDocNumber equality is kept
as a residual condition.

A publication can match several bibliography rows (a grant sharing the
application's number, the same record in several harvests), and each match
gives its own corpus row.  Mining depends only on the text, so the jobs mine
each assembled publication once and then repeat its result once per match.
The repeat count is a map-side-combined count per number, so a publication
present in every harvest never forms a large join group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classified_numbers(bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """Bibliography rows usable for enrichment: (publ_document_number, cpc)."""
    return bibliography.where(F.col("publ_document_number").startswith(prefix)).select("publ_document_number", "cpc")


def number_cuts(numbers: DataFrame, number: str = "publ_document_number") -> DataFrame:
    """Each row once per way to cut ``number`` into (``_office``, ``_id``)."""
    n = F.col(number)
    cut = F.explode(F.sequence(F.lit(0), F.length(n))).alias("_cut")
    staged = numbers.select("*", cut)
    return staged.withColumn("_office", n.substr(F.lit(1), F.col("_cut"))).withColumn(
        "_id", n.substr(F.col("_cut") + 1, F.length(n))
    ).drop("_cut")


def _on_key(patents: DataFrame, cuts: DataFrame, number: str = "publ_document_number"):
    """Join condition: (Entity, IDNumber) equal to a cut, and the full key equal."""
    return (
        (patents["Entity"] == cuts["_office"])
        & (patents["IDNumber"] == cuts["_id"])
        & F.coalesce(patents["EPDocNumber"] == cuts[number], F.lit(False))
    )


def enrich_patents(patents: DataFrame, bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """Attach ``cpc`` to each patent row, one output row per matching bibliography row.

    Repeated harvests bring the same classifications again and again.  Equal ones
    are counted before the join and repeated after it, so a publication in every
    harvest meets its text in a few rows like any other.
    """
    cuts = number_cuts(distinct_matches(bibliography, prefix))
    joined = patents.join(cuts, _on_key(patents, cuts), "inner")
    return joined.select(*[patents[c] for c in patents.columns], cuts["cpc"], _repeated(cuts["n_matches"])).drop("_copy")


def distinct_matches(bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """Distinct (publ_document_number, cpc) with the number of bibliography rows that have them."""
    return classified_numbers(bibliography, prefix).groupBy("publ_document_number", "cpc").agg(F.count(F.lit(1)).alias("n_matches"))


def _repeated(n: Column) -> Column:
    """Generates each row ``n`` times, with a column ``_copy`` to be dropped."""
    return F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_copy")


def match_counts(bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """How many bibliography rows carry each number: (publ_document_number, n_matches)."""
    return classified_numbers(bibliography, prefix).groupBy("publ_document_number").agg(
        F.count(F.lit(1)).alias("n_matches")
    )


def repeat_per_match(per_publication: DataFrame, bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """Repeat each row once per bibliography row carrying its EPDocNumber.

    ``per_publication`` needs EPDocNumber, Entity and IDNumber.  Equal, as a
    multiset, to joining the corpus row by row, but the join sees one row per
    number on each side.
    """
    cuts = number_cuts(match_counts(bibliography, prefix))
    joined = per_publication.join(cuts, _on_key(per_publication, cuts), "inner")
    return joined.select(
        *[per_publication[c] for c in per_publication.columns],
        _repeated(cuts["n_matches"]),
    ).drop("_copy")


def _distinct_cuts(bibliography: DataFrame, prefix: str) -> DataFrame:
    return number_cuts(classified_numbers(bibliography, prefix).select("publ_document_number").distinct())


def in_corpus(patents: DataFrame, bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """Patents that have at least one bibliography match (each kept once)."""
    cuts = _distinct_cuts(bibliography, prefix)
    return patents.join(cuts, _on_key(patents, cuts), "left_semi")


def without_classification(patents: DataFrame, bibliography: DataFrame, prefix: str = "EP") -> DataFrame:
    """Patents that no bibliography row carries: EPDocNumber, Date, Title."""
    cuts = _distinct_cuts(bibliography, prefix)
    return patents.join(cuts, _on_key(patents, cuts), "left_anti").select("EPDocNumber", "Date", "Title")
