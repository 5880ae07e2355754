"""How far the sources of each language differ in their words.

Every source of a language gets the smoothed share of each frequent term.  Two
sources diverge by the sum of the absolute differences of their shares.  The
work is a cube: a task owns a block of sources, another block of sources and a
block of terms, receives the slices of the two blocks for these terms, and
computes their part of all divergences between them.  A sum along the term axis
gives the whole.  Every slice is sent once for each block of sources, so tasks
stay small however many sources and terms there are.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmine.llm.corpus import ascii_words, checkpointed, read_table, slices

LEAST_DOCUMENTS = 30
"""Documents of a language that must hold a term for it to count."""
TOP_TERMS = 50
SOURCES_PER_BLOCK = 64
TERMS_PER_BLOCK = 4096
COUNTS_HELD = 500_000
"""Counts that a task holds before it passes them on."""


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` with it.

    A key may come in several rows, to be added up.  Each language and source has
    a row with a null term as well, so that those without terms are known.
    """
    words = ascii_words(string.ascii_letters.encode())

    def rows(counts) -> pa.RecordBatch:
        keys = [(*group, term, n, held[term]) for group, (found, held) in counts.items() for term, n in found.items()]
        keys += [(*group, None, 0, 0) for group in counts]
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*keys), kinds)], ["lang", "source", "term", "n", "docs"])

    def run(batches):
        counts = defaultdict(lambda: (Counter(), Counter()))
        for part in slices(batches):
            for lang, source, text in zip(part["lang"], part["source"], part["text"]):
                found = words(text)
                occurrences, held = counts[lang, source]
                occurrences.update(found)
                held.update(set(found))
            if sum(len(held) for _, held in counts.values()) > COUNTS_HELD:
                yield rows(counts)
                counts.clear()
        if counts:
            yield rows(counts)

    given = docs.select(*[F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("lang", "source")],
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return given.mapInArrow(run, "lang string, source string, term binary, n long, docs long").withColumn("term", F.col("term").cast("string"))


def frequent_terms(counts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Counts of each source, and ``lang_n`` of its language, for terms in enough documents of the language."""
    whole = Window.partitionBy("lang", "term")
    # One shuffle serves the counts of sources and of languages.
    found = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return found.withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)}).where(
        F.col("term").isNull() | (F.col("lang_docs") >= least)).select("lang", "source", "term", "n", "lang_n")


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for counts of any size."""
    return F.expr(f"1 + (cast({count} + 5 as decimal(20,0)) * 1000000000BD) div nullif({total} + 5 * {terms}, 0)")


def _cell(key: tuple, table: pa.Table) -> pa.Table:
    """Part of the divergences between two blocks of sources that comes from one block of terms.

    A term that neither source has adds the difference of their least shares.
    This is counted for all terms at once by the first block of terms; the others
    add how much their terms differ from it.
    """
    lang, left, right, term_block = (x.as_py() for x in key)
    rows = table.to_pandas()
    groups, terms = rows[rows["term"].isna()], rows[rows["term"].notna()]
    at = {source: i for i, source in enumerate(groups["source"])}
    least = groups["p"].fillna(0).to_numpy(np.int64)
    codes, known = terms["term"].factorize()
    shares = np.repeat(least[:, None], len(known), 1)
    shares[terms["source"].map(at).to_numpy(int), codes] = terms["p"].to_numpy(np.int64)
    sources, blocks = groups["source"].to_numpy(), groups["block"].to_numpy()
    others = np.flatnonzero(blocks == right)
    base = int(groups["terms"].iloc[0]) * (term_block == 0) - len(known)
    found = []
    for i in np.flatnonzero(blocks == left):
        values = np.abs(shares[others] - shares[i]).sum(1) + base * np.abs(least[others] - least[i])
        for j, value in zip(others.tolist(), values.tolist()):
            if i != j:
                found.append((lang, sources[i], sources[j], value))
                if left != right:
                    found.append((lang, sources[j], sources[i], value))
    columns = zip(*found) if found else [()] * 4
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.string(),) * 3 + (pa.int64(),))], ["lang", "source", "item", "value"])


def divergences(groups: DataFrame, shares: DataFrame, sources_per_block: int = SOURCES_PER_BLOCK,
                terms_per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, their divergence.

    ``groups`` has a row for each source with its least share ``p``, the number of
    ``terms`` and of ``sources`` of the language; ``shares`` has the share ``p`` of
    each term that a source holds, and ``terms`` and ``sources`` too.
    """
    size = lambda n, most: F.greatest(F.ceil(F.col(n) / most), F.lit(1)).cast("int")
    blocks = {"source_blocks": size("sources", sources_per_block), "term_blocks": size("terms", terms_per_block)}
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    # The least shares go to all blocks of terms, each share to the one of its term.
    given = groups.withColumn("term", F.lit(None).cast("string")).withColumns(blocks).withColumn("term_block", F.explode(upto("term_blocks"))).unionByName(
        shares.withColumns(blocks).withColumn("term_block", F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int")))
    cells = given.withColumn("block", own).withColumn("other", F.explode(upto("source_blocks"))).select(
        "lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "term_block",
        "source", "term", "p", "terms", "block")
    parts = cells.groupBy("lang", "left", "right", "term_block").applyInArrow(_cell, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms it overuses.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from
    1, greatest value first, then by item).  Part ``pair`` has every other source of
    the language; part ``term`` the ``top`` terms whose share exceeds that in the
    language most.  Null texts, languages and sources count as empty ones; a
    language without frequent terms has pairs of value 0.  Repeated rows count each
    time, other columns are ignored, and an empty table gives no rows.
    """
    counts = checkpointed(frequent_terms(term_counts(docs), least))
    held = counts.where("term is not null")
    langs = counts.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    facts = checkpointed(sources.join(langs, "lang").join(sources.groupBy("lang").agg(F.count("*").alias("sources")), "lang"))
    rows = held.join(facts, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"), "terms", "sources")
    pairs = divergences(facts.select("lang", "source", share("0", "total", "terms").alias("p"), "terms", "sources"), rows.drop("q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, df: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    over = rows.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked("pair", pairs).unionAll(ranked("term", over).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of the folder."""
    return audit(read_table(spark, folder, "documents"))
