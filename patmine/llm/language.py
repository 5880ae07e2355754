"""Language of web pages from several kinds of evidence.

Bayes' rule adds up what is known of a page: how likely its text is in each
language, the language its markup declares, the suffix of its address, and the
languages of its host.  How far declarations and suffixes can be trusted, and
what a host writes in, is counted over all pages by grouped sums.  A host with
few pages leans on its domain, and a small domain on the whole table.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.llm.corpus import checkpointed, read_table, slices, spread_join

BUCKETS = 1 << 14
PRIOR_PAGES = 5.0
"""Weight, in pages, of a domain for its hosts and of all pages for a domain."""

HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>?|&\w+;")
"""Markup and entities.  What is not closed ends with the page or at the next tag, so the time is linear in its length."""
DECLARED = re.compile(r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""")
HOST = re.compile(r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)")


def _letters(text: str) -> np.ndarray:
    """Buckets of all runs of three bytes, in lower case."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return ((data[:-2] * 65599 + data[1:-1]) * 65599 + data[2:] >> np.uint32(3)).astype(np.int64) % BUCKETS


def letter_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``text``, ``lang``) and the log-chance of each bucket in each of them."""

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for rows in slices(batches):
            for text, lang in zip(rows["text"], rows["lang"]):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(_letters(text), minlength=BUCKETS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": pa.array(at, pa.int64()), "n": pa.array(found[at])})

    rows = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[rows["lang"].map(languages.index).to_numpy(int), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def page_facts(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """What each page says of its language: ``text`` (chance by language), ``declared``, ``suffix``, ``host``, ``domain``."""

    def run(batches):
        for rows in slices(batches):
            out = []
            for url, html in zip(rows["url"], rows["html"]):
                host = (m[1].lower().rstrip(".") if (m := HOST.match(url or "")) else "")
                labels = host.split(".")
                at = _letters(HIDDEN.sub(" ", html or ""))
                # Neighbouring letters depend on each other: evidence grows with the root of the length.
                score = model[:, at].mean(1) * len(at) ** 0.5 if len(at) else np.zeros(len(model))
                chance = np.exp(score - score.max())
                declared = DECLARED.search(html or "")
                out.append(((chance / chance.sum()).tolist(), declared[1].lower() if declared else "", labels[-1], host, ".".join(labels[-2:])))
            text, *names = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["page_id"], pa.int64()), pa.array(text, pa.list_(pa.float64())), *(pa.array(x, pa.string()) for x in names)],
                ["page_id", "text", "declared", "suffix", "host", "domain"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, text array<double>, declared string, suffix string, host string, domain string")


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every page, learnt from documents of known language.

    Columns: ``page_id``, ``lang``, ``chance``, ``text_lang`` (by the text alone)
    and ``declared`` (empty if the markup declares none).  Pages without text or
    address go by what else is known.  Repeated rows are kept.  Without any
    document of known language ``lang`` is null.
    """
    languages, model = letter_model(docs)
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select(F.col("page_id").cast("long").alias("page_id"), nothing.alias("lang"), F.lit(None).cast("double").alias("chance"),
                            nothing.alias("text_lang"), nothing.alias("declared"))
    facts = checkpointed(page_facts(pages, model))
    each = range(len(languages))

    def sums(*keys: str) -> list[Column]:
        return [F.sum(F.col("text")[i]).alias(f"{keys[-1] if keys else 'all'}_{i}") for i in each]

    total = facts.agg(*sums()).first()
    share = [((total[i] or 0) + 1) / (sum(x or 0 for x in total) + len(languages)) for i in each]
    # A host lies in one domain with one suffix: what is known of all three is joined once, by host.
    hosts = facts.groupBy("host", "domain", "suffix").agg(*sums("host"))
    for key in ("domain", "suffix"):
        hosts = hosts.join(hosts.groupBy(key).agg(*[F.sum(f"host_{i}").alias(f"{key}_{i}") for i in each]), key)
    # Few languages can be declared: codes of two or three letters.
    declared = F.broadcast(facts.groupBy("declared").agg(*sums("declared")))
    out = spread_join(facts, hosts.drop("domain", "suffix"), "host").join(declared, "declared")

    def smoothed(key: str, i: int, before: Column) -> Column:
        """Share of a language among the other pages of a key, leaning on a wider group."""
        others = sum((F.col(f"{key}_{j}") for j in each), F.lit(0.0)) - 1
        return (F.greatest(F.col(f"{key}_{i}") - F.col("text")[i], F.lit(0.0)) + PRIOR_PAGES * before) / (others + PRIOR_PAGES)

    evidence = []
    for i in each:
        host = smoothed("host", i, smoothed("domain", i, F.lit(share[i])))
        # Each source gives the share of a language; divided by the overall share it is a likelihood.
        trust = smoothed("declared", i, F.lit(share[i])) / share[i] * smoothed("suffix", i, F.lit(share[i])) / share[i]
        evidence.append(F.greatest(F.col("text")[i], F.lit(1e-12)) * host * trust)
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return out.withColumn("evidence", F.array(*evidence)).select(
        "page_id", best(F.col("evidence")).alias("lang"),
        (F.array_max("evidence") / F.aggregate("evidence", F.lit(0.0), lambda a, b: a + b)).alias("chance"),
        best(F.col("text")).alias("text_lang"), "declared")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page."""
    return identify(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
