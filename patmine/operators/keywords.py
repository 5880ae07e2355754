"""Keyword text: stop-word removal, lemmas, term frequencies and top keywords.

These produce the two text variants the classifier compares: keywords
without stop words, and the same keywords replaced by their lemmas.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A keyword candidate: letters and digits, optionally joined by single '-',
# '.', '/' or '_' to further runs, so '2.5' and 'heat-treated' stay whole.
KEYWORD_CANDIDATE = r"(?U)[\p{L}\p{N}]+(?:[-./_][\p{L}\p{N}]+)*"
ALPHANUMERIC = r"^[\p{L}\p{N}]+$"


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 lower-case words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stopwords(df: DataFrame, text: str = "Descr", out: str = "text", stop_words=None) -> DataFrame:
    """Lower-case alphanumeric keywords of ``text`` without stop words.

    Stop words are compared before lowercasing and so case-sensitively
    ('The' stays as 'the').  Kept tokens are joined with single spaces.  Null
    text stays null; text with no keyword gives ''.
    """
    words = stop_words if stop_words is not None else english_stop_words()
    found = F.coalesce(F.regexp_extract_all(F.col(text), F.lit(KEYWORD_CANDIDATE), 0), F.array().cast("array<string>"))
    candidates = F.filter(found, lambda t: t.rlike(ALPHANUMERIC))
    staged = df.withColumn("_cand", candidates)
    remover = StopWordsRemover(inputCol="_cand", outputCol="_kept", stopWords=words, caseSensitive=True)
    kept = remover.transform(staged)
    joined = F.when(F.col(text).isNotNull(), F.array_join(F.transform("_kept", F.lower), " "))
    return kept.withColumn(out, joined).drop("_cand", "_kept")


def _space_tokens(c: Column) -> Column:
    return F.split(c, " ", -1)


FORMS_IN_ROW = 200_000
"""Most forms for which lemmas are looked up within the row of a text."""
FORM_GROUPS = 1 << 12


def lemmatize(df: DataFrame, lemmas: DataFrame, text: str = "text", out: str = "text") -> DataFrame:
    """Replace each space-separated token equal to a form by its lemma.

    Tokens, their order and their number never change; null stays null.  A form
    with several lemmas takes the first in alphabetical order.

    A lemma table of up to ``FORMS_IN_ROW`` forms goes to every task, and texts are
    not moved.  With a larger one only the distinct words of each text meet it.
    """
    forms = lemmas.where("form is not null and lemma is not null").groupBy(F.col("form").alias("_form")).agg(F.min("lemma").alias("_lemma"))
    if forms.count() > FORMS_IN_ROW:
        return _lemmatize_by_join(df, forms, text, out)
    # A map is searched from its start, so the forms are dealt to many small ones by their hash.
    group = lambda word: F.pmod(F.xxhash64(word), F.lit(FORM_GROUPS)).cast("int")
    entries = forms.groupBy(group("_form").alias("id")).agg(F.collect_list(F.struct("_form", "_lemma")).alias("entries"))
    every = df.sparkSession.range(FORM_GROUPS).join(entries, "id", "left").select("id", F.coalesce("entries", F.array()).alias("entries"))
    table = every.agg(F.sort_array(F.collect_list(F.struct("id", "entries"))).alias("all")).select(
        F.transform("all", lambda x: F.map_from_entries(x["entries"]))).scalar()
    # A lambda may not hold a subquery itself, but a column of one.
    replaced = F.transform(F.array("_maps"), lambda maps: F.transform(
        _space_tokens(F.col(text)), lambda t: F.coalesce(F.try_element_at(F.get(maps, group(t)), t), t)))
    return df.withColumn("_maps", table).withColumn(out, F.array_join(F.element_at(replaced, 1), " ")).drop("_maps")


def _lemmatize_by_join(df: DataFrame, forms: DataFrame, text: str, out: str) -> DataFrame:
    """The same with a join: words go with a hash of their text, and the lemmas found come back as one small map."""
    hashed = df.withColumn("_text", F.sha2(text, 256))
    words = hashed.select("_text", F.explode(F.array_distinct(_space_tokens(F.col(text)))).alias("_form"))
    found = words.join(forms, "_form").groupBy("_text").agg(
        F.map_from_entries(F.collect_set(F.struct("_form", "_lemma"))).alias("_lemmas"))
    replaced = F.transform(_space_tokens(F.col(text)), lambda t: F.coalesce(F.try_element_at("_lemmas", t), t))
    joined = hashed.join(found, "_text", "left")
    return joined.withColumn(out, F.when(F.col("_lemmas").isNull(), F.col(text)).otherwise(F.array_join(replaced, " "))).drop("_text", "_lemmas")


def term_frequency(keyword_text: DataFrame, key: str = "EPDocNumber", text: str = "text") -> DataFrame:
    """Per term: publications using it and total occurrences."""
    toks = F.filter(_space_tokens(F.col(text)), lambda t: t != "")
    staged = keyword_text.select(key, toks.alias("_t"))
    occurrences = F.transform("_t", lambda t: F.struct(t.alias("term"), F.lit(0).alias("d"), F.lit(1).alias("o")))
    documents = F.transform(F.array_distinct("_t"), lambda t: F.struct(t.alias("term"), F.lit(1).alias("d"), F.lit(0).alias("o")))
    return staged.select(F.inline(F.concat(occurrences, documents))).groupBy("term").agg(
        F.sum("d").cast("long").alias("documents"), F.sum("o").cast("long").alias("occurrences")
    )


def frequent_terms(keyword_text: DataFrame, share: float = 0.001, text: str = "text") -> DataFrame:
    """Terms making up at least ``share`` of all keyword occurrences: term, estimate.

    Every such term is found, none below half of it, and estimates are off by
    less than half of it.  One sketch of fixed size is merged over all tasks, so
    the memory needed does not grow with the vocabulary.
    """
    toks = F.filter(_space_tokens(F.col(text)), lambda t: t != "")
    # A sketch that tracks n items overstates a count by at most 2.7 / n of all occurrences: here a quarter of the share.
    tracked = math.ceil(2.7 * 4 / share)
    sketch = keyword_text.select(F.explode(toks).alias("term")).agg(
        F.expr(f"approx_top_k(term, {math.ceil(2 / share)}, {tracked})").alias("top"), F.count("term").alias("total"))
    rows = sketch.select("total", F.inline("top"))
    return rows.where(F.col("count") >= F.lit(share) * F.col("total")).select(F.col("item").alias("term"), F.col("count").alias("estimate"))


def top_keywords(keyword_text: DataFrame, k: int = 5, key: str = "EPDocNumber", text: str = "text") -> DataFrame:
    """The ``k`` most frequent terms per publication; ties by first occurrence."""
    toks = F.filter(_space_tokens(F.col(text)), lambda t: t != "")
    exploded = keyword_text.select(key, F.posexplode(toks).alias("pos", "term"))
    per_term = exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    order = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("first").asc())
    ranked = per_term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int"), "term", F.col("n").cast("long"))
