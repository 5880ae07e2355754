"""Word pairs that stand close together, compared between two classes of publications.

Instead of looking for given terms, every pair of keywords within a sliding
window of a sentence is collected.  Each publication reduces its pairs to
distinct ones inside its own row, so a pair crosses the shuffle at most once per
publication, and mostly as a partial count of many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmine.functions.text import TOKEN, term_regex
from patmine.operators.keywords import english_stop_words
from patmine.operators.patterns import Pattern
from patmine.operators.proximity import any_term_regex, let_sql, sentences_sql, sql_string


def keyword_pairs(text: str, max_distance: int = 10, stop_words: Sequence[str] | None = None) -> Column:
    """Distinct keyword pairs of a text as ``'a b'``, ``a`` before ``b`` by code point.

    A keyword is a token of letters and digits with at least one letter,
    lower-cased, that is no stop word.  The keywords of a pair differ and are at
    most ``max_distance`` tokens apart in one sentence.
    """
    words = english_stop_words() if stop_words is None else stop_words
    # As a list of literals the words become one hash set; as an array each would be compared in turn.
    stop = f"x_.w IN ({', '.join(map(sql_string, words))})" if words else "false"
    keywords = (f"filter(transform(regexp_extract_all(s_, {sql_string(TOKEN)}, 0), (w_, i_) -> named_struct('i', i_, 'w', lower(w_))), "
                f"x_ -> x_.w RLIKE '\\\\p{{L}}' AND NOT {stop})")
    # Positions rise by one at least, so partners are among the next ``max_distance`` keywords.
    near = f"filter(slice(k_, n_ + 2, {max_distance}), b_ -> b_.i - a_.i <= {max_distance} AND b_.w <> a_.w)"
    pairs = f"flatten(transform(k_, (a_, n_) -> transform({near}, b_ -> concat(least(a_.w, b_.w), ' ', greatest(a_.w, b_.w)))))"
    return F.expr(f"array_distinct(flatten(transform({sentences_sql(f'`{text}`')}, s_ -> array_distinct({let_sql(keywords, 'k_', pairs)}))))")


def pair_counts(publications: DataFrame, text: str = "Descr", label: str = "label", max_distance: int = 10,
                stop_words: Sequence[str] | None = None) -> DataFrame:
    """Per pair, how many publications with label 1 (``green``) and 0 (``other``) hold it.

    The pair ``''`` counts all publications.
    """
    pairs = F.concat(F.array(F.lit("")), F.coalesce(keyword_pairs(text, max_distance, stop_words), F.array().cast("array<string>")))
    return publications.select(label, F.explode(pairs).alias("pair")).groupBy("pair").agg(
        F.count_if(F.col(label) == 1).alias("green"), F.count_if(F.col(label) == 0).alias("other"))


def covered(a: str, b: str, patterns: Sequence[Pattern]) -> Column:
    """Whether a two-term pattern finds words ``a`` and ``b``, in either order."""
    pairs = [p.terms for p in patterns if len(p.terms) == 2]
    if not pairs:
        return F.lit(False)
    begins = lambda word, term: f"{word} RLIKE {sql_string(term_regex(term))}"
    # Most words begin with no term at all, which one expression tells.
    known = sql_string(any_term_regex(list(dict.fromkeys(t for p in pairs for t in p))))
    each = " OR ".join(f"({begins(a, s)} AND {begins(b, t)}) OR ({begins(a, t)} AND {begins(b, s)})" for s, t in pairs)
    return F.expr(f"{a} RLIKE {known} AND {b} RLIKE {known} AND ({each})")


def contrast(counts: DataFrame, patterns: Sequence[Pattern] = ()) -> DataFrame:
    """Pairs with the ratio of their smoothed shares in both classes: term_a, term_b, green, other, ratio, known.

    ``counts`` comes from :func:`pair_counts`; ``known`` tells whether a pattern
    covers the pair already.
    """
    totals = counts.where(F.col("pair") == "").select(F.col("green").alias("_green"), F.col("other").alias("_other"))
    words = F.split("pair", " ")
    share = lambda n, total: (F.col(n) + 1).cast("double") / (F.col(total) + 2)
    # One row of totals meets all pairs.
    rows = counts.where(F.col("pair") != "").join(F.broadcast(totals))
    return rows.select(words[0].alias("term_a"), words[1].alias("term_b"), "green", "other",
                       (share("green", "_green") / share("other", "_other")).alias("ratio")).withColumn(
        "known", covered("term_a", "term_b", patterns))
