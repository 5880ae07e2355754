"""Sentence-scoped proximity search.

For one pattern and one sentence of tokens ``t``, a *hit* is a pair (token
position ``i``, term ``p`` of the pattern) such that

1. ``t[i]`` is not punctuation,
2. ``p`` matches a prefix of ``t[i]``, ignoring case, and
3. every other term of the pattern matches a prefix of some ``t[j]`` with
   ``i < j <= i + max_distance`` (any token, punctuation included).

Anchors are counted, not pairs: ``plastic plastic recycled`` has two hits and
``plastic recycled recycled`` one.  A token that matches two terms anchors
once per term but is never its own partner.

Everything runs in native Spark SQL expressions.  Each sentence becomes an
array of tokens; one regex per token finds the candidates that begin with
any term; each distinct term is then checked on the candidates only, giving
small sorted position arrays that patterns compare.  Sentences that cannot
contain a term skip tokenisation, and sentences with fewer than two
candidates skip the pattern checks.  Per-document results are computed
inside the document's row, so mining needs no shuffle.

The per-pattern expressions are generated as SQL text and planned with one
``selectExpr``: building them call by call from Python costs more than
running them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmine.functions.text import (
    EDGE_SPACE,
    PUNCTUATION,
    SENTENCE_END,
    TOKEN,
    first_letters,
    is_punct,
    sentence_prefilter,
    sentences,
    term_regex,
    tokens,
    word_count,
)
from patmine.operators.patterns import Pattern, check_patterns


def sql_string(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _distinct_terms(patterns: Sequence[Pattern]) -> list[str]:
    seen: list[str] = []
    for p in patterns:
        for t in p.terms:
            if t not in seen:
                seen.append(t)
    return seen


def any_term_regex(terms: Sequence[str]) -> str:
    """One regex matching a token that begins with any of ``terms``."""
    return "(?iu)^" + first_letters(terms) + "(?:" + "|".join("(?:" + t + ")" for t in terms) + ")"


def candidate_tokens(sentence, terms: Sequence[str]) -> Column:
    """Tokens of a sentence that may contain a term; an empty array otherwise.

    Skipping the other sentences changes no result: their tokens cannot
    begin with any of the terms.
    """
    sentence = F.col(sentence) if isinstance(sentence, str) else sentence
    screen = sentence_prefilter(terms)
    if screen is None:
        return tokens(sentence)
    return F.when(sentence.rlike(screen), tokens(sentence)).otherwise(F.array().cast("array<string>"))


# ---------------------------------------------------------------------------
# SQL text for one sentence: ``toks`` is the token array, ``pos[t]`` the
# sorted positions of term ``t``.  Lambda variables get unique names.
# ---------------------------------------------------------------------------


def _candidates_sql(toks: str, terms: Sequence[str], w: str = "w_", i: str = "i_") -> str:
    rx = sql_string(any_term_regex(terms))
    return f"array_compact(transform({toks}, ({w}, {i}) -> CASE WHEN {w} RLIKE {rx} THEN {i} END))"


def _positions_sql(toks: str, cand: str, term: str, i: str = "c_") -> str:
    return f"filter({cand}, {i} -> {toks}[{i}] RLIKE {sql_string(term_regex(term))})"


def _anchor_cond_sql(toks: str, others: list[str], d: int, i: str) -> str:
    parts = [f"NOT ({toks}[{i}] RLIKE {sql_string(PUNCTUATION)})"]
    for n, o in enumerate(others):
        j = f"{i}_j{n}"
        parts.append(f"exists({o}, {j} -> {j} > {i} AND {j} <= {i} + {d})")
    return " AND ".join(parts)


def _anchors_sql(toks: str, pos: dict[str, str], p: Pattern, k: int, d: int | None = None, i: str = "a_") -> str:
    """Positions where term ``k`` of ``p`` anchors a hit in one sentence."""
    d = p.max_distance if d is None else d
    others = [pos[t] for j, t in enumerate(p.terms) if j != k]
    return f"filter({pos[p.terms[k]]}, {i} -> {_anchor_cond_sql(toks, others, d, i)})"


def _need_sql(toks: str, pos: dict[str, str], p: Pattern, k: int, i: str = "n_") -> str:
    """For each non-punctuation anchor of term ``k``: the distance it needs (nulls dropped)."""
    others = [pos[t] for j, t in enumerate(p.terms) if j != k]
    gaps = []
    for n, o in enumerate(others):
        j = f"{i}_g{n}"
        gaps.append(f"(try_element_at(filter({o}, {j} -> {j} > {i}), 1) - {i})")
    need = gaps[0] if len(gaps) == 1 else (
        "CASE WHEN " + " OR ".join(f"{g} IS NULL" for g in gaps) + " THEN NULL ELSE greatest(" + ", ".join(gaps) + ") END"
    )
    punct = sql_string(PUNCTUATION)
    return f"array_compact(transform({pos[p.terms[k]]}, {i} -> CASE WHEN NOT ({toks}[{i}] RLIKE {punct}) THEN {need} END))"


# ---------------------------------------------------------------------------
# Row-level outputs: sentences, tokens, matches and hits
# ---------------------------------------------------------------------------


def split_sentences(df: DataFrame, keys: Sequence[str], text: str = "Descr") -> DataFrame:
    """One row per sentence: keys, sentence_no (from 1), sentence."""
    return df.select(*keys, F.posexplode(sentences(text)).alias("_pos", "sentence")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("sentence_no"), "sentence"
    )


def tokenize_sentences(sentence_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per token: keys, sentence_no, token_no (from 0), token, is_punct."""
    return sentence_rows.select(
        *keys, "sentence_no", F.posexplode(tokens("sentence")).alias("token_no", "token")
    ).select(*keys, "sentence_no", F.col("token_no").cast("int"), "token", is_punct("token").alias("is_punct"))


def _quoted(keys: Sequence[str]) -> list[str]:
    return [f"`{k}`" for k in keys]


def _sentence_positions(sentence_rows: DataFrame, keys: Sequence[str], terms: Sequence[str]) -> tuple[DataFrame, dict]:
    staged = sentence_rows.select(*keys, "sentence_no", candidate_tokens("sentence", terms).alias("_toks"))
    staged = staged.selectExpr(*_quoted(keys), "sentence_no", "_toks", f"{_candidates_sql('_toks', terms)} AS _cand")
    staged = staged.selectExpr(
        *_quoted(keys), "sentence_no", "_toks",
        *[f"{_positions_sql('_toks', '_cand', t)} AS _p{n}" for n, t in enumerate(terms)],
    )
    return staged, {t: f"_p{n}" for n, t in enumerate(terms)}


def match_terms(sentence_rows: DataFrame, keys: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """One row per (keys, sentence_no, token_no, term) where the token begins with the term."""
    staged, pos = _sentence_positions(sentence_rows, keys, terms)
    parts = [
        f"transform({pos[t]}, x_ -> named_struct('token_no', CAST(x_ AS INT), 'term', {sql_string(t)}))" for t in terms
    ]
    return staged.selectExpr(*_quoted(keys), "sentence_no", f"inline(concat({', '.join(parts)}))")


def proximity_hits(sentence_rows: DataFrame, keys: Sequence[str], patterns: Sequence[Pattern], pattern_col: str = "pattern_no") -> DataFrame:
    """One row per hit: keys, pattern number, sentence_no, token_no, term_no (1-based)."""
    patterns = check_patterns(list(patterns))
    staged, pos = _sentence_positions(sentence_rows, keys, _distinct_terms(patterns))
    pattern_type = "INT" if pattern_col == "pattern_no" else "BIGINT"
    parts = []
    for p in patterns:
        for k in range(len(p.terms)):
            parts.append(
                f"transform({_anchors_sql('_toks', pos, p, k)}, x_ -> named_struct("
                f"'{pattern_col}', CAST({p.no} AS {pattern_type}), 'token_no', CAST(x_ AS INT), 'term_no', {k + 1}))"
            )
    hits = staged.selectExpr(*_quoted(keys), "sentence_no", f"inline(concat({', '.join(parts)}))")
    return hits.select(*keys, pattern_col, "sentence_no", "token_no", "term_no")


# ---------------------------------------------------------------------------
# Per-document mining, computed inside each row
#
# Values used several times (a sentence's tokens, its candidate positions,
# the per-term positions) are bound once with ``let_sql``, a one-element
# ``transform``.  Separate projections would not do: the optimizer inlines a
# column that a lambda mentions once, and the lambda then recomputes it for
# every element.
# ---------------------------------------------------------------------------


def let_sql(value: str, var: str, body: str) -> str:
    """SQL for ``body`` evaluated with ``var`` bound to ``value`` once."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def sentences_sql(text: str) -> str:
    split = f"split(regexp_replace({text}, {sql_string(SENTENCE_END)}, {sql_string(chr(36) + '1' + chr(10))}), {sql_string(chr(10))}, -1)"
    trimmed = f"transform({split}, y_ -> regexp_replace(y_, {sql_string(EDGE_SPACE)}, ''))"
    return f"coalesce(filter({trimmed}, y_ -> y_ != ''), CAST(array() AS array<string>))"


def _sentence_tokens_sql(sentence: str, terms: Sequence[str]) -> str:
    """Tokens of a sentence in which two may begin with a term; else an empty array, as there is no hit."""
    toks = f"regexp_extract_all({sentence}, {sql_string(TOKEN)}, 0)"
    screen = sentence_prefilter(terms)
    if screen is None:
        return toks
    return f"CASE WHEN regexp_count({sentence}, {sql_string(screen)}) > 1 THEN {toks} ELSE CAST(array() AS array<string>) END"


def _per_sentence_sql(terms: Sequence[str], empty: str, body) -> str:
    """Per sentence ``x_`` (index ``s_``): ``body(pos)`` with positions bound, else ``empty``.

    ``body`` gets the token array name and a dict term -> positions SQL.
    """
    pos = {t: f"q_.p{n}" for n, t in enumerate(terms)}
    per_term = "named_struct(" + ", ".join(
        f"'p{n}', {_positions_sql('t_', 'c_', t, 'k_')}" for n, t in enumerate(terms)
    ) + ")"
    inner = f"CASE WHEN size(c_) < 2 THEN {empty} ELSE {let_sql(per_term, 'q_', body('t_', pos))} END"
    return let_sql(_sentence_tokens_sql("x_", terms), "t_", let_sql(_candidates_sql("t_", terms), "c_", inner))


_HIT = "struct<p:int,s:int,i:int,k:int,text:string>"


def _document_sql(text: str, patterns: Sequence[Pattern], evidence: bool) -> str:
    """One struct per document: n (sentences), counts (per pattern), evidence."""
    terms = _distinct_terms(patterns)
    width = len(patterns)
    zeros = f"array_repeat(CAST(0 AS BIGINT), {width})"
    no_hits = f"CAST(array() AS array<{_HIT}>)"

    def body(toks: str, pos: dict) -> str:
        if not evidence:
            counts = [
                "CAST(" + " + ".join(f"size({_anchors_sql(toks, pos, p, k)})" for k in range(len(p.terms))) + " AS BIGINT)"
                for p in patterns
            ]
            return f"named_struct('c', array({', '.join(counts)}), 'e', {no_hits})"
        # Anchors of every (pattern, term) are bound once and feed both the
        # counts and the evidence.
        names = [[f"a{n}_{k}" for k in range(len(p.terms))] for n, p in enumerate(patterns)]
        bound = "named_struct(" + ", ".join(
            f"'{names[n][k]}', {_anchors_sql(toks, pos, p, k)}" for n, p in enumerate(patterns) for k in range(len(p.terms))
        ) + ")"
        counts = ["CAST(" + " + ".join(f"size(b_.{a})" for a in names[n]) + " AS BIGINT)" for n in range(len(patterns))]
        hits = [
            f"transform(b_.{names[n][k]}, a2_ -> named_struct('p', {n}, 's', s_, 'i', a2_, 'k', {k}, 'text', x_))"
            for n, p in enumerate(patterns) for k in range(len(p.terms))
        ]
        return let_sql(bound, "b_", f"named_struct('c', array({', '.join(counts)}), 'e', concat({', '.join(hits)}))")

    empty = f"named_struct('c', {zeros}, 'e', {no_hits})"
    per_sentence = f"transform(S_, (x_, s_) -> {_per_sentence_sql(terms, empty, body)})"
    totals = f"aggregate(R_, {zeros}, (acc_, r_) -> zip_with(acc_, r_.c, (u_, v_) -> u_ + v_))"
    found = "transform(sort_array(flatten(transform(R_, r_ -> r_.e))), h_ -> h_.text)" if evidence else "CAST(NULL AS array<string>)"
    result = f"named_struct('n', CAST(size(S_) AS BIGINT), 'counts', {totals}, 'evidence', {found})"
    return let_sql(sentences_sql(text), "S_", let_sql(per_sentence, "R_", result))


def mine_documents(df: DataFrame, patterns: Sequence[Pattern], text: str = "Descr", evidence: bool = True) -> DataFrame:
    """Add per-row findings for ``text``; each input row is mined on its own.

    Added columns: found_count, patterns_count_amount (hits per pattern in
    order), pattern_counts (map from ``[t1,t2]`` to hits), evidence (sentence
    of each hit, no placeholder; only when ``evidence``), n_sentences,
    totalWords, occurrencesPer100Words (null when the text has no words).
    """
    patterns = check_patterns(list(patterns))
    keys = ", ".join(sql_string(p.key) for p in patterns)
    # A generator keeps filters on its columns above it; below it they would mine each text again.
    mined = df.selectExpr("*", f"inline(array({_document_sql(f'`{text}`', patterns, evidence)})) AS (n_sentences, patterns_count_amount, evidence)")
    cols = [
        *_quoted(df.columns),
        "patterns_count_amount",
        "n_sentences",
        "aggregate(patterns_count_amount, CAST(0 AS BIGINT), (a_, x_) -> a_ + x_) AS found_count",
        f"map_from_arrays(array({keys}), patterns_count_amount) AS pattern_counts",
    ]
    if evidence:
        cols.append("evidence")
    out = mined.selectExpr(*cols)
    out = out.withColumn("totalWords", word_count(text))
    return out.withColumn("occurrencesPer100Words", density(F.col("found_count"), F.col("totalWords")))


def density(found: Column, words: Column) -> Column:
    """Hits per hundred words; null when there are no words."""
    return F.try_divide(found.cast("double") * F.lit(100.0), words.cast("double"))


def findings(df: DataFrame, patterns: Sequence[Pattern], text: str = "Descr", keys: Sequence[str] = ("EPDocNumber", "Abstr")) -> DataFrame:
    """The findings table: one row per input row, in the hand-off layout.

    ``sentences`` starts with an empty placeholder, and the sentence count is
    a double, as consumers of the findings table expect.
    """
    mined = mine_documents(df.select(*keys, text), patterns, text)
    return mined.select(
        *keys,
        "found_count",
        F.concat(F.array(F.lit("")), F.col("evidence")).alias("sentences"),
        "pattern_counts",
        F.col("n_sentences").cast("double").alias("totalSentences"),
        "totalWords",
        "occurrencesPer100Words",
        "patterns_count_amount",
    )


def findings_delta(before: DataFrame, after: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """How findings change between two states of the patent text, one row per publication of ``after``.

    ``change`` is 'new', 'text' (another description) or 'none'; found_before (null
    if new) and found_after count hits; ``added`` and ``removed`` list the distinct
    sentences that hold a hit in one state only, in order.  Earlier texts are mined
    only where they differ.
    """
    keys = ["Entity", "IDNumber"]  # what both states are partitioned by already
    old = before.select(*keys, F.lit(True).alias("_known"), F.col("Descr").alias("_old"))
    change = F.when(F.col("_known").isNull(), "new").when(~F.col("Descr").eqNullSafe(F.col("_old")), "text").otherwise("none")
    rows = after.select(*keys, "EPDocNumber", "Descr").join(old, keys, "left").select(
        "EPDocNumber", "Descr", "_old", change.alias("change")).withColumn("_old", F.when(F.col("change") == "text", F.col("_old")))
    later = mine_documents(rows, patterns, "Descr").select(
        "EPDocNumber", "change", "_old", F.col("found_count").alias("found_after"), F.col("evidence").alias("_after"))
    both = mine_documents(later, patterns, "_old")
    found = F.when(F.col("change") == "text", F.col("found_count")).when(F.col("change") == "none", F.col("found_after"))
    only = lambda a, b: F.when(F.col("change") == "none", F.array().cast("array<string>")).otherwise(F.sort_array(F.array_except(a, b)))
    return both.select("EPDocNumber", "change", found.alias("found_before"), "found_after",
                       only("_after", "evidence").alias("added"), only("evidence", "_after").alias("removed"))


def claim_scope(publications: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Whether each publication claims a pattern's theme or only describes it.

    ``publications`` have ``Claims``, ``has_claims`` and ``Descr``.  Columns:
    EPDocNumber, claim_hits (null without claims), description_hits,
    claimed_patterns (numbers from 1 in order) and scope: 'claimed', 'described' or 'none'.
    """
    claims = mine_documents(publications.select("EPDocNumber", "Descr", "Claims", "has_claims"), patterns, "Claims", evidence=False)
    found = F.filter(F.transform("patterns_count_amount", lambda n, i: F.when(n > 0, i + 1)), lambda i: i.isNotNull())
    staged = claims.select("EPDocNumber", "Descr", F.when(F.col("has_claims"), F.col("found_count")).alias("claim_hits"), found.alias("claimed_patterns"))
    both = mine_documents(staged, patterns, "Descr", evidence=False)
    scope = F.when(F.col("claim_hits") > 0, "claimed").when(F.col("found_count") > 0, "described").otherwise("none")
    return both.select("EPDocNumber", "claim_hits", F.col("found_count").alias("description_hits"), "claimed_patterns", scope.alias("scope"))


def distance_profile(df: DataFrame, patterns: Sequence[Pattern], max_d: int, text: str = "Descr") -> DataFrame:
    """Per row: ``hits_by_d`` = total hits for each distance 1..max_d."""
    patterns = check_patterns(list(patterns))
    terms = _distinct_terms(patterns)

    def body(toks: str, pos: dict) -> str:
        return "concat(" + ", ".join(_need_sql(toks, pos, p, k) for p in patterns for k in range(len(p.terms))) + ")"

    per_sentence = f"transform(S_, (x_, s_) -> {_per_sentence_sql(terms, 'CAST(array() AS array<int>)', body)})"
    needs = let_sql(sentences_sql(f"`{text}`"), "S_", f"flatten({per_sentence})")
    by_d = let_sql(needs, "N_", f"transform(sequence(1, {max_d}), d_ -> CAST(size(filter(N_, z_ -> z_ <= d_)) AS BIGINT))")
    return df.selectExpr("*", f"inline(array(named_struct('hits_by_d', {by_d})))")


# Independent SQL (DuckDB dialect) for sentence splitting over assembled patents;
# ``{patents}`` is a query giving the assembled patent text.
SENTENCES_SQL = """
WITH patents AS ({patents}),
pieces AS (
  SELECT EPDocNumber,
         list_filter(list_transform(string_split(regexp_replace(Descr, '([.!?])\\s+', '\\1' || chr(10), 'g'), chr(10)),
                                    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS s
  FROM patents)
SELECT EPDocNumber, CAST(i AS INTEGER) AS sentence_no, s[i] AS sentence
FROM pieces, range(1, len(s) + 1) AS r(i)
"""
