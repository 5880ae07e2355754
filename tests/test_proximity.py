import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from patmine.functions.text import sentence_prefilter
from patmine.operators import proximity as P
from patmine.operators.patterns import Pattern, check_patterns, numbered

PAIR = numbered([["plastic", "recycl"]], 10)

FIXTURE_ROWS = [
    ("Plastic is recycled.", 1),
    ("Recycling of plastics.", 1),
    ("plastic plastic recycled", 2),
    ("plastic recycled recycled", 1),
    ("plastic recycled plastic", 2),
    ("We use plastic. We recycle it.", 0),
    ("thermoplastic is recycled", 0),
    ("plastic x x x x x x x x x recycled", 1),
    ("plastic x x x x x x x x x x recycled", 0),
    ("plastic, x x x x x x x x x recycled", 0),
    ("", 0),
    (None, 0),
]


def _docs(spark, texts):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "EPDocNumber string, Descr string")


def test_fixture_counts(spark):
    df = _docs(spark, [t for t, _ in FIXTURE_ROWS]).withColumn("Abstr", F.lit(None).cast("string"))
    got = {r.EPDocNumber: r for r in P.findings(df, PAIR).collect()}
    for i, (text, hits) in enumerate(FIXTURE_ROWS):
        r = got[str(i)]
        assert r.found_count == hits, text
        assert r.patterns_count_amount == [hits]
        assert r.pattern_counts == {"[plastic,recycl]": hits}
        assert len(r.sentences) == hits + 1 and r.sentences[0] == ""
    assert got["0"].totalWords == 3 and abs(got["0"].occurrencesPer100Words - 100 / 3) < 1e-9
    assert got["10"].occurrencesPer100Words is None and got["11"].occurrencesPer100Words is None
    assert got["11"].totalSentences == 0.0


# --- a brute-force model written from the rules -------------------------------------------

def _sentences(text):
    if text is None:
        return []
    marked = re.sub(r"([.!?])\s+", "\\1\n", text)
    return [s.strip() for s in marked.split("\n") if s.strip()]


def _tokens(sentence):
    return re.findall(r"[^\W_]+|[^\w\s]|_", sentence)


def _is_punct(tok):
    return all(unicodedata.category(c).startswith("P") for c in tok)


def _matches(term, tok):
    return re.match("(?i:" + term + ")", tok) is not None


def brute_hits(text, patterns):
    out = []
    for s_no, sentence in enumerate(_sentences(text), 1):
        toks = _tokens(sentence)
        for p in patterns:
            for k, term in enumerate(p.terms):
                for i, tok in enumerate(toks):
                    if _is_punct(tok) or not _matches(term, tok):
                        continue
                    others = [t for j, t in enumerate(p.terms) if j != k]
                    if all(any(_matches(o, toks[j]) for j in range(i + 1, min(len(toks), i + p.max_distance + 1))) for o in others):
                        out.append((p.no, s_no, i, k + 1))
    return out


WORDS = ["plastic", "Plastics", "recycled", "RECYCLING", "x", "thermoplastic", ",", ".", "green", "polymer",
         "bio-degradable", "biodegradable", "(", ")", "waste", "PET", "reusable", "re-usable", "2.5", "°C"]


def _random_docs(n, seed):
    rnd = random.Random(seed)
    docs = []
    for _ in range(n):
        words = [rnd.choice(WORDS) for _ in range(rnd.randint(0, 40))]
        text = " ".join(words)
        docs.append(text.replace(" . ", ". "))
    return docs


PATTERNS = check_patterns([
    Pattern(1, ("plastic", "recycl"), 10),
    Pattern(2, ("green", "plastic"), 3),
    Pattern(3, ("bio.?degrad", "polymer"), 10),
    Pattern(4, ("re.?usab", "plastic", "wast"), 6),
    Pattern(5, ("PET ", "recycl"), 10),
    Pattern(6, ("x", "plastic"), 2),
])


def test_against_brute_force(spark):
    docs = _random_docs(300, 7)
    df = _docs(spark, docs)
    mined = {r.EPDocNumber: r for r in P.mine_documents(df, PATTERNS).collect()}
    sentence_rows = P.split_sentences(df, ["EPDocNumber"])
    hits = P.proximity_hits(sentence_rows, ["EPDocNumber"], PATTERNS).collect()
    by_doc = {}
    for h in hits:
        by_doc.setdefault(h.EPDocNumber, []).append((h.pattern_no, h.sentence_no, h.token_no, h.term_no))
    for i, text in enumerate(docs):
        expected = brute_hits(text, PATTERNS)
        assert sorted(by_doc.get(str(i), [])) == sorted(expected), text
        r = mined[str(i)]
        assert r.found_count == len(expected)
        assert r.patterns_count_amount == [sum(1 for e in expected if e[0] == p.no) for p in PATTERNS]
        sents = _sentences(text)
        assert r.evidence == [sents[e[1] - 1] for e in sorted(expected)]


def test_laws(spark):
    docs = _random_docs(150, 11)
    df = _docs(spark, docs)
    pair = numbered([["plastic", "recycl"]], 10)
    swapped = numbered([["recycl", "plastic"]], 10)
    a = {r.EPDocNumber: r.found_count for r in P.mine_documents(df, pair, evidence=False).collect()}
    b = {r.EPDocNumber: r.found_count for r in P.mine_documents(df, swapped, evidence=False).collect()}
    assert a == b
    prof = {r.EPDocNumber: r.hits_by_d for r in P.distance_profile(df, pair, 15).collect()}
    for key, series in prof.items():
        assert all(x <= y for x, y in zip(series, series[1:]))
        assert series[9] == a[key]


def test_rejects_unusable_patterns():
    with pytest.raises(ValueError):
        check_patterns([])
    with pytest.raises(ValueError):
        check_patterns([Pattern(1, ("plastic",), 10)])
    with pytest.raises(ValueError):
        check_patterns([Pattern(1, ("plastic", "Plastic"), 10)])


def test_term_prefix_rules(spark):
    df = spark.createDataFrame([("1", "Plastics and thermoplastic PET bottles, bio-degradable.")], "EPDocNumber string, Descr string")
    rows = P.split_sentences(df, ["EPDocNumber"])
    found = {(r.token_no, r.term) for r in P.match_terms(rows, ["EPDocNumber"], ["plastic", "PET ", "bio.?degrad", "bio"]).collect()}
    assert (0, "plastic") in found
    assert not any(t == "PET " for _, t in found)
    assert (2, "plastic") not in found
    assert (6, "bio") in found and not any(t == "bio.?degrad" for _, t in found)


def test_tokens_and_punctuation(spark):
    df = spark.createDataFrame([("1", "A bio-degradable film (2.5 µm) at 90 °C, ≥ 5. Next one!")], "EPDocNumber string, Descr string")
    sentence_rows = P.split_sentences(df, ["EPDocNumber"])
    assert [r.sentence for r in sentence_rows.orderBy("sentence_no").collect()] == [
        "A bio-degradable film (2.5 µm) at 90 °C, ≥ 5.", "Next one!"]
    toks = [(r.token, r.is_punct) for r in P.tokenize_sentences(sentence_rows, ["EPDocNumber"]).where("sentence_no = 1").orderBy("token_no").collect()]
    assert [t for t, _ in toks] == ["A", "bio", "-", "degradable", "film", "(", "2", ".", "5", "µm", ")", "at", "90", "°", "C", ",", "≥", "5", "."]
    flags = dict(toks)
    assert flags["-"] and flags["("] and flags[","] and flags["."]
    assert not flags["°"] and not flags["≥"] and not flags["µm"]


def test_sentence_screen_counts_token_starts(spark):
    """Sentences are cut into tokens only if two of these may begin with a term."""
    def starts(text, terms):
        df = spark.createDataFrame([(text,)], "s string")
        return df.select(F.regexp_count("s", F.lit(sentence_prefilter(terms)))).first()[0]

    assert starts("Bioplastic or PLASTICS, (plastic)", ["plastic", "recycl"]) == 2
    assert starts("re-usable Kelp, reusable", ["re.?usab", "kelp"]) == 3  # the Kelvin sign is a K
    assert starts("bioplastic plastic", [".?plastic", "recycl"]) >= 2  # may begin with any sign
    assert starts("green house", ["green.?house", "house"]) == 2  # one may begin within another


def test_terms_that_begin_with_no_letter(spark):
    pats = numbered([["x?plastic", "recycl|[0-9]+"], ["éco", "plastic"]], 10)
    texts = ["Xplastic is recycled.", "Plastic has 30 parts.", "Écologie: plastic.", "bioplastic 30"]
    rows = P.mine_documents(_docs(spark, texts), pats, evidence=False).orderBy("EPDocNumber").collect()
    assert [r.patterns_count_amount for r in rows] == [[1, 0], [1, 0], [0, 1], [0, 0]]
