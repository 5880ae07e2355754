"""Keyword pairs and the cover of patterns on labelled publications, against plain Python."""

import os
import re
from collections import defaultdict

import pytest
import regex

from patmine.operators import term_pairs
from patmine.operators.keywords import english_stop_words
from patmine.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def labelled(spark, folder):
    rows = Q.patents(spark, folder).join(Q.clean_labels(spark, folder), "EPDocNumber").select("EPDocNumber", "Descr", "label").collect()
    assert {r.label for r in rows} == {0, 1}
    return rows


def plain_pairs(text, distance=10):
    stop, out = set(english_stop_words()), set()
    for sentence in regex.sub(r"([.!?])\s+", "\\1\n", text or "").split("\n"):
        words = [(i, w.lower()) for i, w in enumerate(regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]", sentence)) if regex.search(r"\p{L}", w)]
        words = [x for x in words if x[1] not in stop]
        for n, (i, a) in enumerate(words):
            out |= {tuple(sorted((a, b))) for j, b in words[n + 1:n + 1 + distance] if j - i <= distance and a != b}
    return out


def test_pairs_equal_plain_counting(spark, folder, labelled):
    counts, totals = defaultdict(lambda: [0, 0]), [0, 0]
    for r in labelled:
        totals[1 - r.label] += 1
        for pair in plain_pairs(r.Descr):
            counts[pair][1 - r.label] += 1
    terms = [p.terms for p in Q.default_patterns(spark, folder)]
    begins = {}

    def starts(word, term):
        if (word, term) not in begins:
            begins[word, term] = bool(re.match(f"(?:{term})", word, re.I))
        return begins[word, term]

    got = Q.suggest_term_pairs(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        green, other = counts[r.term_a, r.term_b]
        assert (r.green, r.other) == (green, other)
        assert abs(r.ratio - (green + 1) / (totals[0] + 2) / ((other + 1) / (totals[1] + 2))) < 1e-12
        assert r.known == any((starts(r.term_a, s) and starts(r.term_b, t)) or (starts(r.term_a, t) and starts(r.term_b, s)) for s, t in terms)
    assert any(r.known for r in got)


def test_odd_texts(spark):
    texts = [None, "", "The. ... 12 34!", "Äpfel und Öl; äpfel. b2b x", "a " + "filler " * 10 + "plastic", "plastic recycled plastic recycled", "polymer " * 3000]
    df = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "Descr string, label int")
    for row in df.select("Descr", term_pairs.keyword_pairs("Descr").alias("pairs")).collect():
        assert {tuple(p.split(" ")) for p in row.pairs or ()} == plain_pairs(row.Descr) and len(row.pairs or ()) == len(set(row.pairs or ()))
    totals = term_pairs.pair_counts(df).where("pair = ''").first()
    assert (totals.green, totals.other) == (3, 4)
    assert term_pairs.contrast(term_pairs.pair_counts(df.limit(0))).count() == 0


def test_pattern_cover(spark, folder):
    found = {r.EPDocNumber: {i for i, n in enumerate(r.patterns_count_amount, 1) if n} for r in Q.labelled_findings(spark, folder).collect()}
    label = {r.EPDocNumber: r.label for r in Q.clean_labels(spark, folder).collect() if r.EPDocNumber in found}
    metrics = Q.binary_metrics(spark, folder).first()
    rows = Q.evaluate_patterns(spark, folder).collect()
    assert sorted(r.pattern_no for r in rows) == list(range(1, 34))
    for r in rows:
        count = lambda value, only: sum(r.pattern_no in found[k] and (not only or len(found[k]) == 1) for k, y in label.items() if y == value)
        assert (r.green, r.other, r.only_green, r.only_other) == (count(1, False), count(0, False), count(1, True), count(0, True))
        without = {k: bool(found[k] - {r.pattern_no}) for k in label}
        assert metrics.tp - sum(without[k] and label[k] == 1 for k in label) == r.only_green
        assert metrics.fp - sum(without[k] and label[k] == 0 for k in label) == r.only_other
        assert abs(r.precision - (r.green / (r.green + r.other) if r.green + r.other else 0)) < 1e-12
        assert abs(r.recall - r.green / sum(label.values())) < 1e-12
