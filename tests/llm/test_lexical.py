import math
import random
import re
from collections import Counter

import pytest

from patmine.llm import lexical


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found]


def plain_search(docs, items, k):
    """The same by scoring every document for every item."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    number, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = Counter()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) for t in set(plain_terms(text))}
        found = []
        for i, c in counts:
            if c:
                m = 50 + 50 * c.total() * number // total
                found.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), i is None, i))
        best = sorted((x for x in found if x[0] < 0), key=lambda x: (x[0], x[1], x[2] or 0))[:k]
        out.update((item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1))
    return out


@pytest.mark.parametrize("item_bytes", [1 << 20, 800])
def test_best_documents_equal_plain_scoring(spark, monkeypatch, item_bytes):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeFé1", k=rng.randrange(1, 5))) for _ in range(600)]
    text = lambda n: "".join(rng.choice(words[:rng.choice([20, 100, 600])]) + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 60, 300]))) for i in range(700)]
    docs += [(1000 + i, docs[3 + i % 2][1]) for i in range(40)] + [(None, docs[5][1]), (2000, None), (2001, "--"), (2002, "abc " * 40_000), (5, docs[5][1])]
    items = [(i, text(rng.choice([1, 3, 20, 40]))) for i in range(30)]
    items += [(40, " ".join(x for _, x in docs[:20])), (41, None), (42, ""), (43, "unseenword"), (44, docs[3][1]), (44, docs[3][1]), (None, words[0])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    try:
        got = lexical.top_documents(
            spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, n int, terms string").repartition(3),
            spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string"), k=12, item_bytes=item_bytes).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, got)) == plain_search(docs, items, 12)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.top_documents(docs, items.limit(0)).count() == 0
    assert lexical.top_documents(docs.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in lexical.top_documents(docs, items).collect()] == [(1, 1, 1)]
