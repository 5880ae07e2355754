import random
import re
from collections import Counter, defaultdict

import pytest

from patmine.llm import divergence


def plain_audit(rows, least, top):
    """The same by plain counting in whole numbers."""
    found, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
        found[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (x, s), c in found.items() if x == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, c in groups.items():
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


def made_up(n):
    rng = random.Random(5)
    words = ["".join(rng.choices("abCdé", k=rng.randrange(1, 4))) for _ in range(300)] + ["日本", "\xa0x", "don't", "a1b"]
    rows = []
    for i in range(n):
        source = rng.randrange(9)
        text = " ".join(rng.choice(words[source * 10:] + words[:40]) for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), f"s{source}"))
    return rows + [(0, None, None, None), (0, None, "xx", "s1"), (1, "few words", "xx", "s2"), (2, "long " * 50_000, "en", "s3"), (3, "one", "yy", "s1")] + rows[:20]


@pytest.mark.parametrize("sources, terms", [(64, 4096), (2, 16)])
def test_audit_equals_plain_counting(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "COUNTS_HELD", 200)
    monkeypatch.setattr(divergence.divergences, "__defaults__", (sources, terms))
    rows = made_up(400)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, term string").repartition(4)
    got = divergence.audit(df, least=12, top=7).collect()
    assert {tuple(r) for r in got} == plain_audit(rows, 12, 7) and len(got) == len(plain_audit(rows, 12, 7))
    assert divergence.audit(df.limit(0)).count() == 0


def test_shares_are_exact_for_great_counts(spark):
    n, total, terms = 7 * 10**12 + 1, 9 * 10**13 + 7, 12_345
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long").select(divergence.share("n", "total", "terms").alias("p")).first()
    assert row.p == 1 + 10**9 * (n + 5) // (total + 5 * terms)
