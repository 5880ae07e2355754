import random
from collections import Counter

import numpy as np
import xxhash

from patmine.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_components_on_random_graphs(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(40)]
    links += [(5000, 5000 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    root = {x: x for pair in links if None not in pair for x in pair}
    for _ in root:
        changed = False
        for a, b in links:
            if a is not None and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
        if not changed:
            break
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in root.items() if any(x in p and p[0] != p[1] and None not in p for p in links)}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    base = [rng.choices(vocabulary, k=rng.choice([60, 120, 400])) for _ in range(25)]
    texts = [" ".join(x) for x in base for _ in range(2)]
    for x in base[:12]:
        for _ in range(12):
            edited = list(x)
            edited[rng.randrange(len(x))] = rng.choice(vocabulary)
            texts.append("\t ".join(edited))
    texts += ["", None, " \n ", "One", "one", "one two", " ", "One two"]
    rows = [(i * 3 % 1009, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (5, texts[5], "y"), (None, "alone in the world", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(5)
    bits = [plain_fingerprint(t or "") for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash.near_copies(df).collect()
    want = Counter((r[0], np.uint64(b).astype(np.int64).item(), least[g]) for r, b, g in zip(rows, bits, group))
    assert Counter((r.doc_id, r.bits, r.component_id) for r in got) == want
    kept = simhash.without_near_copies(df)
    assert kept.columns == df.columns
    left = [tuple(r) for r in kept.collect()]
    assert set(left) <= set(rows) and len(left) == len(set(group))
    assert simhash.near_copies(df.limit(0)).count() == 0
