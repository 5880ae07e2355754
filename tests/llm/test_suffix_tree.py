import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patmine.llm import suffix_tree as S


def made_up(rng, n):
    parts = ["th", "er", "ing", "é", "on", "qu", "A"]
    words = ["".join(rng.choices(parts, weights=range(7, 0, -1), k=rng.randrange(1, 4))) for _ in range(120)]
    return [" \t".join(rng.choices(words, weights=[1 / (i + 1) for i in range(120)], k=rng.randrange(60))) for _ in range(n)]


def split(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + [""]


class PlainTree:
    """The same model in plain Python: every context in one dictionary."""

    def __init__(self, texts):
        runs = Counter()
        for text in texts:
            tokens = ["\n", *split(text)]
            for end in range(len(tokens)):
                for start in range(max(0, end - S.DEPTH), end + 1):
                    runs[tuple(tokens[start:end + 1])] += 1
        self.counts = {x[0]: n for x, n in runs.items() if len(x) == 1 and x[0] != "\n"}
        self.total = sum(self.counts.values())
        self.size = self.total + 0.1 * (len(self.counts) + 1)
        self.states = {}
        after = defaultdict(dict)
        for run, n in runs.items():
            if len(run) > 1:
                after[run[:-1]][run[-1]] = n
        for context in sorted(after, key=len):
            seen, own, saved, covered = runs[context], {}, 0.0, 0
            for word, n in after[context].items():
                share = (n - S.DISCOUNT) / seen
                gain = n * math.log(share / self.chance(context[1:], word))
                if n > 1 and gain >= S.LEAST_RUN_GAIN:
                    own[word] = share
                    saved, covered = saved + gain, covered + n
            rest = 1 - sum(own.values())
            if own and saved + (seen - covered) * math.log(rest) >= S.LEAST_GAIN:
                self.states[context] = own, rest

    def chance(self, context, word):
        if not context:
            return (self.counts.get(word, 0) + 0.1) / self.size
        shorter = self.chance(context[1:], word)
        if context not in self.states:
            return shorter
        own, rest = self.states[context]
        return own.get(word, 0) + rest * shorter

    def score(self, text):
        tokens = ["\n", *split(text)]
        return sum(math.log10(self.chance(tuple(tokens[max(0, i - S.DEPTH):i]), tokens[i])) for i in range(1, len(tokens)))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(S, "BLOCK_TOKENS", 900)
    monkeypatch.setattr(S, "PART_TOKENS", 2000)


def test_scores_equal_a_plain_tree(spark, small_blocks):
    rng = random.Random(5)
    phrase = "green house stands on the hill above a river"
    train = [f"{t} {phrase} {rng.choice('xyz')}" if i % 3 else t for i, t in enumerate(made_up(rng, 250))] + [None, "", "same", "same"]
    other = [f"{t} {phrase}" for t in made_up(rng, 30)] + ["never seen ΩΩ", None]
    tree = PlainTree(train)
    assert {len(x) for x in tree.states} == {1, 2, 3}, "contexts of every length pass the test"
    rows = [(i, t, i < len(train), "x") for i, t in enumerate(train + other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mine boolean, words string").repartition(4)
    got = {r.doc_id: r for r in S.scored(docs, F.col("mine")).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = split(text)
        base = sum(math.log10(tree.chance((), w)) for w in words)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in tree.counts for w in words), tree.total)
        assert got[i].score == pytest.approx(tree.score(text), rel=1e-6)
    unseen = [got[i] for i in range(len(train), len(rows))]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) * 0.95


def test_totals_cover_all_blocks_and_each_key_has_one_owner():
    rng = np.random.default_rng(1)
    asked = [np.unique(rng.integers(0, 1 << 64, 40, np.uint64)[rng.integers(0, 40, 30)]) for _ in range(2)]
    asked.append(np.union1d(asked[0][:9], asked[1][5:]))
    rows = [(i, *piece) for i, keys in enumerate(asked) for piece in S.by_part(keys, np.full((1, len(keys)), i + 1.0), 1)]
    answers = S.answered(pa.table({
        "block": [r[0] for r in rows], "round": [0] * len(rows), "part": [r[1] for r in rows],
        "keys": [r[2] for r in rows], "numbers": [r[3] for r in rows]})).to_pylist()
    owners = Counter()
    for answer, keys in zip(answers, asked):
        owner, totals = S.unpacked(answer["totals"], np.float64).reshape(2, -1)
        assert totals.tolist() == [sum(i + 1 for i, other in enumerate(asked) if key in other) for key in keys]
        owners.update(keys[owner > 0].tolist())
    assert owners == Counter(np.unique(np.concatenate(asked)).tolist())


def test_contexts_are_tested_while_longer_runs_are_counted():
    rng = np.random.default_rng(3)
    codes = np.minimum(rng.geometric(0.3, 4000), 12) - 1
    words, place, learn = np.arange(1, 13, dtype=np.uint64) << np.uint64(50), np.arange(4000), np.ones(4000)
    answers, together = [], []
    while isinstance(questions := S.follow(words, codes, place, learn, answers, 4001.0), list):
        together.append(len(questions))
        for keys, numbers in questions:
            assert (np.diff(keys) > 0).all()
            answers.append((S.counted if len(numbers) == 1 else S.tested)(np.arange(len(keys)), numbers))
    assert together == S.ASKED_AT_ONCE == [1, 1, 1, 1, 2, 1]


def test_tokens_are_lower_case_words_and_an_end():
    found, sizes = S.tokenized(["  One\x0btwo\x1cÉ \n", "", " "])
    assert found.to_pylist() == [S.START, "one", "two\x1cÉ", "", S.START, "", S.START, ""]
    assert sizes == [4, 2, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = S.scored(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.score == row.base_score == 0, "without training texts the smoothed chance of any token is 1"
    assert S.scored(docs.limit(0), F.lit(True)).count() == 0
