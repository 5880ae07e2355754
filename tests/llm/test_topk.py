import numpy as np
from pyspark.sql import functions as F

from patmine.llm import topk


def brute(rows, k):
    """Plain Python over rows of (id, vector)."""
    good = [(i, [int(np.floor(float(x) * 1024)) for x in v]) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for n, (i, q) in enumerate(good):
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for m, (j, v) in enumerate(good) if m != n and len(v) == len(q))
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(topk, "QUERIES_PER_PASS", 20)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=12) * (5 if i % 7 == 0 else 0.3)).tolist()) for i in range(500)]
    rows += [(i, [0.25] * 12) for i in range(500, 560)] + [(0, [0.1] * 12), (10, None), (20, []), (30, [float("nan")] * 12),
             (40, [None] * 12), (None, [0.5] * 12), (50, [float("inf")] + [0.0] * 11), (600, [1.0, -2.0]), (601, [3.0, 1.0]), (610, [0.0] * 12)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, row int").repartition(4)
    got = topk.top_scores(df, F.col("vec_id") % 10 == 0, 7)
    assert sorted(map(tuple, got.collect())) == brute(rows, 7)
    assert topk.top_scores(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
