import numpy as np
from pyspark.sql import functions as F

from patmine.operators import classify
from patmine.operators.labels import binary_metrics


def newton_optimum(X, y, iters=50):
    """Minimise sum log-loss + 0.5*||w||^2 (intercept unpenalised) by Newton's method."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ theta))
        grad = A.T @ (p - y) + reg @ theta
        H = A.T @ (A * (p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(H, grad)
    return theta[:-1], theta[-1]


def _rows(seed=3, n=40):
    rnd = np.random.default_rng(seed)
    vocab = ["plastic", "recycled", "bottle", "steel", "gear", "film", "waste", "motor", "shaft", "green"]
    rows = []
    for i in range(n):
        label = int(rnd.random() < 0.5)
        weights = np.array([3, 3, 2, 1, 1, 1, 2, 1, 1, 2], float) if label else np.ones(10)
        words = rnd.choice(vocab, size=rnd.integers(3, 15), p=weights / weights.sum())
        rows.append((f"EP{i:07d}", " ".join(words), label))
    return rows


def test_fit_matches_newton(spark, scratch):
    rows = _rows()
    df = spark.createDataFrame(rows, "EPDocNumber string, text string, label int")
    result = classify.fit(df, scratch + "/model", "text", tol=1e-12)
    vectorizer, model = result.model.stages
    vocab = vectorizer.vocabulary
    X = np.array([[t.split().count(v) for v in vocab] for _, t, _ in rows], float)
    y = np.array([r[2] for r in rows], float)
    w, b = newton_optimum(X, y)
    assert np.allclose(model.coefficients.toArray(), w, rtol=1e-3, atol=1e-4)
    assert abs(model.intercept - b) < 1e-3
    weights = {r.term: r.weight for r in classify.weights(result).collect()}
    assert set(weights) == set(vocab) | {"(intercept)"}
    scored = classify.predict(result, df, "text").collect()
    A = np.hstack([X, np.ones((len(rows), 1))])
    p = 1 / (1 + np.exp(-A @ np.append(w, b)))
    got = {r.EPDocNumber: r.probability for r in scored}
    for (key, _, _), want in zip(rows, p):
        assert abs(got[key] - want) < 1e-3


def test_split_is_by_key(spark):
    keys = [(f"EP{i:07d}",) for i in range(2000)] * 2
    df = spark.createDataFrame(keys, "EPDocNumber string")
    split = classify.train_test_split(df, 42).groupBy("EPDocNumber").agg(F.count_distinct("is_test").alias("sides"))
    assert split.where(F.col("sides") > 1).count() == 0
    share = classify.train_test_split(df, 42).where("is_test").count() / df.count()
    assert 0.15 < share < 0.25


def test_binary_metrics_example(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, 0), (0, 1), (0, 0)], "label int, prediction int")
    r = binary_metrics(df).first()
    assert (r.n, r.tp, r.fp, r.fn, r.tn) == (5, 1, 1, 2, 1)
    assert abs(r.accuracy - 0.4) < 1e-12 and abs(r.precision - 0.5) < 1e-12
    assert abs(r.recall - 1 / 3) < 1e-12 and abs(r.f1 - 0.4) < 1e-12
    none = binary_metrics(spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")).first()
    assert none.precision == 0.0 and none.recall == 0.0 and none.f1 == 0.0


def test_cross_scores_match_newton_fits(spark, scratch):
    rows = [(*r, i % 3) for i, r in enumerate(_rows(seed=5, n=45))]
    df = spark.createDataFrame(rows, "EPDocNumber string, text string, label int, fold int")
    got = {r.EPDocNumber: r.probability for r in classify.cross_score(df, scratch, 3).collect()}
    assert len(got) == len(rows)
    for fold in range(3):
        train = [r for r in rows if r[3] != fold]
        vocab = sorted({w for r in train for w in r[1].split()})
        count = lambda part: np.array([[r[1].split().count(v) for v in vocab] for r in part], float)
        w, b = newton_optimum(count(train), np.array([r[2] for r in train], float))
        own = [r for r in rows if r[3] == fold]
        for r, p in zip(own, 1 / (1 + np.exp(-count(own) @ w - b))):
            assert abs(got[r[0]] - p) < 1e-3


def test_cross_scores_without_two_classes(spark, scratch):
    df = spark.createDataFrame([("a", "x y", 1, 0), ("b", "x z", 0, 1), ("c", "y z", 0, 1)], "EPDocNumber string, text string, label int, fold int")
    assert {r.EPDocNumber: r.probability for r in classify.cross_score(df, scratch, 2).collect()} == {"a": 0.0, "b": 1.0, "c": 1.0}
    assert [r.probability for r in classify.cross_score(df.where("fold = 0"), scratch, 2).collect()] == [None]
    assert classify.cross_score(df.limit(0), scratch, 2).count() == 0


def test_long_texts_get_more_tasks(spark, scratch, monkeypatch):
    df = spark.createDataFrame(_rows(), "EPDocNumber string, text string, label int")
    one = classify.fit(df, scratch + "/one", "text", tol=1e-12)
    monkeypatch.setattr(classify, "CHARACTERS_PER_TASK", 500)
    more = classify.fit(df, scratch + "/more", "text", tol=1e-12)
    assert one.extra["tasks"] == 1 and more.extra["tasks"] == -(-sum(len(text) for _, text, _ in _rows()) // 500) > 1
    want = {r.term: r.weight for r in classify.weights(one).collect()}
    got = {r.term: r.weight for r in classify.weights(more).collect()}
    assert got.keys() == want.keys() and all(abs(got[t] - want[t]) < 1e-4 for t in want)
