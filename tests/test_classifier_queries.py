"""Classifier queries against a NumPy solution of the same objective, and their inputs against plain Python."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import regex

from patmine.plans import classification as C
from patmine.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def prepared(spark, folder):
    return C.prepared_text(spark, folder).collect()


def is_test(key, seed):
    return int(hashlib.md5(f"{seed}|{key}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32


def terms(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())


def optimum(texts, labels, others):
    """Probability of class 1 for ``others``, from the exact minimum found over one weight per training text."""
    counts = [Counter(terms(t)) for t in texts]
    shared = lambda a, b: float(sum(n * b[t] for t, n in a.items()))
    kernel = np.array([[shared(a, b) for b in counts] for a in counts])
    y, n = np.array(labels, float), len(texts)
    alpha, bias = np.zeros(n), 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(kernel @ alpha + bias, -40, 40)))
        w = np.maximum(p * (1 - p), 1e-12)
        target = kernel @ alpha + bias + (y - p) / w
        system = np.block([[kernel + np.diag(1 / w), np.ones((n, 1))], [np.ones((1, n)), np.zeros((1, 1))]])
        found = np.linalg.solve(system, np.append(target, 0))
        step = found - np.append(alpha, bias)
        alpha, bias = alpha + 0.5 * step[:n], bias + 0.5 * step[n]
        if abs(step).max() < 1e-10:
            break
    known = np.array([[shared(Counter(terms(t)), b) for b in counts] for t in others]).reshape(len(others), n)
    return 1 / (1 + np.exp(-np.clip(known @ alpha + bias, -40, 40)))


def metrics(labels, predicted):
    tp = sum(a == b == 1 for a, b in zip(labels, predicted))
    ratio = lambda a, b: a / b if b else 0.0
    return (ratio(sum(a == b for a, b in zip(labels, predicted)), len(labels)), ratio(tp, sum(predicted)), ratio(tp, sum(labels)),
            ratio(2 * tp, sum(labels) + sum(predicted)))


def trial(rows, seed, column):
    rows = [r for r in rows if r.Descr is not None]
    train, test = ([r for r in rows if is_test(r.EPDocNumber, seed) == side] for side in (False, True))
    p = optimum([r[column] for r in train], [int(r.greenPlastic) for r in train], [r[column] for r in test])
    return len(train), len(test), metrics([int(r.greenPlastic) for r in test], [int(x >= 0.5) for x in p])


def test_training_set_joins_every_corpus_and_label_row(spark, folder):
    corpus = Counter((r.EPDocNumber, r.Descr) for r in Q.build_corpus(spark, folder).select("EPDocNumber", "Descr").collect())
    want = Counter()
    for r in spark.read.parquet(os.path.join(folder, "patent_labels.parquet")).collect():
        label = r.greenPlastic and regex.sub(r"^\s+|\s+$", "", r.greenPlastic.replace('"', ""))
        want.update({(key, text, label): n for (key, text), n in corpus.items() if key == r.EPDocNumber})
    got = Counter((r.EPDocNumber, r.Descr, r.greenPlastic) for r in Q.build_training_set(spark, folder).select("EPDocNumber", "Descr", "greenPlastic").collect())
    assert got == want and want


def test_split_follows_the_hash_of_the_key(spark, folder, prepared):
    got = Counter((r.EPDocNumber, r.label, r.is_test) for r in C.train_test_split(spark, folder).collect())
    assert got == Counter((r.EPDocNumber, int(r.greenPlastic), is_test(r.EPDocNumber, 42)) for r in prepared)


def test_counts_use_the_vocabulary_of_the_training_rows(spark, folder, prepared):
    texts = {r.EPDocNumber: r.WOstopwords for r in prepared}
    vocabulary = {t for k, text in texts.items() if not is_test(k, 42) for t in terms(text)}
    want = {(k, is_test(k, 42), t, n) for k, text in texts.items() for t, n in Counter(terms(text)).items() if t in vocabulary}
    got = [tuple(r) for r in C.count_vectorize(spark, folder).select("EPDocNumber", "is_test", "term", "n").collect()]
    assert len(got) == len(want) and set(got) == want


def test_metrics_equal_those_of_the_exact_optimum(spark, folder, prepared):
    for r in C.classify_patents(spark, folder).collect():
        n_train, n_test, want = trial(prepared, 42, C.VARIANTS[r.variant])
        assert (r.n_train, r.n_test) == (n_train, n_test)
        assert np.allclose((r.accuracy, r.precision, r.recall, r.f1), want)


def test_trials_are_averaged_over_seeds(spark, folder, prepared):
    for r in C.compare_trials(spark, folder, seeds=(1, 2)).collect():
        want = np.mean([trial(prepared, seed, C.VARIANTS[r.variant])[2] for seed in (1, 2)], axis=0)
        assert r.trials == 2 and np.allclose((r.accuracy, r.precision, r.recall, r.f1), want)


def test_unlabelled_publications_get_near_exact_scores(spark, folder, prepared):
    labelled = {r.EPDocNumber for r in prepared}
    corpus = {r.EPDocNumber for r in Q.build_corpus(spark, folder).select("EPDocNumber").collect()}
    text = {r.EPDocNumber: r.text for r in Q.keyword_text(spark, folder).collect()}
    got = {r.EPDocNumber: r.probability for r in C.score_unlabelled_patents(spark, folder).collect()}
    assert set(got) == corpus - labelled and got
    keys = sorted(got)
    exact = optimum([r.WOstopwords for r in prepared], [int(r.greenPlastic) for r in prepared], [text[k] for k in keys])
    assert max(abs(got[k] - p) for k, p in zip(keys, exact)) < 0.02
