import random

from patmine.llm import toxicity

STEMS = ["grobun", "flarpi", "zoddle"]  # made-up insults


def made_up(n, rng):
    """Invented documents; the toxic ones hold insults with changing endings."""
    words = ["".join(rng.choices("abcdefghi", k=rng.randrange(2, 9))) for _ in range(800)] + ["the", "and", "of"] * 40
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        text = rng.choices(words, k=rng.randrange(5, 200))
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(STEMS) + "".join(rng.choices("xyzuo", k=2)) + rng.choice(["", ".", "!!"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(1500, random.Random(3))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.1), (9999, "", 0.1), (9998, "a " * 300_000, 0.1)],
                                 "doc_id long, text string, toxicity double").repartition(3)
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows] + [(None, 1, ""), (5, None, "")], "doc_id long, toxic int, text string")
    got = toxicity.scored(docs, toxicity.fitted(docs, labels)).withColumn("out", toxicity.held_out()).collect()
    assert len(got) == 1503 and all(0 <= r.toxicity <= 1 for r in got)
    marks = {i: y for i, _, y in rows}
    judged = [(int(r.toxicity >= 0.5), marks[r.doc_id]) for r in got if r.out and r.doc_id in marks]
    assert len(judged) > 200
    assert sum(a == b for a, b in judged) / len(judged) > 0.97
    kept = toxicity.without_toxic(docs, labels)
    assert {r.toxicity for r in kept.collect()} <= {0.5, 0.1}  # the column of the input
    assert kept.columns == docs.columns and 1503 * 0.7 < kept.count() < 1503 * 0.9


def test_empty_tables_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == 1
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
