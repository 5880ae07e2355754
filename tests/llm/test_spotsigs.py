import random

from patmine.llm import spotsigs


def test_edit_uses_the_next_document_in_descending_order(spark, monkeypatch):
    monkeypatch.setattr(spotsigs, "ROWS_PER_RANGE", 7)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefé", k=5)) for _ in range(300)] + ["the", "of", "a", "is"] * 30
    ids = rng.sample(range(10_000), 90)
    texts = {i: " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 80, 300]))) for i in ids}
    texts[ids[0]] = None
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, range int").repartition(5)
    got = {r.doc_id: r for r in spotsigs.edit_likeness(df).collect()}
    order = sorted(ids, reverse=True)
    assert sorted(got) == sorted(ids)
    for i, after in zip(order, order[1:] + order[:1]):
        own, following = texts[i] or "", texts[after] or ""
        cut = len(own) // 3
        assert got[i].n_chars == len(own) and got[i].edited_text == own[:len(own) - cut] + following[:cut]
        a, b = spotsigs.signatures(own), spotsigs.signatures(following)
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(got[i].near_next - want) < 1e-12 and got[i].fingerprint == spotsigs.printed(a)
        if len(own.split()) >= 80:
            assert got[i].near_edited > 0.3 > got[i].near_next


def test_repeated_rows_missing_ids_and_small_tables(spark):
    df = spark.createDataFrame([(3, "one the two"), (3, "one the two"), (None, "x"), (None, None)], "doc_id long, text string")
    rows = spotsigs.edit_likeness(df).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 0), (0, 1), (3, 11), (3, 11)]
    assert len({r.fingerprint for r in rows if r.doc_id == 3}) == 1
    assert spotsigs.edit_likeness(df.limit(1)).first().near_next == 1.0
    assert spotsigs.edit_likeness(df.limit(0)).count() == 0


def test_pruning_never_loses_a_likeness():
    rng = random.Random(9)
    for _ in range(500):
        a = frozenset(rng.sample(range(60), rng.randrange(1, 50)))
        b = frozenset(rng.sample(range(60), rng.randrange(1, 50)))
        full = len(a & b) / len(a | b)
        assert spotsigs.likeness(a, b, 0.4) == (full if full >= 0.4 else 0.0)


def test_texts_without_common_words_are_covered_to_their_end():
    """The words and characters are invented."""
    rng = random.Random(3)
    words = ["".join(rng.choices("bcdfgklmortu", k=6)) for _ in range(2000)]
    for pool, joint in ((words, " "), ([chr(0x4e00 + i) for i in range(2000)], "")):
        a, b = (["opening", "words"] + rng.choices(pool, k=300) for _ in range(2))
        whole, other = (spotsigs.signatures(joint.join(x)) for x in (a, b))
        assert spotsigs.likeness(whole, other) < 0.1
        for at in range(0, 300, 30):  # any changed stretch shows, and little else changes
            changed = spotsigs.signatures(joint.join(a[:at] + b[at:at + 30] + a[at + 30:]))
            assert 0.6 < spotsigs.likeness(whole, changed) < 1
        assert 0.3 < spotsigs.likeness(whole, spotsigs.signatures(joint.join(a[:200] + b[:100]))) < 0.8


def test_punctuation_does_not_hide_common_words():
    assert len(spotsigs.signatures("green THE!! house stands of%%% stone (and) glass")) == 4
