import random

from patmine.llm import repeats


def brute(rows, length):
    """Plain removal over (id, bytes) rows."""
    first = {}
    for i, data in rows:
        if i is not None:
            for at in range(len(data) - length + 1):
                s = data[at:at + length]
                first[s] = min(first.get(s, i), i)
    out = []
    for i, data in rows:
        gone = [False] * len(data)
        for at in range(len(data) - length + 1 if i is not None else 0):
            if first[data[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        spans = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans))
    return sorted(out, key=str)


def made_up(rng):
    """Invented texts that share passages of many lengths, with edits and runs of one letter."""
    pick = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [pick(rng.randrange(30, 300)) for _ in range(12)] + ["x" * 130, "ab" * 80]
    texts = []
    for _ in range(160):
        parts = []
        for _ in range(rng.randrange(5)):
            s = rng.choice(shared)
            a = rng.randrange(len(s) // 2)
            parts += [pick(rng.randrange(0, 120)), s if rng.random() < 0.5 else s[a:a + rng.randrange(20, 140)]]
        texts.append("".join(parts))
    return texts + texts[:10] + ["", None, "short"]


def test_removal_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 5000)
    rng = random.Random(12)
    for held in (60, 1 << 20):
        monkeypatch.setattr(repeats, "ANCHORS_HELD", held)
        monkeypatch.setattr(repeats, "BUFFER_BYTES", 40 * held)
        texts = made_up(rng)
        ids = rng.sample(range(100_000), len(texts))
        rows = list(zip(ids, texts)) + [(None, texts[0]), (ids[3], texts[3]), (ids[3], texts[4])]
        df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, slot int").repartition(5)
        got = [(r.row.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(df).collect()]
        assert sorted(got, key=str) == brute([(i, (t or "").encode()) for i, t in rows], 50)


def test_shortened_documents_keep_their_columns(spark):
    line = "every reader of this library has seen the same long notice before it begins é"
    df = spark.createDataFrame([(1, line + " one", 5, "a"), (2, "two " + line, 5, "b"), (3, None, 0, "c")],
                               "doc_id long, text string, n_chars long, source string")
    got = repeats.shortened(df)
    assert got.columns == df.columns
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(1, line + " one", 5, "a"), (2, "two ", 4, "b"), (3, None, 0, "c")]
    assert repeats.shortened(df.limit(0)).count() == 0


def test_different_strings_stay_when_the_low_bytes_of_their_hashes_agree(spark):
    """Invented pairs around one passage: the lowest 40 bits of their first hashes are equal."""
    middle = "ummphgorxtzeosbb toagutcwvzr"
    pairs = [("yatcrfgpjxc", "kqkqmkiigdl", "mthttipobjq", "sdwffamvpni"), ("jnrolatjobk", "xyqfuyypdgj", "vgbwyfqfrvg", "jofodikdxnn"),
             ("gleeatpoile", "tlnrkgagfmx", "mykudxiuaop", "lylumoswjfg"), ("gdjacznxtmt", "wshzohwhigp", "qbkcrdwmvth", "irlkqmhutma")]
    texts = [start + middle + end for a, b, c, d in pairs for start, end in ((a, b), (c, d))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.row.doc_id: r.kept.decode() for r in repeats.without_repeats(df).collect()} == dict(enumerate(texts))


def test_only_characters_at_a_cut_go_with_it(spark):
    """Invented texts; é and è share their first byte, and the replacement characters belong to the text."""
    line = "every reader of this library has seen the same long notice before it begins "
    df = spark.createDataFrame([(1, line + "é"), (2, "a \ufffd b " + line + "è c \ufffd"), (3, "\ufffdé")], "doc_id long, text string")
    assert [r.text for r in repeats.shortened(df).orderBy("doc_id").collect()] == [line + "é", "a \ufffd b  c \ufffd", "\ufffdé"]
