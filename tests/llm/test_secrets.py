import random
import re
import string

from patmine.llm import secrets


def plain_spans(text):
    """Known secrets by Python's own patterns: (start, kind, end)."""
    out = []
    for kind, (name, pattern) in enumerate(secrets.PATTERNS.items()):
        for m in re.finditer(pattern, text):
            if (len(m[2]) >= 6) if name == "assign" else len(m[0]) >= secrets.LEAST[name]:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def made_up(rng):
    """Invented credentials and text around them."""
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    forms = [
        lambda: f"PassWord = '{pick(string.ascii_letters, rng.randrange(3, 12))}'", lambda: "api_key:" + pick("ab1./=", 9),
        lambda: "token: token = abcdef", lambda: "AKIA" + pick(string.ascii_uppercase + string.digits, rng.randrange(12, 20)),
        lambda: pick("0123456789abcdef", rng.randrange(20, 45)), lambda: "é🙂 the tion of", lambda: "secret=" * 3 + "x", lambda: "\n",
    ]
    return "".join(rng.choice(forms)() + rng.choice(["", " ", ", "]) for _ in range(rng.randrange(12)))


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(300)] + ["", None, "x" * 200_000, "f" * 50_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    for r in secrets.with_secrets(df).collect():
        assert [tuple(s)[:3] for s in r.secrets if s.kind < 3] == plain_spans(r.text or "")


def test_random_strings_are_found_and_ordinary_ones_are_not(spark):
    rng = random.Random(1)
    words = "the of configuration international value with path station under between".split()
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=44)) for _ in range(60)]
    plain = ["_".join(rng.choices(words, k=6)) for _ in range(200)] + ["=" * 60, "a" * 40, "0" * 30]
    rows = [(i, f"see {x} here") for i, x in enumerate(keys + plain)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in secrets.with_secrets(df).collect() if any(s.kind == 3 for s in r.secrets)}
    assert len(found & set(range(60))) >= 57 and not found - set(range(60))


def test_random_strings_joined_to_ordinary_text_are_found(spark):
    """The tokens are invented."""
    rng = random.Random(4)
    pick = lambda more="": "".join(rng.choices(string.ascii_letters + string.digits + more, k=40))
    around = [("/company/engineering/internal/repository/hooks/", "", ""), ("/company/engineering/internal/", "/repository/hooks/latest", ""),
              ("production_database_connection_", "", ""), ("internal-service-configuration-value=", "", "+/"),
              ("/company/engineering/internal/repository/hooks/", "", "-_")]
    rows = [(before + token, token, after) for before, after, more in around * 12 for token in [pick(more)]]
    plain = ["/company/engineering/internal/repository/hooks/" + "-".join(rng.choices(["latest", "station", "international"], k=4)) for _ in range(60)]
    df = spark.createDataFrame([(i, f"see {x} here") for i, x in enumerate([start + after for start, _, after in rows] + plain)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in secrets.without_secrets(df).collect()}
    assert sum(token[5:-5] not in left[i] for i, (_, token, _) in enumerate(rows)) >= 54
    assert all(left[len(rows) + i] == f"see {x} here" for i, x in enumerate(plain))
    assert all(len([s for s in r.secrets if s.kind == 3]) <= 2 for r in secrets.with_secrets(df).collect())


def test_masking_keeps_everything_else(spark):
    df = spark.createDataFrame([(1, "a password=abcdef123 é z", 24, "p"), (2, None, 0, "q"), (3, "clean", 5, "r")],
                               "doc_id long, text string, n_chars long, secrets string")
    got = secrets.without_secrets(df)
    assert got.schema == df.schema
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(1, "a [secret] é z", 14, "p"), (2, None, 0, "q"), (3, "clean", 5, "r")]
    assert secrets.without_secrets(df.limit(0)).count() == 0
