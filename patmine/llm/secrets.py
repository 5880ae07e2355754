"""Secrets in texts: known forms, and strings that look random.

Three patterns find assignments, access keys and long hexadecimal strings.
Other long strings are tested for randomness, whole and in the pieces between
the characters that join them to paths, names and values.  The characters a string uses tell
its encoding, and so the alphabet.  A random string uses the whole alphabet
evenly (chi-squared), changes between its halves as often as chance has it (runs
test), and its characters do not depend on the one before (serial correlation).
The three p-values are combined by Fisher's method, and strings that fail are
ordinary ones.

Short strings can pass by luck.  So each string has a second p-value: how often
an ordinary string of its length and encoding, with letters as uneven as in
written language, would be as even.  The Benjamini-Hochberg rule over all
strings of an encoding in the corpus sets the greatest p-value accepted, which
bounds the share of false finds whatever the lengths are.

All of it is Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmine.llm.corpus import read_table, spare_name

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
LEAST = {"access": 20, "hex": 24}
VALUE_LEAST = 6
"""Least length of the value of an assignment."""
KINDS = [*PATTERNS, "random"]

CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
JOINTS = "[/_=-]"
"""Characters that join strings to paths, names and values, but can also be part of a random string."""
PIECES = [f"[{letters}]{{20,}}(?:={{1,2}}$)?" for letters in ("A-Za-z0-9+/_-", "A-Za-z0-9+_-", "A-Za-z0-9+/", "A-Za-z0-9")]
"""Parts of a candidate between some of the joints: values, parts of a path, parts of a name, and parts between any."""
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = {
    "digits": (DIGITS, "[0-9]+"),
    "hex": (DIGITS + "abcdef", "[0-9a-f]+|[0-9A-F]+"),
    "lower": (LOWER, "[a-z]+"),
    "base32": (UPPER + "234567", "[A-Z2-7]+=*"),
    "base62": (UPPER + LOWER + DIGITS, "[A-Za-z0-9]+"),
    "base64": (UPPER + LOWER + DIGITS + "+/", "[A-Za-z0-9+/_=-]+"),
}
"""Encodings from the narrowest to the widest: characters, and the strings they fit."""
ORDINARY_MATCH = {"digits": 0.18, "hex": 0.12, "lower": 0.066, "base32": 0.066, "base62": 0.06, "base64": 0.06}
"""Chance that two characters of an ordinary string are equal, by encoding."""
SPANS = "array<struct<start:int,kind:int,end:int,hit:string>>"
FAILED = 0.001
"""Combined p-value below which a string is not random."""
FALSE_SHARE = 0.01
"""Share of ordinary strings allowed among the finds."""


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _spans(text: Column, kind: str, pattern: str, keep=None) -> Column:
    """Places of all matches, leftmost first without overlap, for which ``keep(match)`` holds.

    The pieces between the matches give their places: both follow in turn.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    step = F.aggregate(
        F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap"))),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda s, x: F.when(x["hit"].isNull(), s).otherwise(F.struct(
            (s["at"] + x["gap"] + F.length(x["hit"])).alias("at"),
            F.when(keep(x["hit"]) if keep else F.lit(True), F.concat(s["spans"], F.array(F.struct(
                (s["at"] + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (s["at"] + x["gap"] + F.length(x["hit"])).alias("end"), x["hit"].alias("hit"))))).otherwise(s["spans"]).alias("spans"))),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), step).otherwise(F.array().cast(SPANS))


def _known(text: Column) -> Column:
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= VALUE_LEAST
    # A run of at least so many characters is the same as a run of any length that is then checked.
    long_hex = f"[0-9a-f]{{{LEAST['hex']},}}"
    long_access = f"AKIA[A-Z0-9]{{{LEAST['access'] - 4},}}"
    return F.concat(_spans(text, "assign", ASSIGNMENT, value), _spans(text, "access", long_access), _spans(text, "hex", long_hex))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``."""
    return _let(z, lambda z: 1 / (1 + F.exp(F.least(F.lit(600.0), 1.5976 * z + 0.07056 * F.pow(z, F.lit(3))))))


def _encoding(text: Column) -> Column:
    """The narrowest alphabet that fits a string, and what the tests need to know of it."""
    found = None
    for name, (alphabet, fits) in ALPHABETS.items():
        size = len(alphabet)
        facts = F.struct(
            F.lit(name).alias("name"), F.lit(alphabet).alias("letters"), F.lit(float(size)).alias("size"),
            F.lit("0" * (size // 2) + "1" * (size - size // 2)).alias("halves"), F.lit(ORDINARY_MATCH[name]).alias("match"))
        fit = text.rlike(f"^(?:{fits})$")
        found = F.when(fit, facts) if found is None else found.when(fit, facts)
    return found


def _moments(text: Column, e: Column) -> Column:
    """Length, squared counts, ones and turns of the halves, and serial products of a string."""
    plain = F.translate(F.when(e["name"] == "hex", F.lower(text)).otherwise(F.translate(text, "-_", "+/")), "=", "")

    def squares(x):
        return F.aggregate(F.split(e["letters"], ""), F.lit(0.0), lambda s, c: s + F.pow(
            F.length(x) - F.length(F.replace(x, c, F.lit(""))), F.lit(2)))

    def halves(bits):
        return F.struct(
            F.length(F.translate(bits, "0", "")).cast("double").alias("ones"),
            (2 * F.length(bits) - F.length(F.replace(bits, F.lit("01"), F.lit("0")))
             - F.length(F.replace(bits, F.lit("10"), F.lit("0")))).alias("turns"))

    def products(v):
        pairs = F.zip_with(v, F.slice(v, 2, F.size(v)), lambda a, b: a * b)
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))

    def values(x):
        return F.transform(F.split(x, ""), lambda c: F.instr(e["letters"], c).cast("double") - (e["size"] + 1) / 2)

    return _let(plain, lambda x: F.struct(
        F.greatest(F.length(x), F.lit(2)).cast("double").alias("n"), squares(x).alias("squares"),
        # Characters of the first and second half of the alphabet as 0 and 1.
        _let(F.call_function("translate", x, e["letters"], e["halves"]), halves).alias("halves"),
        _let(values(x), products).alias("products")))


def _scores(m: Column, e: Column) -> Column:
    """Distance of each test from its mean, in standard deviations."""
    n, k, ones = m["n"], e["size"] - 1, m["halves"]["ones"]
    chi = m["squares"] * e["size"] / n - n
    excess = (n - 1) * (e["size"] * e["match"] - 1)
    even = (F.pow(F.greatest(chi, F.lit(0.0)) / k, F.lit(1 / 3)) - (1 - 2 / (9 * k))) / F.sqrt(2 / (9 * k))
    runs = _let(2 * ones * (n - ones) / n, lambda mean: F.abs(m["halves"]["turns"] - mean) / F.sqrt(
        F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9))))
    return F.struct(
        even.alias("even"), F.when((ones > 0) & (ones < n), runs).otherwise(F.lit(10.0)).alias("runs"),
        (F.abs(m["products"]) / (F.sqrt(n - 1) * (e["size"] * e["size"] - 1) / 12)).alias("serial"),
        ((chi - k - excess) / F.sqrt(2 * k + 4 * excess)).alias("ordinary"))


def _battery(span: Column) -> Column:
    """Encoding of a string, its combined p-value, and its evidence against an ordinary string."""
    log = lambda p: F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-300)))

    def result(z, e):
        fisher = -(log(_tail(z["even"])) + log(2 * _tail(z["runs"])) + log(2 * _tail(z["serial"])))
        level = F.least(F.lit(300), F.floor(log(1 - _tail(z["ordinary"])) * (-10 / math.log(10))).cast("int"))
        return _let(fisher, lambda f: F.struct(
            e["name"].alias("encoding"), (F.exp(-f) * (1 + f + f * f / 2)).alias("random"), level.alias("level")))

    return _let(_encoding(span["hit"]), lambda e: _let(
        _moments(span["hit"], e), lambda m: _let(_scores(m, e), lambda z: result(z, e))))


def _with_pieces(span: Column) -> Column:
    """A candidate and its long pieces, each once: what a random string is joined to would hide it."""
    pieces = F.transform(F.concat(*[_spans(span["hit"], "random", piece) for piece in PIECES]), lambda x: F.struct(
        (span["start"] + x["start"]).alias("start"), x["kind"].alias("kind"), (span["start"] + x["end"]).alias("end"), x["hit"].alias("hit")))
    return F.when(span["hit"].rlike(JOINTS), F.array_distinct(F.concat(F.array(span), pieces))).otherwise(F.array(span))


def _outermost(spans: Column) -> Column:
    """Spans that no other one covers."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("back"), x.alias("span"))))
    return F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda s, x: F.when(-x["back"] <= s["at"], s).otherwise(F.struct(
            (-x["back"]).alias("at"), F.concat(s["spans"], F.array(x["span"])).alias("spans"))),
        lambda s: s["spans"])


def _tested(docs: DataFrame, column: str = "_found") -> DataFrame:
    """``docs`` with a struct of the ``known`` spans and the tested ``strings`` beside them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    beside = lambda known: lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return docs.withColumn(column, _let(_known(text), lambda known: F.struct(known.alias("known"), F.transform(
        F.filter(F.flatten(F.transform(_spans(text, "random", CANDIDATE), _with_pieces)), beside(known)),
        lambda x: F.struct(x.alias("span"), _battery(x).alias("test"))).alias("strings"))))


def accepted_levels(docs: DataFrame) -> dict[str, int]:
    """By encoding, the least evidence (tenths of a power of ten) at which a string counts as a find.

    One row per encoding and level reaches the ranking: a few hundred for any corpus.
    """
    tests = _tested(docs.select("text")).select(F.explode("_found.strings.test").alias("t"))
    counts = tests.groupBy("t.encoding", "t.level").agg(
        F.count("*").alias("all"), F.count_if(F.col("t.random") >= FAILED).alias("n"))
    order = Window.partitionBy("encoding").orderBy(F.desc("level"))
    ranked = counts.withColumn("found", F.sum("n").over(order)).withColumn(
        "tests", F.sum("all").over(Window.partitionBy("encoding")))
    good = ranked.where(F.col("tests") * F.pow(F.lit(10.0), -F.col("level") / 10) <= FALSE_SHARE * F.col("found"))
    return {r.encoding: r.level for r in good.groupBy("encoding").agg(F.min("level").alias("level")).collect()}


def with_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` with all spans (start, kind, end, hit), by start, then kind, in ``column``.

    Places count code points; the end is exclusive.  A null or empty text has no
    spans.  Repeated rows are treated alike.  A column of that name is replaced.
    """
    levels = accepted_levels(docs)

    def found(x):
        limit = F.lit(1000)
        for name, level in levels.items():
            limit = F.when(x["test"]["encoding"] == name, level).otherwise(limit)
        return (x["test"]["random"] >= FAILED) & (x["test"]["level"] >= limit)

    tested = spare_name(docs, "_found")
    spans = _let(F.col(tested), lambda f: F.array_sort(F.concat(
        f["known"], _outermost(F.transform(F.filter(f["strings"], found), lambda x: x["span"])))))
    # A generator keeps later expressions from working the spans out again.
    others = [x for x in docs.columns if x.lower() != column.lower()]
    return _tested(docs, tested).select(*others, F.inline(F.array(F.struct(spans.alias(column)))))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping ones become one mark."""
    text, spans = F.col("text"), spare_name(docs, "secrets")
    cut = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when((x["start"] < s["at"]), s["out"]).otherwise(
                F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark))).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    masked = with_secrets(docs, spans).withColumn("text", F.when(F.size(spans) > 0, cut).otherwise(text))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    names = F.array(*[F.lit(k) for k in KINDS])
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return with_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in PATTERNS],
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("random").alias("n_random"))
