"""Document fingerprints from chains of content words after common words.

Common words are spread evenly over running text but are rare in menus, tables
and link lists.  Each one is an anchor: together with the next content words it
is a signature, and the set of all signatures is the fingerprint of a text.  An
edit changes only the signatures near it.  Where a text goes on for long without
a common word, as in other languages, code and tables, some of its own words are
anchors, chosen by their hashes among their neighbours.  Two sets are compared by Jaccard
likeness, which their sizes alone bound from above: sets in distant bands of
size are never compared, and a comparison ends once it cannot reach the likeness
asked for.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.llm.corpus import read_table, slices

ANCHORS = frozenset(
    "the of and to in a is that it for on was be with as by this are at from "
    "der die und den von zu das des mit ist ein eine im nicht auf "
    "de la le les et en un une que du dans pour est "
    "el los y se por con las una su al".split())
"""Frequent words of English, German, French and Spanish."""
CHAIN = 2
"""Content words in a signature."""
STRETCH = 12
"""Content words in a row of which at least one is an anchor, if no common word is among them."""
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
"""Characters of scripts without spaces between words: each counts as a word."""
ROWS_PER_RANGE = 1_000


def _chosen(words: list[str]) -> list[int]:
    """Places of the words with the least hash among any ``STRETCH`` neighbours."""
    import xxhash

    ranks = [(xxhash.xxh32_intdigest(word, 1), at) for at, word in enumerate(words)]
    return sorted({min(ranks[at:at + STRETCH])[1] for at in range(len(ranks) - STRETCH + 1)})


def signatures(text: str, chain: int = CHAIN) -> frozenset[int]:
    """Hashes of all signatures.  The start of a text is an anchor too, so only texts without words have none."""
    import xxhash

    text = text.lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    content, anchors = [], [("", 0)]
    for word in text.split():
        plain = word if word.isalnum() else EDGES.sub("", word)
        if plain in ANCHORS:
            anchors.append((plain, len(content)))
        else:
            content.append(word)
    if not content:
        content = [word for word, _ in anchors[1:]]
        if not content:
            return frozenset()
    places = [at for _, at in anchors] + [len(content)]
    for start, end in zip(places, places[1:]):
        if end - start >= STRETCH:
            anchors += [(content[start + at], start + at + 1) for at in _chosen(content[start:end])]
    digest = xxhash.xxh32_intdigest
    return frozenset([digest(" ".join([word, *content[at:at + chain]])) for word, at in anchors])


def band(size: int, least: float) -> int:
    """Sets whose bands are more than one apart cannot be ``least`` alike (``0 < least < 1``)."""
    return int(math.log(max(size, 1)) / -math.log(least))


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 if it is below ``least``.

    Two empty sets are equal.
    """
    if not a and not b:
        return 1.0
    small, large = sorted((a, b), key=len)
    if 0 < least < 1 and band(len(large), least) - band(len(small), least) > 1 or len(small) < least * len(large):
        return 0.0
    common = len(small & large)
    found = common / (len(small) + len(large) - common)
    return found if found >= least else 0.0


def printed(found: frozenset[int]) -> str:
    """A signature set as text: eight hexadecimal digits for each, in order."""
    return np.sort(np.fromiter(found, ">u4", len(found))).tobytes().hex()


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Documents by descending id in ranges, each followed by the first row of the next range.

    The last range is followed by the very first row.  Rows with equal ids go by
    a hash of their text; rows without an id come last.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "tie", F.xxhash64("text")).withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    n = min(10_000, rows.count() // ROWS_PER_RANGE + 1)
    edges = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    bounds = [-math.inf, *sorted({float(x) for x in edges}), math.inf]
    ranged = Bucketizer(splits=bounds if len(bounds) > 2 else [-math.inf, 0.0, math.inf], inputCol="place", outputCol="range").transform(rows).drop("place")
    # One row per range reaches the driver: at most 10,000.
    firsts = sorted(ranged.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("x")).select("range", "x.*").collect(),
                    key=lambda r: -r["range"])
    after = [(r["doc_id"], r["tie"], own["range"]) for own, r in zip(firsts, firsts[1:] + firsts[:1])]
    marks = F.broadcast(docs.sparkSession.createDataFrame(after, "next_id long, next_tie long, before double"))
    guests = ranged.join(marks, F.col("doc_id").eqNullSafe(F.col("next_id")) & (F.col("tie") == F.col("next_tie"))).select(
        "doc_id", "text", "tie", F.col("before").alias("range"), F.lit(True).alias("guest"))
    return ranged.withColumn("guest", F.lit(False)).unionByName(guests).repartition("range").sortWithinPartitions(
        "range", "guest", F.desc_nulls_last("doc_id"), F.desc("tie"))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of another text."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, and how like they stay after an edit.

    The edit is ``edited`` with the document that follows by descending id.
    Columns: ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the following document).  Null texts count as empty;
    repeated rows follow each other; other columns are ignored.
    """

    def run(batches):
        held = None
        for rows in slices(batches):
            out = []
            for place, guest, doc_id, text in zip(rows["range"], rows["guest"], rows["doc_id"], rows["text"]):
                own = signatures(text)
                if held and held[0] == place:
                    _, last_id, last_text, last = held
                    changed = edited(last_text, text)
                    after = signatures(changed)
                    out.append((last_id, len(last_text), changed, printed(last), printed(after), likeness(last, after), likeness(last, own)))
                held = None if guest else (place, doc_id, text, own)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], [
                "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _in_ranges(docs).select("range", "guest", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edit_likeness(read_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
