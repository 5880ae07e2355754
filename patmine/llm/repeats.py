"""Removal of long passages that an earlier document has too.

Prefix doubling names every position of a corpus by the string that starts
there, at growing lengths, and drops positions as soon as their string is
unique.  Here strings are named by hashes instead of ranks, and the first length
is named only at anchors: places that the text itself chooses such that every
string of the full length holds one, and equal strings hold equal ones.

1. Anchors are named by a short string (``GRAM`` bytes).  Most are unique and go.
2. Anchors with equal names are named by all of their surroundings that a string
   of full length could cover.  Equal surroundings are removed at once, from all
   documents but the earliest.
3. Where anchors agree but their surroundings differ, a repeated passage begins
   or ends.  Only there every string of full length is named by itself, with two
   independent hashes.

Names meet in Spark shuffles as packed arrays.  Each task first settles what it
can among its own documents, so a passage in a third of all documents reaches
the shuffle once per task and not once per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patmine.llm.corpus import checkpointed, read_table

LENGTH = 50
GRAM = 28
GROUP_BYTES = 4 << 20
"""Text whose names meet in one group of a shuffle."""
BUFFER_BYTES = 2 << 20
ANCHORS_HELD = 1 << 19
"""Anchors that a task settles among themselves before it passes them on."""
MARKS = 1 << 26
"""Bits that tell which documents need a second look; a false hit costs only that look."""

NAMED, REPEATED, UNCLEAR, REPEATED_STRING = range(4)
NAMES = "bucket int, kind int, name binary, around binary, doc binary, row_key binary, place binary"
NOTES = "slot int, kind int, row_key binary, place binary"

_rng = np.random.default_rng(17)
BYTES, OTHER_BYTES = _rng.integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
"""Values of each byte in two independent hashes."""
BASE = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of any part of a byte string from one running sum."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTES):
        if len(Hashes.up) <= len(data):
            n = max(len(data) + 1, BUFFER_BYTES * 2)
            for side, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(Hashes, side, np.cumprod(factors))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * Hashes.up[:len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * Hashes.down[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[:len(x) - (width - reach)], x[width - reach:]) if width > reach else x


def anchors(hashes: Hashes, starts: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the least gram in each string of full length within a document, and their names."""
    total, span = int(ends[-1]), length - gram + 1
    if total < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(total - gram + 1)
    names = hashes.of(at, at + gram) | np.uint64(1)
    least = _sliding(names, span, np.minimum)
    inside = np.zeros(len(least) + 1, np.int64)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    least = np.where(np.cumsum(inside[:-1]) > 0, least, 0).astype(np.uint64)
    pad = np.zeros(span - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), span, np.maximum) == names)
    return chosen, names[chosen]


def settle(name: np.ndarray, around: np.ndarray, doc: np.ndarray):
    """Which places repeat an earlier document, which are unclear, and which others must hear of.

    Returns an order of the places and three masks in that order.
    """
    order = np.lexsort((doc, around, name))
    name, around, doc = name[order], around[order], doc[order]
    if not len(order):
        return order, *np.zeros((3, 0), bool)
    new_name = np.r_[True, name[1:] != name[:-1]]
    new_run = new_name | np.r_[True, around[1:] != around[:-1]]
    run, group = np.cumsum(new_run) - 1, np.cumsum(new_name) - 1
    repeated = doc > doc[new_run][run]
    at = np.flatnonzero(new_name)
    several = np.add.reduceat(new_run.astype(int), at) > 1
    several &= np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at)
    several = several[group]
    last_run = run == np.maximum.reduceat(run, at)[group]
    return order, repeated, several & ~repeated, ~repeated & (~several | new_name | (new_run & last_run))


BYTES_SENT = {"name": 8, "around": 8, "place": 4}
"""Bytes of each value that reach others.  Hashes go whole: no bytes of the texts are compared after them."""


def _thin(x: np.ndarray, size: int) -> bytes:
    """The low bytes of each value, all first bytes before all second ones: high bytes then compress well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize)[:, :size].T.tobytes()


def _whole(column, name: str) -> np.ndarray:
    """The values of a column packed by ``_thin``."""
    size = BYTES_SENT[name]
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1) for x in column.to_pylist() if x]
    if not parts:
        return np.zeros(0, np.int64 if name == "place" else np.uint64)
    out = np.zeros((sum(x.shape[1] for x in parts), 8), np.uint8)
    out[:, :size] = np.concatenate(parts, axis=1).T
    return out.reshape(-1).view(np.int64 if name == "place" else np.uint64)


def _packed(columns: dict[str, np.ndarray], split: np.ndarray, kind: int, split_name: str) -> list[dict]:
    """One row per value of ``split``, with the arrays of its places."""
    order = np.argsort(split, kind="stable")
    values, starts = np.unique(split[order], return_index=True)
    bounds = [*starts.tolist(), len(order)]
    columns = {k: v[order] for k, v in columns.items()}
    return [{split_name: int(x), "kind": kind, **{k: _thin(v[a:b], BYTES_SENT[k]) if k in BYTES_SENT else v[a:b].tobytes() for k, v in columns.items()}}
            for x, a, b in zip(values, bounds, bounds[1:])]


def _table(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r.get(n) for r in rows], pa.int32() if kind == "int" else pa.binary()) for n, kind in fields], [n for n, _ in fields])


def _names(name, around, doc, key, place, groups: int, found: int) -> pa.RecordBatch:
    """What a task passes on: names for others, and notes on the places it has settled."""
    order, *masks = settle(name, around, doc)
    # Back in the order of the documents, whose ids then compress well.
    repeated, unclear, passed = (mask[np.argsort(order)] for mask in masks)
    rows = _packed({"name": name[passed], "around": around[passed], "doc": doc[passed], "row_key": key[passed], "place": place[passed]},
                   (name[passed] >> np.uint64(40)) % np.uint64(groups), NAMED, "bucket")
    for kind, mask in ((found, repeated), (UNCLEAR, unclear)):
        rows += _packed({"row_key": key[mask], "place": place[mask]}, key[mask] % groups, kind, "bucket")
    return _table(rows, NAMES)


def _joined(column, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def _met(names: DataFrame, groups: int, found: int) -> DataFrame:
    """Notes on all places, after equal names have met; those of a document lie in one partition."""

    def meet(table: pa.Table) -> pa.Table:
        kinds = table["kind"].to_numpy()
        rows = []
        here = table.filter(pa.array(kinds == NAMED))
        order, repeated, unclear, _ = settle(
            _whole(here["name"], "name"), _whole(here["around"], "around"), _joined(here["doc"], np.int64))
        key, place = _joined(here["row_key"], np.int64)[order], _whole(here["place"], "place")[order]
        notes = [(found, key[repeated], place[repeated]), (UNCLEAR, key[unclear], place[unclear])]
        for kind in (found, UNCLEAR):
            own = table.filter(pa.array(kinds == kind))
            notes.append((kind, _joined(own["row_key"], np.int64), _whole(own["place"], "place")))
        for kind, key, place in notes:
            rows += _packed({"row_key": key, "place": place}, key % groups, kind, "slot")
        return pa.Table.from_batches([_table(rows, NOTES)])

    return names.groupBy("bucket").applyInArrow(meet, NOTES).repartition("slot")


def _buffer(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(x) for x in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.r_[0, ends[:-1]], ends


def _anchor_names(docs: DataFrame, groups: int, length: int, gram: int) -> DataFrame:
    def run(batches):
        held, count = [], 0
        for batch in batches:
            at = 0
            sizes = np.cumsum([len(x) for x in batch["text"].to_pylist()])
            while at < batch.num_rows:
                done = sizes[at - 1] if at else 0
                upto = max(at + 1, int(np.searchsorted(sizes, done + BUFFER_BYTES)))
                part = batch.slice(at, upto - at)
                at = upto
                data, starts, ends = _buffer(part["text"].to_pylist())
                hashes = Hashes(data)
                places, names = anchors(hashes, starts, ends, length, gram)
                own = np.searchsorted(ends, places, "right")
                first = np.maximum(places - (length - gram), starts[own])
                around = hashes.of(first, np.minimum(places + length, ends[own])) + (places - first).astype(np.uint64)
                held.append((names, around, part["doc_id"].to_numpy()[own], part["row_key"].to_numpy()[own], (places - starts[own]).astype(np.int32)))
                count += len(places)
                if count > ANCHORS_HELD:
                    yield _names(*map(np.concatenate, zip(*held)), groups, REPEATED)
                    held, count = [], 0
        if count:
            yield _names(*map(np.concatenate, zip(*held)), groups, REPEATED)

    return docs.where("doc_id is not null").select("doc_id", "row_key", F.col("text").cast("binary").alias("text")).mapInArrow(run, NAMES)


def _marked(notes: DataFrame, kinds: list[int]):
    """Function of ``row_key`` that holds for every document with such notes, and for few others."""

    def run(batches):
        # One pass over the whole partition, so that a document is marked once however many notes it has.
        own = np.zeros(MARKS >> 6, np.uint64)
        for batch in batches:
            bits = np.unique(_joined(batch["row_key"], np.int64) % MARKS)
            np.bitwise_or.at(own, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
        words = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.int64()), "bits": pa.array(own[words].view(np.int64))})

    found = notes.where(F.col("kind").isin(kinds)).select("row_key").mapInArrow(run, "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(MARKS >> 6, np.uint64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    shared = notes.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        at = keys.to_numpy() % MARKS
        return pd.Series(shared.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1)

    return marked


def _places(notes: pa.Table, kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (by position in ``keys``) and places of all notes of a kind."""
    own = notes.filter(pa.array(notes["kind"].to_numpy() == kind))
    key, place = _joined(own["row_key"], np.int64), _whole(own["place"], "place")
    order = np.argsort(keys, kind="stable")
    low, high = np.searchsorted(keys[order], key), np.searchsorted(keys[order], key, "right")
    times = high - low  # rows that repeat a document share its notes
    at = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return order[at], np.repeat(place, times)


def _cover(total: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    steps = np.bincount(first, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    return np.cumsum(steps[:total]) > 0


def _string_names(docs: DataFrame, notes: DataFrame, groups: int, length: int, gram: int) -> DataFrame:
    """Names of all full-length strings that hold an unclear anchor."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_batches([_table([], NAMES)])
        data, starts, ends = _buffer(left["text"].to_pylist())
        keys = left["row_key"].to_numpy()
        row, place = _places(right, UNCLEAR, keys)
        place = place + starts[row]
        first, last = np.maximum(place - (length - gram), starts[row]), np.minimum(place, ends[row] - length)
        at = np.flatnonzero(_cover(len(data), first, last + 1))
        own = np.searchsorted(ends, at, "right")
        # Nothing lies around a full string, so a second hash of it takes that place.
        names, others = (Hashes(data, values).of(at, at + length) for values in (BYTES, OTHER_BYTES))
        return pa.Table.from_batches([_names(
            names, others, left["doc_id"].to_numpy()[own], keys[own], (at - starts[own]).astype(np.int32), groups, REPEATED_STRING)])

    marked = docs.where(_marked(notes, [UNCLEAR])("row_key")).select("slot", "doc_id", "row_key", F.col("text").cast("binary").alias("text"))
    return marked.groupBy("slot").cogroup(notes.where(F.col("kind") == UNCLEAR).groupBy("slot")).applyInArrow(run, NAMES)


def _whole_characters(data: np.ndarray, starts: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of each character that has lost one."""
    first = (data & 0xC0) != 0x80
    first[starts[starts < len(data)]] = True
    character = np.cumsum(first) - 1
    return np.bincount(character[gone], minlength=len(data) + 1)[character] > 0


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, characters: bool = False) -> DataFrame:
    """What is left of each text without the strings of ``length`` bytes that start in a document with a smaller id.

    Columns: ``row`` (the row of ``docs``), ``kept`` (binary: a cut may fall
    within a character, unless ``characters`` is set: split ones then go too), ``n_removed`` and ``n_spans`` (maximal removed runs).
    Strings are judged on the input, not on what is left.  Null texts count as
    empty.  Rows with equal ids do not affect each other; rows without an id stay
    whole and affect none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64("doc_id", text).alias("row_key"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    rows = rows.withColumn("slot", F.pmod("row_key", F.lit(groups)).cast("int"))
    notes = checkpointed(_met(_anchor_names(rows, groups, length, gram), groups, REPEATED))
    strings = checkpointed(_met(_string_names(rows, notes, groups, length, gram), groups, REPEATED_STRING))
    notes = notes.where(F.col("kind") == REPEATED).unionAll(strings.where(F.col("kind") == REPEATED_STRING))

    at_text = docs.columns.index("text")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        texts = [x or b"" for x in pc.struct_field(left["row"], [at_text]).cast(pa.binary()).to_pylist()]
        data, starts, ends = _buffer(texts) if texts else _buffer([b""])
        gone = np.zeros(len(data), bool)
        if left.num_rows and right.num_rows:
            for kind, before in ((REPEATED, length - gram), (REPEATED_STRING, 0)):
                row, place = _places(right, kind, left["row_key"].to_numpy())
                place = place + starts[row]
                gone |= _cover(len(data), np.maximum(place - before, starts[row]), np.minimum(place + length, ends[row]))
        if characters and len(data):
            gone = _whole_characters(data, starts, gone)
        kept, removed, spans = [], [], []
        for a, b in zip(starts.tolist(), ends.tolist()) if texts else ():
            own = gone[a:b]
            kept.append(data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        return pa.table({"row": left["row"], "kept": pa.array(kept, pa.binary()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("kept", T.BinaryType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    marked = _marked(notes, [REPEATED, REPEATED_STRING])("row_key")
    split = rows.withColumn("marked", marked)
    changed = split.where("marked").select("slot", "row", "row_key").groupBy("slot").cogroup(
        notes.groupBy("slot")).applyInArrow(cut, schema)
    same = split.where("not marked").select("row", F.col("text").cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return changed.unionAll(same)


def shortened(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters that a cut has split go too."""
    cut = without_repeats(docs, characters=True)
    whole = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    columns = [whole.alias("text") if c == "text" else F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(
        F.length(whole)).cast(docs.schema["n_chars"].dataType).alias("n_chars") if c == "n_chars" else F.col("row")[c].alias(c) for c in docs.columns]
    return cut.select(*columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of 50 bytes or more in documents with smaller ids."""
    return without_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
