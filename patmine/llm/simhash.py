"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits; documents are linked if theirs differ in few of them.
Distinct fingerprints meet in groups that agree on some of their bits, such that
every pair within the allowed distance meets at least once.  In a group, the
distances of each fingerprint to a fixed set of pivots are worked out first.  By
the triangle inequality two fingerprints are at least as far apart as their
distances to any pivot differ, so most pairs are discarded by this table, and
only the rest are compared.  A group yields the links of a spanning forest, not
all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.llm.components import components
from patmine.llm.corpus import checkpointed, read_table, slices, spare_name, spread_join

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, dtype=np.uint64)
"""Reference fingerprints whose distances are compared."""


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Majority bits over the hashes of all word shingles; 0 without words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, SEED) for x in runs], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the memory for very long texts
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key`` (a hash of id and text) and ``bits`` (the fingerprint as a signed long)."""

    def run(batches):
        for rows in slices(batches):
            bits = np.array([fingerprint(x, shingle) for x in rows["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), "row_key": pa.array(rows["row_key"], pa.int64()),
                "bits": pa.array(bits)})

    return with_row_key(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "row_key", F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(run, "doc_id long, row_key long, bits long")


def with_row_key(docs: DataFrame, column: str = "row_key") -> DataFrame:
    return docs.withColumn(column, F.xxhash64("doc_id", "text"))


def _group_keys(bits: str, max_bits: int) -> str:
    """SQL for the groups of a fingerprint.

    Of ``max_bits + 1`` blocks one is equal in every linked pair; the other bits
    are cut into as many blocks again, of which one is equal too.  A key names
    both blocks and holds their bits.
    """
    parts = max_bits + 1
    wide = 64 // parts
    narrow = (64 - wide) // parts
    keys = []
    for i in range(parts):
        low = f"({bits} & {(1 << wide * i) - 1}L)"
        high = f"shiftleft(shiftrightunsigned({bits}, {wide * (i + 1)}), {wide * i})" if i + 1 < parts or 64 % parts else "0L"
        block = f"(shiftrightunsigned({bits}, {wide * i}) & {(1 << wide) - 1}L)"
        for j in range(parts):
            rest = f"(shiftrightunsigned({high} | {low}, {narrow * j}) & {(1 << narrow) - 1}L)"
            keys.append(f"shiftleft(shiftleft({block}, {narrow}) | {rest}, 8) | {i * parts + j}L")
    return f"array({', '.join(keys)})"


def _popcount(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int16)


def linked(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest, by position, of the fingerprints at most ``max_bits`` apart."""
    table = _popcount(bits[:, None] ^ PIVOTS)
    found, rest = [], np.arange(len(bits))
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            close = np.abs(table[rest] - table[x]).max(1) <= max_bits
            close[close] = _popcount(bits[rest[close]] ^ bits[x]) <= max_bits
            near, rest = rest[close].tolist(), rest[~close]
            found += [(x, y) for y in near]
            queue += near
    return found


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints ``bits`` at most ``max_bits`` apart."""

    def forest(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        """Links within each run of equal keys."""
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pair = starts[sizes == 2]
        x, y = bits[pair], bits[pair + 1]
        near = np.abs(_popcount(x[:, None] ^ PIVOTS) - _popcount(y[:, None] ^ PIVOTS)).max(1, initial=0) <= max_bits
        near[near] = _popcount(x[near] ^ y[near]) <= max_bits
        a, b = [x[near]], [y[near]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            group = bits[start:start + size]
            if found := linked(group, max_bits):
                i, j = np.array(found).T
                a.append(group[i])
                b.append(group[j])
        return pa.RecordBatch.from_pydict({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    def run(batches):
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.r_[keys, batch["key"].to_numpy()]
            bits = np.r_[bits, batch["bits"].to_numpy().view(np.uint64)]
            last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
            if last:
                yield forest(keys[:last], bits[:last])
                keys, bits = keys[last:], bits[last:]
        if len(keys):
            yield forest(keys, bits)

    keyed = distinct.select("bits", F.explode(F.expr(_group_keys("bits", max_bits))).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Columns: ``doc_id``, ``row_key``, ``bits``, ``component_id`` (the smallest id
    that can be reached over links) and ``first_key`` (the ``row_key`` of the
    document that stands for the group: smallest id, then smallest key, rows
    without an id last).  Texts that are null, empty or without words have the
    fingerprint 0 and are linked like any others.  Other columns are ignored.
    """
    rows = checkpointed(fingerprints(docs, shingle))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    classes = checkpointed(rows.groupBy("bits").agg(first))
    roots = components(links(classes, max_bits))
    members = classes.join(roots.withColumnRenamed("node", "bits"), "bits")
    merged = members.join(members.groupBy("root").agg(F.min("first").alias("least")), "root").select("bits", "least")
    groups = classes.join(merged, "bits", "left").select("bits", F.coalesce("least", "first").alias("first"))
    # All exact copies share one fingerprint, which may be that of a third of all rows.
    return spread_join(rows, groups, "bits").select(
        "doc_id", "row_key", "bits", F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("first_key"))


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, its columns unchanged."""
    key = spare_name(docs, "row_key")
    kept = near_copies(docs, shingle, max_bits).where("row_key = first_key").select(F.col("row_key").alias(key)).distinct()
    return with_row_key(docs, key).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
