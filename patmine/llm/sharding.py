"""Shuffled shards whose places can be computed.

Rows are numbered in a fixed order, and a keyed permutation of these numbers
gives every row its place in the shuffle.  The permutation is a Feistel network
over pairs of small numbers; a place beyond the last row is permuted again until
it falls inside (cycle walking).  Shard and slot follow from the place by
division, and the network runs backwards too, so a reader finds the row of any
slot without a table.

All of it is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmine.llm.corpus import checkpointed, read_table, spare_name

SHARDS = 8
SEED = 20
ROUNDS = 6
WALKS = 40
"""Most repeated permutations.  Up to 1,600 rows no walk is longer; beyond, the chance is below 40 to the power -40."""
ROW_BITS = 33
"""``monotonically_increasing_id`` holds the row's position in its partition in so many bits."""


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("long"))


def permuted(number: Column, rows: int, seed: int = SEED, back: bool = False) -> Column:
    """The place of row ``number`` (from 0) among ``rows`` shuffled rows; with ``back`` the number at a place."""
    wide = math.isqrt(max(rows, 1) - 1) + 1
    narrow = -(-max(rows, 1) // wide)
    order = range(ROUNDS)[::-1] if back else range(ROUNDS)

    def shifted(value: Column, by: Column, n: int) -> Column:
        by = F.pmod(by, F.lit(n).cast("long"))
        return F.pmod(value - by if back else value + by, F.lit(n).cast("long"))

    def turn(s: Column, i: Column) -> Column:
        left, right = s["left"], s["right"]
        return F.when(i % 2 == 0, F.struct(shifted(left, F.xxhash64(F.lit(seed), i, right), wide).alias("left"), right.alias("right"))).otherwise(
            F.struct(left.alias("left"), shifted(right, F.xxhash64(F.lit(seed), i, left), narrow).alias("right")))

    def once(x: Column) -> Column:
        return F.aggregate(
            F.array(*[F.lit(i) for i in order]),
            F.struct(_div(x, narrow).alias("left"), F.pmod(x, F.lit(narrow).cast("long")).alias("right")),
            turn, lambda s: s["left"] * narrow + s["right"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(number.cast("long")), lambda x, _: F.when(x < rows, x).otherwise(once(x)))


def numbered(rows: DataFrame, order: Sequence[str], column: str = "row_number") -> tuple[DataFrame, int]:
    """``rows`` with their position, from 0, in the order of some columns, and how many there are.

    Partitions are sorted ranges; a sum over their sizes (one row each) gives
    where each begins.  Rows that are equal in ``order`` are spread over
    partitions like all others.
    """
    tie = spare_name(rows, "tie")
    ranges = rows.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*order, tie)
    kept = checkpointed(ranges.sortWithinPartitions(*order, tie).drop(tie))
    part, at = spare_name(kept, "part"), F.monotonically_increasing_id()
    sizes = checkpointed(kept.groupBy(F.spark_partition_id().alias(part)).agg(F.count("*").alias("size")))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    begin = spare_name(kept, "begin")
    starts = sizes.select(part, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(begin))
    placed = kept.withColumn(column, at.bitwiseAND(F.lit((1 << ROW_BITS) - 1))).withColumn(part, F.spark_partition_id())
    found = placed.join(F.broadcast(starts), part).withColumn(column, F.col(column) + F.col(begin))
    return found.drop(part, begin), sizes.agg(F.sum("size")).first()[0] or 0


def sharded(rows: DataFrame, order: Sequence[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shards differ by one row at most.  The result depends on the rows, ``order``
    and ``seed`` alone, not on files or partitions, if ``order`` tells different
    rows apart.  Nulls sort first; repeated rows get a slot each.  Columns named
    ``shard`` or ``slot`` are replaced, all others kept; an empty table stays empty.
    """
    place = spare_name(rows, "place")
    found, n = numbered(rows, order, place)
    found = found.withColumn(place, permuted(F.col(place), n, seed))
    return found.withColumns({
        "shard": F.pmod(place, F.lit(shards)).cast("int"), "slot": _div(F.col(place), shards)}).drop(place)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
