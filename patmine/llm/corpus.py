"""The document table and small helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.paths import shared_dir, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every row; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def ascii_words(letters: bytes) -> Callable[[bytes], list[bytes]]:
    """Function that cuts UTF-8 text into lower-case words.

    Words are runs of the given ASCII ``letters`` and of all characters beyond
    ASCII; only A to Z change their case.
    """
    table = bytes(b if b >= 128 or b in letters else 32 for b in range(256)).translate(
        bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))
    return lambda text: text.translate(table).split()


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a
    lost executor costs a re-read and not the work before this point.

    The shuffle files of that work are deleted as soon as ``df`` is written.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting holds for plans made while it is on, so the plan is made anew.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def partitioned(df: DataFrame, parts: int, key: str) -> DataFrame:
    """``df``, checkpointed in ``parts`` by ``key``.  Later joins and groups by ``key`` do not move its rows again."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # checkpoints of adaptive plans do not know their partitioning
    try:
        return checkpointed(df.repartition(parts, key))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


SPREAD_KEYS = 10_000
"""No more keys than this can each hold more than one part in so many of all rows."""


def spread_join(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """Inner join of ``many`` with the single row that ``one`` has for each key.

    Rows of a frequent key are dealt over several tasks, and the row of ``one`` goes
    to each of them, so a key may hold any share of all rows.  ``many`` is read
    twice and should be checkpointed.
    """
    share, shares = spare_name(many, "share"), spare_name(many, "shares")
    least = many.count() / SPREAD_KEYS
    frequent = F.broadcast(many.groupBy(key).count().where(F.col("count") > least).select(
        key, F.ceil(F.col("count") / max(least, 1)).cast("int").alias(shares)))
    parts = F.coalesce(F.col(shares), F.lit(1))
    dealt = many.join(frequent, key, "left").withColumn(share, F.pmod(F.xxhash64(F.monotonically_increasing_id()), parts).cast("int"))
    copied = one.join(frequent, key, "left").withColumn(share, F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop(shares).join(copied.drop(shares), [key, share]).drop(share)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[dict[str, list]]:
    """Arrow batches as dictionaries of Python lists, a few rows at a time.

    Python workers serve one stage after the other, so what Arrow holds in reserve
    is given back at the end.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pydict()
    pa.default_memory_pool().release_unused()
