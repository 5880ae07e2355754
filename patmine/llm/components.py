"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmine.llm.corpus import checkpointed


def _turned(links: DataFrame) -> DataFrame:
    """Each link once, from its greater end to its smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``root``, for links ``a``-``b`` of longs.

    Each step joins every node's neighbours to the least of them, first the
    greater neighbours and then the smaller ones.  Chains halve in length with
    each step, and no step gathers the neighbours of a node in one place: the
    least is found by a partial aggregate.  Rows with a null end are ignored.
    """
    stars = checkpointed(_turned(links.where("a is not null and b is not null")))
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = _turned(greater)
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        stars = checkpointed(_turned(smaller))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
