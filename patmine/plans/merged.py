"""Tables that grow by batches and cost as much to read as what they hold.

A table is a folder of parts, each named for the batches it covers.  A batch is
written as a part of its own.  When enough parts of one size have gathered they
are merged into one, which covers their batches and drops what newer rows
replace; a row is thus rewritten a few times at most, and readers meet few parts.

A part counts only once its write has come to its end, and no part is changed
afterwards.  So a crash at any point leaves the table as it was before or after
the step, and readers never see half of one.  Parts that others cover are left in
place; :func:`replaced_parts` lists them for clean-up when no reader needs them.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patmine import paths

MERGED_AT_ONCE = 8
"""Parts of one size that are merged into the next."""


@dataclass(frozen=True)
class Part:
    """A folder with the rows of batches ``first`` to ``last``."""

    first: int
    last: int
    path: str

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


def _all_parts(spark: SparkSession, table_dir: str) -> list[Part]:
    names = [(p.rsplit("/", 1)[-1].split(".")[0].split("-"), p) for p in paths.written(spark, table_dir)]
    return [Part(int(first), int(last), path) for (first, last), path in names]


def current_parts(spark: SparkSession, table_dir: str) -> list[Part]:
    """The parts that hold the table now: the widest ones, in the order of their batches."""
    chosen: list[Part] = []
    for part in sorted(_all_parts(spark, table_dir), key=lambda p: (-p.batches, p.path)):
        if not any(c.first <= part.first and part.last <= c.last for c in chosen):
            chosen.append(part)
    return sorted(chosen, key=lambda p: p.first)


def replaced_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of complete parts that a wider part covers."""
    current = {p.path for p in current_parts(spark, table_dir)}
    return [p.path for p in _all_parts(spark, table_dir) if p.path not in current]


def _rows(spark: SparkSession, parts: list[Part], schema: StructType) -> DataFrame:
    """Rows of some parts.  The schema is needed where a batch without rows has left no file."""
    return functools.reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p.path) for p in parts]) if parts else (
        spark.createDataFrame([], schema))


def read(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows of the current parts, replaced ones among them."""
    return _rows(spark, current_parts(spark, table_dir), schema)


def next_batch(spark: SparkSession, table_dir: str) -> int:
    return max((p.last for p in _all_parts(spark, table_dir)), default=-1) + 1


def append(rows: DataFrame, table_dir: str, latest: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()) -> int:
    """Write ``rows`` as the next batch and return its number.

    ``latest`` keeps, of the rows of several batches, those that count.
    """
    spark = rows.sparkSession
    batch = next_batch(spark, table_dir)

    def write(df: DataFrame, first: int, last: int) -> None:
        df.write.partitionBy(*partition_by).parquet(f"{table_dir}/{first:09d}-{last:09d}.{uuid.uuid4().hex}")

    write(rows, batch, batch)
    while True:
        parts = current_parts(spark, table_dir)[-MERGED_AT_ONCE:]
        if len(parts) < MERGED_AT_ONCE or len({p.batches for p in parts}) > 1:
            return batch
        write(latest(_rows(spark, parts, rows.schema)), parts[0].first, parts[-1].last)
