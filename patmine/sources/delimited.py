"""Delimited text: the hand-off format between jobs, read and written losslessly.

The writer quotes what needs quoting, doubles quotes inside values, keeps
padding, writes null as an empty field and an empty string as ``""``; the
reader reverses exactly that, with values spanning lines.  Files written this
way re-read to the same strings, at the price that a file with quoted line
breaks cannot be split between tasks.

Section dumps are a second, simpler format: headerless tab-separated lines
taken literally, with no quoting at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patmine import schemas

SEPARATOR = "╬"  # the box-drawing character '╬', rare in patent text

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

# The reader sees an unquoted empty field as null and a quoted one as ''.  The
# null marker below only stands for "unquoted empty field" inside the reader.
_NULL_MARKER = "\u0000\u0001null\u0001\u0000"

_READ_OPTIONS = {
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",
}


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", sep: str = SEPARATOR) -> None:
    """Write ``df`` (string-convertible columns) as delimited text with a header."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str] | T.StructType, sep: str = SEPARATOR) -> DataFrame:
    """Read a folder tree of delimited files as exact string columns.

    ``columns`` names the header's columns (all strings) or gives a schema; no
    type is inferred, so '0930117' stays text.
    """
    schema = columns if isinstance(columns, T.StructType) else T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**_READ_OPTIONS).option("sep", sep).schema(schema).csv(path)


def write_sections_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write section rows as headerless tab-separated lines; null and '' both empty."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in schemas.SECTION_COLUMNS])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_sections_tsv(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Read headerless tab-separated section dumps, naming columns by position.

    Fields are taken literally (no quote or escape processing, no trimming)
    and an empty field reads as null.  Lines are split in the JVM, so no
    schema inference or Python worker is involved.
    """
    names = names or schemas.SECTION_COLUMNS
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    fields = F.split(F.col("value"), "\t", -1)
    return lines.select(*[F.nullif(F.try_element_at(fields, F.lit(i + 1)), F.lit("")).alias(n) for i, n in enumerate(names)])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", sep: str = SEPARATOR) -> None:
    """Write ``df`` in a chosen format and save mode.

    ``fmt`` is a Spark source name, or ``delimited`` for the lossless text
    hand-off.  Modes: overwrite, append, error (errorifexists) and ignore.
    """
    if fmt == "delimited":
        write_delimited(df, path, mode, sep)
    else:
        df.write.mode(mode).format(fmt).save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None, sep: str = SEPARATOR) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    if fmt == "delimited":
        if schema is None:
            raise ValueError("delimited tables need their column names or schema")
        return read_delimited(spark, path, schema, sep)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_labelled_text(spark: SparkSession, path: str, text: str = "Descr", label: str = "greenPlastic", sep: str = SEPARATOR) -> DataFrame:
    """Read a labelled text file with a header: every double quote removed from
    every cell, and the label as 0/1 when its trimmed rest is exactly '0' or
    '1', else null.  Columns: ``text`` and ``label`` (int).
    """
    raw = read_delimited(spark, path, [text, label], sep)
    no_quotes = [F.regexp_replace(F.col(c), '"', "").alias(c) for c in (text, label)]
    cleaned = raw.select(*no_quotes)
    value = F.regexp_replace(F.col(label), r"(?U)^\s+|\s+$", "")
    return cleaned.select(text, F.when(value.isin("0", "1"), value.cast("int")).alias("label"))
