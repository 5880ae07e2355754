"""Readers for the project's Parquet tables, with their declared columns.

Selecting the declared columns right at the scan lets Catalyst prune every
other column from the Parquet read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine import schemas
from patmine.paths import table_path


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def patent_sections(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "patent_sections", schemas.SECTIONS)


def search_responses(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "search_responses", schemas.SEARCH_RESPONSES)


def patent_labels(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "patent_labels", schemas.LABELS)


def term_patterns(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "term_patterns", schemas.TERM_PATTERNS)


def lemma_forms(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "lemma_forms", schemas.LEMMA_FORMS)


def pdf_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "pdf_files")).select("path", "modificationTime", "length", "content")
