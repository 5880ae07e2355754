"""Incremental patent text: merge new section rows into an existing table.

The table has two merged tables (:mod:`patmine.plans.merged`):

* ``versions/`` -- the latest ``(Date, Detail)`` of every English title,
  abstract and description;
* ``findings/`` -- the findings of every publication, for tables that are mined.

The greatest version of each section wins, whatever the order of the batches, so
adding a batch again, or an older one later, changes nothing, and publications
never disappear.  Versions are stored by a hash of the publication: mining a
batch reads only the shares of the table that its publications lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine import schemas
from patmine.operators import proximity, sections
from patmine.operators.patterns import Pattern
from patmine.plans import merged

_PARTS = (sections.TITLE, sections.ABSTRACT, sections.DESCRIPTION)

SHARES = 64
"""Shares of the version table, by a hash of the publication."""


def _latest_versions(versions: DataFrame) -> DataFrame:
    """Greatest version of each section, laid out by share."""
    latest = versions.groupBy("share", "Entity", "EPNumber", "Section").agg(F.max("v").alias("v"))
    # Ranges keep the files few: a task writes neighbouring shares, and a large share has several tasks.
    return latest.repartitionByRange("share", "Entity", "EPNumber")


def _text_rows(rows: DataFrame, lang: str) -> DataFrame:
    """The section rows that patent text is made of."""
    return rows.where((F.col("Lang") == F.lit(lang)) & F.col("Section").isin(*_PARTS))


def section_versions(rows: DataFrame, lang: str = "en") -> DataFrame:
    """Latest (Date, Detail) per (Entity, EPNumber, Section) for the English parts."""
    wanted = _text_rows(rows, lang)
    share = F.pmod(F.xxhash64("Entity", "EPNumber"), F.lit(SHARES)).cast("int")
    return _latest_versions(wanted.select(share.alias("share"), "Entity", "EPNumber", "Section", F.struct("Date", "Detail").alias("v")))


def _pivot(state: DataFrame) -> DataFrame:
    def part(s):
        return F.max(F.when(F.col("Section") == F.lit(s), F.col("v"))).alias(s)

    return state.groupBy("Entity", "EPNumber").agg(*[part(s) for s in _PARTS])


def upsert_sections(spark: SparkSession, batch: DataFrame, table_dir: str, lang: str = "en") -> int:
    """Merge section rows into the patent text table at ``table_dir``; returns the number of the batch."""
    return merged.append(section_versions(batch.select(*schemas.SECTION_COLUMNS), lang), f"{table_dir}/versions", _latest_versions, ("share",))


def _assembled(versions: DataFrame, lang: str) -> DataFrame:
    return sections.assemble_from_versions(_pivot(versions), lang).select(*schemas.PATENT_TEXT_COLUMNS)


def patent_text(spark: SparkSession, table_dir: str, lang: str = "en") -> DataFrame:
    """The current patent text, assembled from the greatest version of each section."""
    return _assembled(merged.read(spark, f"{table_dir}/versions", schemas.SECTION_VERSIONS), lang)


def _latest_findings(rows: DataFrame) -> DataFrame:
    """The findings of the last batch that touched each publication."""
    columns = [c for c in rows.columns if c not in ("EPDocNumber", "batch")]
    latest = rows.groupBy("EPDocNumber").agg(F.max_by(F.struct(*columns, "batch"), "batch").alias("latest"))
    return latest.select("EPDocNumber", "latest.*")


def upsert_findings(spark: SparkSession, batch: DataFrame, table_dir: str, patterns: list[Pattern], lang: str = "en") -> None:
    """Merge section rows, then replace the findings of the publications whose text they touch.

    Claims and rows in other languages change no findings, so they cause no mining.
    """
    number = upsert_sections(spark, batch, table_dir, lang)
    keys = _text_rows(batch, lang).select("Entity", "EPNumber").distinct()
    share = F.pmod(F.xxhash64("Entity", "EPNumber"), F.lit(SHARES)).cast("int")
    shares = [r[0] for r in keys.select(share).distinct().collect()]
    touched = merged.read(spark, f"{table_dir}/versions", schemas.SECTION_VERSIONS).where(F.col("share").isin(shares)).join(keys, ["Entity", "EPNumber"], "left_semi")
    found = proximity.findings(_assembled(touched, lang), patterns).withColumn("batch", F.lit(number))
    merged.append(found, f"{table_dir}/findings", _latest_findings)


def findings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest findings of every publication."""
    return _latest_findings(merged.read(spark, f"{table_dir}/findings", schemas.FINDINGS_BY_BATCH)).drop("batch")
