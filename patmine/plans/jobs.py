"""Named jobs with input and output paths, formats and save modes.

Each job reads its inputs with declared schemas, runs one Spark plan and
writes its table.  The only actions are the writes; counts are gathered with
``observe`` while the write runs, so they cost no extra pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patmine import schemas
from patmine.operators import bibliography, corpus, labels, proximity, sections
from patmine.operators.patterns import Pattern, check_patterns
from patmine.sources import delimited, xml

log = logging.getLogger(__name__)


def read_sections(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Section rows from a Parquet table, a tab-separated dump (``tsv``) or delimited text."""
    if fmt == "tsv":
        return delimited.read_sections_tsv(spark, path)
    if fmt == "delimited":
        return delimited.read_delimited(spark, path, schemas.SECTIONS)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string") for c in schemas.SECTION_COLUMNS])


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Search responses: a table of saved rows, or a folder of raw XML files (``xml``)."""
    if fmt == "xml":
        return xml.read_response_files(spark, path)
    return spark.read.format(fmt).load(path)


def assemble_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet",
                 output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Section dump -> patent text table (one English row per publication)."""
    obs = Observation("assemble")
    rows = read_sections(spark, input_path, input_format).observe(obs, F.count(F.lit(1)).alias("section_rows"))
    delimited.write_table(sections.assemble_patents(rows), output_path, output_format, mode)
    return dict(obs.get)


def _counted_records(responses: DataFrame) -> tuple[DataFrame, Callable[[], dict]]:
    """Parsed records, and a function that reports, after the write, how many there were and how many were cut off."""
    begun, found = Observation("record_starts"), Observation("records")
    bodies = responses.select("body").observe(begun, F.sum(xml.record_starts("body")).alias("starts"))
    parsed = xml.parse_records(xml.cut_records(bodies, keep=())).observe(
        found,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("doc._corrupt_record").isNotNull()).alias("corrupt_records"),
    )
    return parsed, lambda: {**found.get, "cut_off_records": (begun.get["starts"] or 0) - found.get["records"]}


def flatten_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet",
                output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Saved responses -> bibliography table; reports complete, corrupt and cut-off records."""
    parsed, report = _counted_records(read_responses(spark, input_path, input_format))
    out = bibliography.flatten_records(parsed)
    delimited.write_table(out, output_path, output_format, mode)
    metrics = report()
    log.info("flattened bibliography: %s", metrics)
    return metrics


def scan_records_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet",
                     output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Saved responses -> one nested row per record start; reports how many are whole, malformed and cut off."""
    obs = Observation("scan")
    found = bibliography.scan_records(read_responses(spark, input_path, input_format))
    counts = [F.count_if(F.col("status") == status).alias(status.replace(" ", "_")) for status in ("ok", "malformed", "cut off")]
    delimited.write_table(found.observe(obs, *counts), output_path, output_format, mode)
    log.info("record starts by status: %s", obs.get)
    return dict(obs.get)


def merge_harvests_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet",
                       output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Saved responses of repeated harvests -> one current bibliography row per publication."""
    obs = Observation("merge")
    merged = bibliography.merge_harvests(read_responses(spark, input_path, input_format)).observe(obs, F.count(F.lit(1)).alias("publications"))
    delimited.write_table(merged, output_path, output_format, mode)
    return dict(obs.get)


def enrich_job(spark: SparkSession, patents_path: str, bibliography_path: str, output_path: str,
               input_format: str = "parquet", output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Patent text + bibliography -> corpus table with CPC codes."""
    obs = Observation("enrich")
    patents = delimited.read_table(spark, patents_path, input_format, schemas.PATENT_TEXT if input_format == "delimited" else None)
    biblio = delimited.read_table(spark, bibliography_path, input_format)
    out = corpus.enrich_patents(patents, biblio).observe(obs, F.count(F.lit(1)).alias("corpus_rows"))
    delimited.write_table(out, output_path, output_format, mode)
    return dict(obs.get)


def build_corpus_frame(section_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Assembly, flattening and enrichment as one plan."""
    patents = sections.assemble_patents(section_rows)
    return corpus.enrich_patents(patents, bibliography.flatten_bibliography(responses))


def build_corpus_job(spark: SparkSession, sections_path: str, responses_path: str, output_path: str,
                     sections_format: str = "parquet", responses_format: str = "parquet",
                     output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Raw section dump and saved responses -> written corpus, in one job.

    Reports section rows, complete, corrupt and cut-off records, and corpus rows.
    """
    section_obs = Observation("corpus_sections")
    out_obs = Observation("corpus_rows")
    rows = read_sections(spark, sections_path, sections_format).observe(section_obs, F.count(F.lit(1)).alias("section_rows"))
    parsed, record_report = _counted_records(read_responses(spark, responses_path, responses_format))
    out = corpus.enrich_patents(sections.assemble_patents(rows), bibliography.flatten_records(parsed))
    out = out.observe(out_obs, F.count(F.lit(1)).alias("corpus_rows"))
    delimited.write_table(out, output_path, output_format, mode)
    report = {**section_obs.get, **record_report(), **out_obs.get}
    log.info("built corpus: %s", report)
    return report


def mine_job(spark: SparkSession, corpus_path: str, output_path: str, patterns: list[Pattern],
             input_format: str = "parquet", output_format: str = "parquet", mode: str = "overwrite",
             bibliography_path: str | None = None) -> dict:
    """Corpus -> findings table.  The pattern list is checked before any read.

    With ``bibliography_path`` the input is patent text, and the corpus is never
    built: each publication is mined once, and its findings are repeated for every
    bibliography row that carries its number.
    """
    check_patterns(patterns)
    obs = Observation("mine")
    rows = delimited.read_table(spark, corpus_path, input_format, schemas.CORPUS if input_format == "delimited" else None)
    if bibliography_path is None:
        found = proximity.findings(rows, patterns)
    else:
        once = proximity.findings(rows, patterns, keys=("EPDocNumber", "Abstr", "Entity", "IDNumber"))
        found = corpus.repeat_per_match(once, delimited.read_table(spark, bibliography_path, input_format)).drop("Entity", "IDNumber")
    out = found.observe(obs, F.count(F.lit(1)).alias("findings_rows"))
    if output_format == "delimited":
        from patmine.sources.export import jsonify_columns

        out = out.select(*jsonify_columns(out))
    delimited.write_table(out, output_path, output_format, mode)
    return dict(obs.get)


def training_set_job(spark: SparkSession, corpus_path: str, labels_path: str, output_path: str,
                     input_format: str = "parquet", labels_format: str = "parquet",
                     output_format: str = "parquet", mode: str = "overwrite") -> dict:
    """Corpus + hand labels -> training set (EPDocNumber, Descr, greenPlastic)."""
    obs = Observation("training")
    corpus_rows = delimited.read_table(spark, corpus_path, input_format, schemas.CORPUS if input_format == "delimited" else None)
    label_rows = delimited.read_table(spark, labels_path, labels_format, schemas.LABELS if labels_format == "delimited" else None)
    out = labels.training_set(corpus_rows, label_rows.select("EPDocNumber", "greenPlastic")).observe(
        obs, F.count(F.lit(1)).alias("training_rows")
    )
    delimited.write_table(out, output_path, output_format, mode)
    return dict(obs.get)
