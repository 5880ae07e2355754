"""Structured Streaming jobs over folders where new files land.

Every job reads its source with a declared schema and keeps its progress in
a checkpoint folder, so a stopped job restarts where it left off.

* ``assemble``: each micro-batch of section rows is merged into the
  patent text table (:mod:`patmine.plans.incremental`).  The merge
  keeps the greatest version per section, so a micro-batch replayed after a
  failure changes nothing.
* ``mine``: as ``assemble``, and re-mines the publications each micro-batch
  touches, replacing their findings rows in the order of the batches.
* ``flatten``: stateless flattening into a Parquet sink, whose commit log
  makes each input row's output appear exactly once across restarts; the
  numbers of records begun, complete and corrupt per micro-batch are observed.
* ``quarter_counts``: distinct publications per quarter carrying a default
  CPC code, with deduplication and counts held in the state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patmine import paths, schemas
from patmine.functions.cpc import DEFAULT_CODES, has_any_code, parse_compact_date
from patmine.operators import bibliography
from patmine.operators.patterns import Pattern
from patmine.plans import incremental
from patmine.sources import xml


def _source(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _start(df: DataFrame, checkpoint: str, available_now: bool, **kw) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in kw.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def assemble(spark: SparkSession, source: str, table_dir: str, checkpoint: str, available_now: bool = True,
             max_files: int | None = None) -> StreamingQuery:
    """Keep the patent text table at ``table_dir`` current as section files land in ``source``."""
    rows = _source(spark, source, schemas.SECTIONS, max_files=max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_sections(batch.sparkSession, batch, table_dir)

    return _start(rows, checkpoint, available_now, foreachBatch=merge)


def mine(spark: SparkSession, source: str, table_dir: str, checkpoint: str, patterns: list[Pattern],
         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep findings current as section files land; changed publications are re-mined."""
    rows = _source(spark, source, schemas.SECTIONS, max_files=max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_findings(batch.sparkSession, batch, table_dir, patterns)

    return _start(rows, checkpoint, available_now, foreachBatch=merge)


def flatten(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
            max_files: int | None = None) -> StreamingQuery:
    """Append bibliography rows for response rows landing in ``source`` (exactly once)."""
    responses = _source(spark, source, schemas.SEARCH_RESPONSES, max_files=max_files)
    bodies = responses.select("body").observe("record_starts", F.sum(xml.record_starts("body")).alias("starts"))
    parsed = xml.parse_records(xml.cut_records(bodies, keep=())).observe(
        "records",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("doc._corrupt_record").isNotNull()).alias("corrupt_records"),
    )
    out = bibliography.flatten_records(parsed)
    return _start(out, checkpoint, available_now, format="parquet", outputMode="append", option=("path", output))


def quarter_counts(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                   max_files: int | None = None, codes=DEFAULT_CODES, start: str = "2013-01-01",
                   end: str = "2020-12-31") -> StreamingQuery:
    """Maintain distinct matching publications per quarter.

    Deduplication of (quarter, publication) and the counts live in the state
    store.  The count table holds one row per quarter of the date span (32 for
    2013-2020), so each micro-batch merges the updated quarters into the
    previous version on the driver and writes the whole table as a new version
    folder named after the batch.  Nothing is overwritten: a micro-batch replayed
    after a failure finds its version and stops, or writes it anew if the first
    attempt did not end.
    """
    responses = _source(spark, source, schemas.SEARCH_RESPONSES, max_files=max_files)
    rows = bibliography.flatten_bibliography(responses)
    date = parse_compact_date("publ_document_date")
    hits = rows.where(has_any_code("cpc", codes) & date.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    pubs = hits.select(F.trunc(date, "quarter").alias("quarter_start"), "publ_document_number").dropDuplicates(
        ["quarter_start", "publ_document_number"]
    )
    counts = pubs.groupBy("quarter_start").agg(F.count(F.lit(1)).alias("n"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        versions = _versions(s, output)
        if batch_id in versions:
            return
        earlier = [v for v in versions if v < batch_id]
        current = {}
        if earlier:
            current = {r["quarter_start"]: r["n"] for r in s.read.parquet(versions[max(earlier)]).collect()}
        current.update({r["quarter_start"]: r["n"] for r in batch.select("quarter_start", F.col("n").cast("long")).collect()})
        table = s.createDataFrame(sorted(current.items()), "quarter_start date, n long")
        table.write.parquet(f"{output}/{batch_id}.{uuid.uuid4().hex}")

    return _start(counts, checkpoint, available_now, outputMode="update", foreachBatch=merge)


def _versions(spark: SparkSession, output: str) -> dict[int, str]:
    """Folder of each completely written version of a quarter table."""
    return {int(path.rsplit("/", 1)[-1].split(".")[0]): path for path in paths.written(spark, output)}


def quarter_table(spark: SparkSession, output: str, first_year: int = 2013, last_year: int = 2020) -> DataFrame:
    """Zero-filled quarter counts from the maintained table."""
    quarters = bibliography.quarters(spark, first_year, last_year)
    versions = _versions(spark, output)
    if versions:
        counts = spark.read.parquet(versions[max(versions)])
    else:
        counts = spark.createDataFrame([], "quarter_start date, n long")
    return quarters.join(counts, "quarter_start", "left").select(
        "quarter_start", "quarter_end", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
