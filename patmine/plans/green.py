"""The whole way from raw tables to publications judged green or not."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine import paths
from patmine.operators import classify, keywords, labels
from patmine.operators.patterns import Pattern
from patmine.plans import jobs, queries
from patmine.plans.classification import METRICS_TOL
from patmine.sources import delimited

log = logging.getLogger(__name__)


def judged(corpus: DataFrame, findings: DataFrame, clean: DataFrame, training: DataFrame, model_dir: str) -> DataFrame:
    """Each publication of the corpus once, green by its clean label or else by the classifier.

    Columns: EPDocNumber, Date, Title, cpc (distinct codes), found_count, source
    ('label' or 'model'), probability (null for labels) and green.
    """
    codes = corpus.select("EPDocNumber", F.explode_outer("cpc").alias("code")).groupBy("EPDocNumber").agg(F.sort_array(F.collect_set("code")).alias("cpc"))
    # All corpus rows of a publication have the same text.
    once = corpus.groupBy("EPDocNumber").agg(F.max(F.struct("Date", "Title", "Descr")).alias("text")).select("EPDocNumber", "text.*")
    rows = keywords.remove_stopwords(once, "Descr", "text").select("EPDocNumber", "Date", "Title", F.coalesce("text", F.lit("")).alias("text"))
    scored = classify.score_from(training, rows, model_dir).drop("text")
    hits = findings.groupBy("EPDocNumber").agg(F.max("found_count").alias("found_count"))
    joined = scored.join(codes, "EPDocNumber").join(hits, "EPDocNumber").join(clean, "EPDocNumber", "left")
    by_label = F.col("label").isNotNull()
    return joined.select(
        "EPDocNumber", "Date", "Title", "cpc", "found_count", F.when(by_label, "label").otherwise("model").alias("source"),
        F.when(~by_label, F.col("probability")).alias("probability"),
        F.when(by_label, F.col("label") == 1).otherwise(F.col("probability") >= 0.5).alias("green"))


def find_green_job(spark: SparkSession, sections_path: str, responses_path: str, labels_path: str, output_path: str,
                   patterns: list[Pattern], input_format: str = "parquet", output_format: str = "parquet",
                   mode: str = "overwrite", seed: int = 42) -> dict:
    """Raw tables -> ``result`` below ``output_path``, with every table on the way beside it.

    Writes patent_text, bibliography, corpus, findings and training_set, and reports
    how well the classifier does on held-out rows.
    """
    at = lambda name: f"{output_path}/{name}"
    jobs.assemble_job(spark, sections_path, at("patent_text"), input_format, mode=mode)
    jobs.flatten_job(spark, responses_path, at("bibliography"), input_format, mode=mode)
    jobs.enrich_job(spark, at("patent_text"), at("bibliography"), at("corpus"), mode=mode)
    jobs.mine_job(spark, at("patent_text"), at("findings"), patterns, mode=mode, bibliography_path=at("bibliography"))
    jobs.training_set_job(spark, at("corpus"), labels_path, at("training_set"), labels_format=input_format, mode=mode)
    usable = spark.read.parquet(at("training_set")).where(F.col("greenPlastic").isin("0", "1") & F.col("Descr").isNotNull())
    training = keywords.remove_stopwords(usable, "Descr", "text").select("EPDocNumber", F.col("greenPlastic").cast("int").alias("label"), "text").cache()
    models = paths.fresh_dir(spark, "models", "green")
    split = classify.train_test_split(training, seed)
    held_out = classify.score_from(split.where(~F.col("is_test")), split.where("is_test"), f"{models}/held_out", tol=METRICS_TOL)
    report = labels.binary_metrics(held_out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))).first().asDict()
    log.info("classifier on held-out rows: %s", report)
    clean = labels.validate_labels(delimited.read_table(spark, labels_path, input_format)).where("status = 'ok'").select("EPDocNumber", "label")
    result = judged(spark.read.parquet(at("corpus")), spark.read.parquet(at("findings")), clean, training, f"{models}/all")
    delimited.write_table(result, at("result"), output_format, mode)
    training.unpersist()
    return report


def find_green_patents(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus publication judged green or not, from the raw tables in one job."""
    out = paths.fresh_dir(spark, "green_patents")
    find_green_job(spark, *(paths.table_path(root, name) for name in ("patent_sections", "search_responses", "patent_labels")),
                   out, queries.default_patterns(spark, root))
    return spark.read.parquet(f"{out}/result")
