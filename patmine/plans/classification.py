"""Classifier queries: prepared text, split, count vectors, fit, predict, trials.

Training only needs labelled publications, so section rows and bibliography
rows are semi-joined with the label keys before assembly: the corpus is
built for the labelled share of the dump only.  The label keys are small and
Spark's adaptive execution broadcasts them when their measured size allows.

The normalised training text is written once under the shared directory and
reloaded by every variant and trial.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine import __version__, paths
from patmine.operators import classify, corpus, keywords, labels, sections
from patmine.operators.bibliography import flatten_bibliography
from patmine.sources import tables

log = logging.getLogger(__name__)

VARIANTS = {"stopwords": "WOstopwords", "lemmas": "lemmzd"}

# Optimizer tolerances (relative change of the objective).  Weights and
# probabilities compared with an exact solution need 1e-10 (weights within
# 1e-3 relative or 1e-4 absolute) or 1e-8 (probabilities within 0.02).  Hold-out
# metrics only need predicted classes: at 1e-6 no test prediction changed
# against 1e-10 on any of the measured splits, at half the iterations.
WEIGHTS_TOL = 1e-10
SCORES_TOL = 1e-8
METRICS_TOL = 1e-6


INPUTS = ("patent_sections", "search_responses", "patent_labels", "lemma_forms")


def _root_tag(spark: SparkSession, root: str) -> str:
    """Folder name for the present input files (names, sizes, times) and the library version."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [paths.table_path(root, name) for name in INPUTS])
    state = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(f"{root}|{state}|{__version__}".encode("utf-8")).hexdigest()[:12]


def labelled_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows (patent text + cpc) of labelled publications only."""
    keys = tables.patent_labels(spark, root).select("EPDocNumber").distinct()
    section_rows = labels.labelled_sections(tables.patent_sections(spark, root), tables.patent_labels(spark, root))
    biblio = flatten_bibliography(tables.search_responses(spark, root))
    biblio = biblio.join(keys, biblio["publ_document_number"] == keys["EPDocNumber"], "left_semi")
    return corpus.enrich_patents(sections.assemble_patents(section_rows), biblio)


def labelled_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training-set rows (EPDocNumber, Descr, greenPlastic) built for labelled publications only."""
    return labels.training_set(labelled_corpus(spark, root), tables.patent_labels(spark, root))


def usable_rows(training: DataFrame) -> DataFrame:
    """Rows whose cleaned label is exactly '0' or '1'."""
    return training.where(F.col("greenPlastic").isin("0", "1"))


def prepare_text(training: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add the two text variants: WOstopwords and lemmzd."""
    with_keywords = keywords.remove_stopwords(training, "Descr", "WOstopwords")
    return keywords.lemmatize(with_keywords, lemmas, "WOstopwords", "lemmzd")


def prepared_text(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Normalised training text, written once and reloaded afterwards.

    Columns: EPDocNumber, Descr, greenPlastic, WOstopwords, lemmzd.  The text is
    kept below ``folder`` (by default the shared folder, where later sessions find
    it too), apart for each state of the input files.  A write that did not end is passed over.
    """
    base = f"{folder}/{_root_tag(spark, root)}" if folder else paths.kept_dir(spark, "prepared_text", _root_tag(spark, root))
    found = paths.written(spark, base)
    if not found:
        rows = prepare_text(usable_rows(labelled_training_rows(spark, root)), tables.lemma_forms(spark, root))
        found = [f"{base}/{uuid.uuid4().hex}"]
        rows.select("EPDocNumber", "Descr", "greenPlastic", "WOstopwords", "lemmzd").write.parquet(found[0])
    return spark.read.parquet(found[0])


def persist_prepared_text(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The prepared training text as written (four columns); later calls reload it."""
    return prepared_text(spark, root, folder).select("Descr", "greenPlastic", "WOstopwords", "lemmzd")


def _split(prepared: DataFrame, seed: int, with_text_only: bool = False) -> DataFrame:
    """Split prepared rows; ``with_text_only`` drops rows whose description is null."""
    rows = prepared.where(F.col("Descr").isNotNull()) if with_text_only else prepared
    return classify.train_test_split(rows.withColumn("label", F.col("greenPlastic").cast("int")), seed)


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labelled training rows with an is_test flag from the MD5 of seed and publication."""
    rows = usable_rows(labelled_training_rows(spark, root)).withColumn("label", F.col("greenPlastic").cast("int"))
    return classify.train_test_split(rows, seed).select("EPDocNumber", "Descr", "label", "is_test")


def count_vectorize(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Term counts of training and test rows over the vocabulary of the training rows."""
    split = _split(prepared_text(spark, root), seed).withColumnRenamed("WOstopwords", "text")
    return classify.term_counts(split, "text")


def _model_dir(spark: SparkSession, root: str, name: str, stable: bool = False) -> str:
    """Where a fitted model is saved: a stable folder for fits reused later, else a new one."""
    if stable:
        return paths.kept_dir(spark, "models", _root_tag(spark, root), name)
    return paths.fresh_dir(spark, "models", _root_tag(spark, root), name)


def _fit_variant(split: DataFrame, text: str, model_dir: str, tol: float = 1e-9, reuse: bool = False) -> classify.FitResult:
    """Fit on the training side; with ``reuse``, load the model saved by an identical earlier fit."""
    train = split.where(~F.col("is_test")).select(F.col(text).alias("text"), "label")
    if not reuse:
        return classify.fit(train, model_dir, "text", tol=tol)
    spark = split.sparkSession
    if found := paths.written(spark, model_dir, "done/_SUCCESS"):
        return classify.FitResult(PipelineModel.load(f"{found[0]}/model"), train.count(), 0.0, {"path": found[0], "reused": True})
    attempt = f"{model_dir}/{uuid.uuid4().hex}"
    result = classify.fit(train, f"{attempt}/model", "text", tol=tol)
    spark.range(1).write.parquet(f"{attempt}/done")
    return result


def fit_logistic(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Weights of the L2 logistic regression (C = 1) fitted on the training side."""
    split = _split(prepared_text(spark, root), seed)
    return classify.weights(_fit_variant(split, "WOstopwords", _model_dir(spark, root, f"fit_{seed}", stable=True), tol=WEIGHTS_TOL, reuse=True))


def predict_labels(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Probability and predicted class of every held-out row, from fit_logistic's model."""
    split = _split(prepared_text(spark, root), seed)
    result = _fit_variant(split, "WOstopwords", _model_dir(spark, root, f"fit_{seed}", stable=True), tol=WEIGHTS_TOL, reuse=True)
    test = split.where(F.col("is_test")).select("EPDocNumber", "label", F.col("WOstopwords").alias("text"))
    return classify.predict(result, test, "text").select(
        "EPDocNumber", F.col("label").cast("int"), "probability", F.col("prediction").cast("int")
    )


def find_label_errors(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Every labelled publication scored by a classifier that never saw it.

    Columns: EPDocNumber, label, fold, probability of class 1 and suspect (the
    label differs from the predicted class).
    """
    ok = labels.validate_labels(tables.patent_labels(spark, root)).where(F.col("status") == "ok").select("EPDocNumber", "label")
    once = prepared_text(spark, root).where(F.col("Descr").isNotNull()).groupBy("EPDocNumber").agg(F.max("WOstopwords").alias("text"))
    path = paths.fresh_dir(spark, "labelled_once")
    once.join(ok, "EPDocNumber").withColumn("fold", (classify.key_hash(seed) % folds).cast("int")).write.parquet(path)
    scored = classify.cross_score(spark.read.parquet(path), _model_dir(spark, root, "cross"), folds, tol=SCORES_TOL)
    predicted = (F.col("probability") >= 0.5).cast("int")
    return scored.select("EPDocNumber", "label", "fold", "probability", (F.col("label") != predicted).alias("suspect"))


def _trial(split: DataFrame, variant: str, model_dir: str, tol: float) -> dict:
    text = VARIANTS[variant]
    started = time.monotonic()
    result = _fit_variant(split, text, model_dir, tol)
    test = split.where(F.col("is_test")).select(F.col(text).alias("text"), "label")
    metrics = classify.evaluate(result, test, "text").first().asDict()
    return {
        "variant": variant, "n_train": result.n_train, "n_test": int(metrics["n"]),
        "accuracy": metrics["accuracy"], "precision": metrics["precision"],
        "recall": metrics["recall"], "f1": metrics["f1"],
        "fit_seconds": result.seconds, "seconds": time.monotonic() - started,
    }


def _run_trials(specs: list[tuple]) -> list[dict]:
    """Run independent trials as concurrent Spark jobs.

    Each optimizer iteration is a small job; running the fits side by side
    keeps the cluster busy instead of waiting on one fit at a time.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        return list(pool.map(lambda spec: _trial(*spec), specs))


def classify_patents(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Hold-out metrics per text variant, both on the same split; models are saved."""
    split = _split(prepared_text(spark, root), seed, with_text_only=True).cache()
    rows = _run_trials([(split, variant, _model_dir(spark, root, variant), METRICS_TOL) for variant in VARIANTS])
    for r in rows:
        log.info("variant %s trained in %.2f s: %s", r["variant"], r["fit_seconds"], r)
    split.unpersist()
    _record_trials(spark, root, "classify", [dict(r, seed=seed) for r in rows])
    return spark.createDataFrame(
        [(r["variant"], r["n_train"], r["n_test"], r["accuracy"], r["precision"], r["recall"], r["f1"]) for r in rows],
        "variant string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double",
    )


def _record_trials(spark: SparkSession, root: str, name: str, rows: list[dict]) -> None:
    """Write per-trial seed, metrics and time next to the models."""
    df = spark.createDataFrame(
        [(r["variant"], r["seed"], r["n_train"], r["n_test"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["seconds"]) for r in rows],
        "variant string, seed int, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, seconds double",
    )
    df.write.parquet(paths.fresh_dir(spark, "trials", _root_tag(spark, root), name))


def compare_trials(spark: SparkSession, root: str, seeds=(1, 2, 3, 4, 5)) -> DataFrame:
    """Mean hold-out metrics per variant over several seeds; each seed's split is shared."""
    prepared = prepared_text(spark, root).cache()
    specs = [
        (_split(prepared, seed, with_text_only=True), variant, _model_dir(spark, root, f"trial_{seed}_{variant}"), METRICS_TOL)
        for seed in seeds for variant in VARIANTS
    ]
    seeds_of = [seed for seed in seeds for _ in VARIANTS]
    rows = [dict(r, seed=seed) for r, seed in zip(_run_trials(specs), seeds_of)]
    prepared.unpersist()
    _record_trials(spark, root, "compare", rows)
    trials = spark.createDataFrame(
        [(r["variant"], r["accuracy"], r["precision"], r["recall"], r["f1"]) for r in rows],
        "variant string, accuracy double, precision double, recall double, f1 double",
    )
    return trials.groupBy("variant").agg(
        F.count(F.lit(1)).cast("int").alias("trials"),
        F.avg("accuracy").alias("accuracy"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
    )


def score_unlabelled_patents(spark: SparkSession, root: str) -> DataFrame:
    """Fit the stop-word variant on all usable labels and score unlabelled corpus publications."""
    from patmine.plans.queries import bibliography_rows, patents

    prepared = prepared_text(spark, root)
    train = prepared.select(F.col("WOstopwords").alias("text"), F.col("greenPlastic").cast("int").alias("label"))
    result = classify.fit(train, _model_dir(spark, root, "score_stopwords"), "text", tol=SCORES_TOL)
    raw_labels = tables.patent_labels(spark, root)
    usable_keys = raw_labels.where(labels.usable_label("greenPlastic").isNotNull()).select("EPDocNumber").distinct()
    scored_rows = corpus.in_corpus(patents(spark, root), bibliography_rows(spark, root)).select("EPDocNumber", "Descr")
    scored_rows = scored_rows.join(usable_keys, "EPDocNumber", "left_anti")
    text = keywords.remove_stopwords(scored_rows, "Descr", "text")
    out = classify.predict(result, text, "text").select(
        "EPDocNumber", "probability", F.col("prediction").cast("int")
    )
    path = paths.fresh_dir(spark, "scored", _root_tag(spark, root))
    out.write.parquet(path)
    return spark.read.parquet(path)
