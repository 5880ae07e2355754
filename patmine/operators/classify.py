"""Bag-of-words logistic classifier: split, count vectors, fit, predict, score.

The objective is the classic one of a per-row logistic loss summed over the
training rows plus ``0.5 * ||w||^2`` (C = 1), intercept unpenalised, counts
not scaled.  Spark ML minimises the *mean* loss plus ``regParam/2 * ||w||^2``,
so ``regParam = 1 / n_train`` gives the same optimum; standardisation is off
so the penalty applies to the raw counts.
"""

from __future__ import annotations

import functools
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.operators.labels import binary_metrics

# A term: a maximal run of two or more Unicode letters, digits or '_' in the
# lower-cased text.
TERM = r"(?U)[\p{L}\p{N}_]{2,}"

# CountVectorizer caps the vocabulary at 2^18 terms by default; the
# classifier uses every term of the training rows.
NO_VOCABULARY_CAP = 2**31 - 1


TEST_SHARE = 0.2

ROWS_PER_TASK = 100_000
CHARACTERS_PER_TASK = 1 << 25
"""Text after which the training rows get another task, however few rows it is."""


def key_hash(seed: int = 42, key: str = "EPDocNumber"):
    """The first 8 hex digits of the MD5 of ``seed|key`` as a number."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}|"), F.col(key))), 1, 8), 16, 10).cast("long")


def split_test_flag(seed: int = 42, key: str = "EPDocNumber"):
    """True for about 20% of keys: their hash is below 0.2 * 2^32.

    Depends only on seed and key, so every copy of a publication lands on the
    same side whatever the row order or partitioning.
    """
    return key_hash(seed, key).cast("double") < F.lit(TEST_SHARE * 2**32)


def train_test_split(rows: DataFrame, seed: int = 42, key: str = "EPDocNumber") -> DataFrame:
    """Add ``is_test`` to every row."""
    return rows.withColumn("is_test", split_test_flag(seed, key))


def terms(text: str = "text"):
    """Terms of a text for counting: lower-cased word runs of length >= 2."""
    return F.coalesce(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM), 0), F.array().cast("array<string>"))


def term_counts(split_rows: DataFrame, text: str = "text", key: str = "EPDocNumber") -> DataFrame:
    """Long-form term counts over the training vocabulary: key, is_test, term, n.

    Rows are taken once per (key, is_test); terms that occur in no training
    row are left out.
    """
    once = split_rows.groupBy(key, "is_test").agg(F.max(text).alias(text))
    counted = once.select(key, "is_test", F.explode(terms(text)).alias("term")).groupBy(key, "is_test", "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    vocabulary = counted.where(~F.col("is_test")).select("term").distinct()
    return counted.join(vocabulary, "term", "left_semi").select(key, "is_test", "term", F.col("n").cast("long"))


def pipeline(n_train: int, text: str = "text", max_iter: int = 10_000, tol: float = 1e-10) -> Pipeline:
    """Count vectors over the training vocabulary, then L2 logistic regression (C = 1)."""
    vectorizer = CountVectorizer(inputCol="_terms", outputCol="features", vocabSize=NO_VOCABULARY_CAP, minDF=1.0, minTF=1.0)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )
    return Pipeline(stages=[vectorizer, model])


def with_terms(rows: DataFrame, text: str = "text") -> DataFrame:
    return rows.withColumn("_terms", terms(text))


@dataclass
class FitResult:
    """A fitted model with its training size and time."""

    model: PipelineModel
    n_train: int
    seconds: float
    extra: dict = field(default_factory=dict)


def training_tasks(n_rows: int, n_characters: int) -> int:
    """Tasks for each pass over the training rows.

    Every optimizer iteration is one pass.  Few tasks keep small, hand-labelled sets
    from paying for near-empty ones on each of hundreds of iterations; more text gets
    more tasks, so that none has to read and hold more than its share.
    """
    return max(1, math.ceil(n_rows / ROWS_PER_TASK), math.ceil(n_characters / CHARACTERS_PER_TASK))


def fit(train_rows: DataFrame, model_dir: str, text: str = "text", tol: float = 1e-9, max_iter: int = 10_000) -> FitResult:
    """Fit the classifier on labelled rows (``label`` 0/1, ``text``) and save it to ``model_dir``.

    The returned model is the saved one read back: it carries no training
    summary, which holds the session and cannot be shipped to executors.
    ``tol`` bounds the relative change of the objective at convergence.
    """
    staged = with_terms(train_rows, text).select("_terms", F.col("label").cast("double").alias("label"))
    n, characters = train_rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    tasks = training_tasks(n, characters)
    staged = staged.repartition(tasks).cache()
    started = time.monotonic()
    fitted = pipeline(n, text, max_iter=max_iter, tol=tol).fit(staged)
    seconds = time.monotonic() - started
    iterations = fitted.stages[-1].summary.totalIterations if fitted.stages[-1].hasSummary else None
    staged.unpersist()
    fitted.write().save(model_dir)
    return FitResult(PipelineModel.load(model_dir), n, seconds, {"iterations": iterations, "path": model_dir, "tasks": tasks})


def weights(result: FitResult) -> DataFrame:
    """One row per vocabulary term with its weight, plus the intercept."""
    vectorizer, lr = result.model.stages
    spark = SparkSession.getActiveSession()
    coef = lr.coefficients.toArray().tolist()
    rows = list(zip(vectorizer.vocabulary, coef)) + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def predict(result: FitResult, rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``probability`` of class 1 and ``prediction`` (probability >= 0.5)."""
    staged = with_terms(rows, text)
    scored = result.model.transform(staged)
    prob = vector_to_array("probability")[1]
    return scored.withColumn("_p", prob).drop("_terms", "features", "rawPrediction", "probability", "prediction").withColumnRenamed(
        "_p", "probability"
    ).withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def evaluate(result: FitResult, test_rows: DataFrame, text: str = "text") -> DataFrame:
    """Hold-out metrics of class 1 on ``test_rows``."""
    return binary_metrics(predict(result, test_rows, text))


def score_from(train: DataFrame, rows: DataFrame, model_dir: str, text: str = "text", tol: float = 1e-8) -> DataFrame:
    """Add ``probability`` of class 1 to ``rows`` from a model of the training rows.

    If those hold a single class it has probability 1; without any the probability
    is null.
    """
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(classes) < 2:
        return rows.withColumn("probability", F.lit(float(classes[0]) if classes else None).cast("double"))
    return predict(fit(train, model_dir, text, tol=tol), rows, text).drop("prediction")


def cross_score(rows: DataFrame, model_dir: str, folds: int = 5, text: str = "text", tol: float = 1e-8) -> DataFrame:
    """Add ``probability`` of class 1 from a model that saw no row of the same ``fold``.

    ``rows`` have ``fold`` (0 to ``folds`` - 1), ``label`` and a text.  Each fold is
    scored by a model of its own, trained on all others (see :func:`score_from`);
    vocabulary and penalty come from those rows too.  The fits run side by side.
    """

    def scored(fold: int) -> DataFrame:
        own = F.col("fold") == fold
        return score_from(rows.where(~own), rows.where(own), f"{model_dir}/fold_{fold}", text, tol)

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return functools.reduce(DataFrame.unionByName, pool.map(scored, range(folds)))
