"""Hand labels: cleaning, one label per publication, and review queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patmine.functions.text import trim_space
from patmine.operators.patterns import Pattern
from patmine.operators.proximity import sql_string


def clean_label(c="greenPlastic"):
    """Label text with double quotes removed and white space trimmed; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return trim_space(F.regexp_replace(col, '"', ""))


def usable_label(c="greenPlastic"):
    """The label as int when the cleaned text is exactly '0' or '1', else null."""
    cleaned = clean_label(c)
    return F.when(cleaned.isin("0", "1"), cleaned.cast("int"))


def validate_labels(labels: DataFrame) -> DataFrame:
    """One row per EPDocNumber: n_rows, label (when 'ok'), status ok/conflict/invalid."""
    value = usable_label("greenPlastic")
    per_key = labels.groupBy("EPDocNumber").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.bool_or(value == 0), F.lit(False)).alias("_has0"),
        F.coalesce(F.bool_or(value == 1), F.lit(False)).alias("_has1"),
    )
    status = (
        F.when(F.col("_has0") & F.col("_has1"), F.lit("conflict"))
        .when(F.col("_has0") | F.col("_has1"), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    label = F.when(status == "ok", F.when(F.col("_has1"), F.lit(1)).otherwise(F.lit(0)))
    return per_key.select("EPDocNumber", "n_rows", label.cast("int").alias("label"), status.alias("status"))


def labelled_sections(sections: DataFrame, labels: DataFrame) -> DataFrame:
    """Section rows of publications that have a label row: what later steps would drop is not assembled."""
    keys = labels.select("EPDocNumber").distinct()
    return sections.join(keys, F.concat(sections["Entity"], sections["EPNumber"]) == keys["EPDocNumber"], "left_semi")


def training_set(corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Corpus text joined with raw labels: EPDocNumber, Descr, greenPlastic (cleaned text).

    Every corpus row x label row pair is kept.  Keys compare as exact text.
    """
    joined = corpus.select("EPDocNumber", "Descr").join(labels, "EPDocNumber", "inner")
    return joined.select("EPDocNumber", "Descr", clean_label("greenPlastic").alias("greenPlastic"))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, tp, fp, fn, tn of class 1, with accuracy, precision, recall and F1.

    Every empty denominator gives 0.
    """
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.select(
        n.cast("long").alias("n"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"), tn.cast("long").alias("tn"),
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def rule_predictions(findings: DataFrame) -> DataFrame:
    """Per publication: prediction 1 when any of its findings rows has hits."""
    return findings.groupBy("EPDocNumber").agg(F.max((F.col("found_count") > 0).cast("int")).alias("prediction"))


def pattern_cover(mined: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """How each pattern finds labelled publications, and what no other pattern finds.

    ``mined`` has ``label`` and ``patterns_count_amount`` for each publication.  Per
    pattern: pattern_no (from 1, in order), terms, green and other (publications
    found with label 1 and 0), only_green and only_other (those that no other
    pattern finds), precision and recall.  An empty denominator gives 0.
    """
    found = F.filter(F.transform("patterns_count_amount", lambda n, i: F.when(n > 0, i)), lambda i: i.isNotNull())
    # Position -1 stands for all publications with label 1: the denominator of the recall.
    rows = mined.select("label", F.explode(F.concat(F.array(F.lit(-1)), found)).alias("i"), (F.size(found) == 1).alias("only"))
    count = lambda value, more=F.lit(True): F.count_if((F.col("label") == value) & more)
    counts = rows.groupBy("i").agg(count(1).alias("green"), count(0).alias("other"), count(1, F.col("only")).alias("only_green"),
                                   count(0, F.col("only")).alias("only_other"))
    names = ", ".join(f"struct({i}, array({', '.join(sql_string(t) for t in p.terms)}))" for i, p in enumerate(patterns))
    catalogue = mined.sparkSession.range(1).select(F.expr(f"inline(array({names})) AS (i, terms)"))
    positives = counts.where("i = -1").select(F.col("green").alias("_positives"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    ratio = lambda a, b: F.coalesce(F.try_divide(number(a).cast("double"), b.cast("double")), F.lit(0.0))
    return catalogue.join(counts, "i", "left").join(F.broadcast(positives), how="left").select(
        (F.col("i") + 1).alias("pattern_no"), "terms", *[number(c).alias(c) for c in ("green", "other", "only_green", "only_other")],
        ratio("green", number("green") + number("other")).alias("precision"), ratio("green", number("_positives")).alias("recall"))


def review_queue(validated: DataFrame, predictions: DataFrame) -> DataFrame:
    """Labels in conflict, or 'ok' labels that disagree with the rule's prediction."""
    joined = validated.join(predictions, "EPDocNumber", "left")
    keep = (F.col("status") == "conflict") | (
        (F.col("status") == "ok") & F.col("prediction").isNotNull() & (F.col("label") != F.col("prediction"))
    )
    return joined.where(keep).select(
        "EPDocNumber", "status", F.col("label").cast("int"), F.col("prediction").cast("int")
    )


def stratified_sample(candidates: DataFrame, per_stratum: int = 50, seed: int = 7) -> DataFrame:
    """A reproducible sample per hit stratum ('none', 'some', 'many').

    Order within a stratum is the MD5 of ``seed|EPDocNumber``; the limit is
    planned as a partial top-k before the shuffle.
    """
    stratum = (
        F.when(F.col("found_count") == 0, F.lit("none"))
        .when(F.col("found_count") <= 4, F.lit("some"))
        .otherwise(F.lit("many"))
    )
    key = F.md5(F.concat(F.lit(f"{seed}|"), F.col("EPDocNumber")))
    order = Window.partitionBy("stratum").orderBy("_key", "EPDocNumber")
    ranked = candidates.withColumn("stratum", stratum).withColumn("_key", key).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.where(F.col("rank") <= per_stratum).select(
        "stratum", F.col("rank").cast("int"), "EPDocNumber", F.col("found_count").cast("long")
    )


# Independent SQL (DuckDB dialect) for validate_labels.
LABEL_STATUS_SQL = """
WITH cleaned AS (
  SELECT EPDocNumber, regexp_replace(replace(greenPlastic, '"', ''), '^\\s+|\\s+$', '', 'g') AS v FROM patent_labels),
per_key AS (
  SELECT EPDocNumber, count(*) AS n_rows,
         coalesce(bool_or(v = '0'), false) AS has0, coalesce(bool_or(v = '1'), false) AS has1
  FROM cleaned GROUP BY EPDocNumber)
SELECT EPDocNumber, n_rows,
       CASE WHEN has0 AND NOT has1 THEN 0 WHEN has1 AND NOT has0 THEN 1 END AS label,
       CASE WHEN has0 AND has1 THEN 'conflict' WHEN has0 OR has1 THEN 'ok' ELSE 'invalid' END AS status
FROM per_key
"""
