"""Scoring with the stored metric definitions instead of the built-in rules.

A stored ``formula`` is a SQL expression over the columns of the dataset 360, a condition such as
``endorsed ? 100 : 40``, or the name of a built-in rule. Only columns, numbers, operators and the words below may
occur in it. A definition whose formula can't be evaluated is reported as unscored rather than guessed. Stored weights
replace the fixed weight of 20, and each metric is banded with its own stored thresholds such as ``">=95"``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trustmark.functions import score_band
from trustmark.operators.quality import metric_values

# Words that a formula may use besides column names.
FORMULA_WORDS = [
    "and", "between", "case", "coalesce", "else", "end", "false", "greatest", "if", "in", "is", "least", "not", "null",
    "nullif", "or", "round", "then", "true", "when",
]

# Built-in rules that a formula may name, with their place among the built-in metrics.
NAMED_RULES = {"bucket(alert_count_7d)": 1, "owner and steward present": 3}

_SYMBOLS = r"[\w\s.,()+\-*/%<>=!?:]+"
_CONDITION = r"([^?:]+)\?([^?:]+):([^?:]+)"
_THRESHOLD = r"^\s*(>=|<=|>|<|=)\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"


def meets(score: Column, threshold: Column) -> Column:
    """Whether a score satisfies a threshold text like ``>=95`` (null when unreadable)."""
    op = F.regexp_extract(threshold, _THRESHOLD, 1)
    bound = F.regexp_extract(threshold, _THRESHOLD, 2).try_cast("double")
    return (
        F.when(op == ">=", score >= bound)
        .when(op == ">", score > bound)
        .when(op == "<=", score <= bound)
        .when(op == "<", score < bound)
        .when(op == "=", score == bound)
    )


def stored_definitions(definitions: DataFrame) -> DataFrame:
    """One definition per metric id (identical repeats collapse; otherwise the largest row wins)."""
    row = F.struct(
        "metric_name", "weight", "formula", "threshold_green", "threshold_yellow", "threshold_red", "section"
    )
    best = definitions.where(F.col("metric_id").isNotNull()).groupBy("metric_id").agg(F.max(row).alias("d"))
    return best.select("metric_id", "d.*")


@contextmanager
def _null_on_error(spark: SparkSession) -> Iterator[None]:
    """Expressions resolved inside give null where they would fail, as in a division by zero."""
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def formula_column(rows: DataFrame, formula: str | None) -> Column | None:
    """The score that a formula gives for each of these rows, or None when it can't be evaluated."""
    text = (formula or "").strip()
    if text in NAMED_RULES:
        facts = ["monitored_dataset_flag", "alert_count_7d", "endorsed", "owner", "steward", "lineage_present"]
        return metric_values(*map(F.col, facts))[NAMED_RULES[text]].cast("double")
    words = {w.lower() for w in re.findall(r"[A-Za-z_]\w*", text)}
    if not re.fullmatch(_SYMBOLS, text) or not words <= {*FORMULA_WORDS, *rows.columns}:
        return None
    score = F.expr(re.sub(f"^{_CONDITION}$", r"if(\1, \2, \3)", text))
    try:
        numeric = isinstance(rows.select(score).schema[0].dataType, NumericType)
    except AnalysisException:
        return None
    return score.cast("double") if numeric else None


def formula_scores(d360: DataFrame, definitions: DataFrame) -> DataFrame:
    """Per 360 row and stored metric: score by its formula, stored weight and its own band.

    The definitions are a list that people maintain, so they are read while the query is built.
    """
    facts = d360.withColumn("monitored_flag", F.col("monitored_dataset_flag"))
    fields = "metric_id string, metric_name string, weight double, threshold_green string, threshold_yellow string"
    with _null_on_error(d360.sparkSession):
        metrics = []
        for d in stored_definitions(definitions).collect():
            score = formula_column(facts, d.formula)
            stored = [d.metric_id, d.metric_name, d.weight, d.threshold_green, d.threshold_yellow]
            metrics.append(F.struct(*map(F.lit, stored), F.lit(None) if score is None else score))
        rows = facts.select("*", F.inline(F.array(*metrics).cast(f"array<struct<{fields}, metric_score double>>")))
    status = (
        F.when(F.col("metric_score").isNull(), F.lit("Unscored"))
        .when(meets(F.col("metric_score"), F.col("threshold_green")), F.lit("Green"))
        .when(meets(F.col("metric_score"), F.col("threshold_yellow")), F.lit("Yellow"))
        .otherwise(F.lit("Red"))
    )
    return rows.select(
        "report_date",
        "dataset_id",
        "dataset_name",
        "domain_name",
        "metric_id",
        "metric_name",
        "weight",
        "metric_score",
        status.alias("metric_status"),
    )


def formula_dataset_scores(metrics: DataFrame) -> DataFrame:
    """Weighted mean over the scored metrics with a usable weight, banded 90/75."""
    usable = F.col("metric_score").isNotNull() & F.col("weight").isNotNull()
    agg = metrics.groupBy("report_date", "dataset_id", "dataset_name", "domain_name").agg(
        F.sum(F.when(usable, F.col("metric_score") * F.col("weight"))).alias("_p"),
        F.sum(F.when(usable, F.col("weight"))).alias("_w"),
        F.count_if(usable).alias("metrics_scored"),
        F.count_if(~usable).alias("metrics_unscored"),
        F.count_if(F.col("metric_status") == "Red").alias("metrics_red"),
    )
    score = F.when(F.col("_w") != 0, F.col("_p") / F.col("_w"))
    return agg.select(
        "report_date",
        "dataset_id",
        "dataset_name",
        "domain_name",
        score.alias("dataset_score"),
        score_band(score).alias("dataset_status"),
        "metrics_scored",
        "metrics_unscored",
        "metrics_red",
    )
