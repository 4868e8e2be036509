"""Stored formulas reproduce the built-in scores when the definitions match the built-in rules."""

from pyspark.sql import functions as F

from frames import spark_rows
from trustmark.operators import formulas
from trustmark.plans import quality


def test_stored_formulas_equal_builtin_scores(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    stored = quality.evaluate_metric_formulas(spark, sf).select(
        "report_date", "dataset_id", "dataset_name", "domain_name", "dataset_score", "dataset_status"
    )
    assert spark_rows(stored) == spark_rows(quality.dataset_scores(spark, sf), stored.columns)


def test_thresholds(spark):
    df = spark.createDataFrame([(95.0, ">=95"), (94.9, ">=95"), (79.0, "<80"), (80.0, " < 80 "), (50.0, "bad")], "s double, t string")
    got = [r.m for r in df.select(formulas.meets(F.col("s"), F.col("t")).alias("m")).collect()]
    assert got == [True, False, True, False, None]


def test_changed_numbers_change_scores_and_unknown_texts_are_unscored(spark):
    """Definitions and facts made up for the test."""
    facts = spark.createDataFrame(
        [("a", 0, 0, True, "x", None, False, 0), ("b", 3, 1, False, None, None, True, 1)],
        "dataset_name string, monitor_count long, alert_count_7d long, endorsed boolean, owner string, steward string, "
        "lineage_present boolean, monitored_dataset_flag int",
    ).selectExpr("date'2026-12-31' report_date", "dataset_name dataset_id", "*", "'d' domain_name")
    texts = {
        "endorsed ? 100 : 50": [100.0, 50.0],
        "CASE WHEN Endorsed THEN 90 ELSE monitor_count * 20 END": [90.0, 60.0],
        "100 * monitor_count / (monitor_count + alert_count_7d)": [None, 75.0],
        "owner and steward present": [70.0, 30.0],
        "monitored_flag * 10.5": [0.0, 10.5],
        "retention_days / 365": [None, None],
        "endorsed": [None, None],
        "(select 1)": [None, None],
        "java_method('java.lang.System', 'exit')": [None, None],
        "case when": [None, None],
        "tbd": [None, None],
        None: [None, None],
    }
    rows = [(f"m{i:02}", t) for i, t in enumerate(texts)]
    definitions = spark.createDataFrame(rows, "metric_id string, formula string").selectExpr(
        "*", "metric_id metric_name", "1D weight", "'>=90' threshold_green", "'>= 60' threshold_yellow",
        "'<60' threshold_red", "'s' section",
    )
    got = formulas.formula_scores(facts, definitions).orderBy("metric_id", "dataset_name").collect()
    assert [r.metric_score for r in got] == [v for pair in texts.values() for v in pair]
    assert [r.metric_status for r in got[:4]] == ["Green", "Red", "Green", "Yellow"]
    assert {r.metric_status for r in got if r.metric_score is None} == {"Unscored"}
    assert formulas.formula_scores(facts, definitions.limit(0)).count() == 0


def test_stored_formula_table(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    scores = quality.metric_formula_scores(spark, sf)
    depth = scores.where("metric_id = 'OBS_MONITOR_DEPTH'").select("dataset_id", "dataset_name", "domain_name", "metric_score")
    want = quality.dataset_360(spark, sf).selectExpr(
        "dataset_id", "dataset_name", "domain_name", "if(monitor_count >= 5, 100, monitor_count * 20)::double metric_score"
    )
    assert spark_rows(depth) == spark_rows(want)
