"""Physical plans: no Python on scoring paths, filters and column pruning reach the scans."""

from trustmark import sinks
from trustmark.plans import gate, maturity, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scoring_paths_stay_in_the_jvm(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    for df in (
        quality.quality_scorecard_refresh(spark, sf),
        quality.daily_domain_score_history(spark, sf),
        maturity.scored_checks(spark, sf),
        maturity.evaluate_maturity(spark, sf),
        gate.release_gate(spark, sf),
        gate.gate_decisions_history(spark, sf),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_alert_window_and_columns_reach_the_scan(spark, data_dir):
    text = formatted(quality.recent_alert_counts(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(ingested_at" in text
    assert "ReadSchema: struct<ingested_at:timestamp,payload:string>" in text


def test_history_reads_prune_env_partitions(spark, data_dir, tmp_root):
    maturity.evaluate_and_store(spark, f"{data_dir}/sf0.001", tmp_root)
    df = sinks.read_history(spark, f"{tmp_root}/scorecard_results", "edge-0-prod")
    assert "PartitionFilters: [isnotnull(env" in formatted(df)
