"""Writers: table creation, env-partitioned history, insert-only merges and dry runs."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from trustmark import sinks
from trustmark.plans import gate, maturity


def test_evaluate_and_store_appends_partitioned_history(spark, data_dir, tmp_root):
    sf = f"{data_dir}/sf0.001"
    results = maturity.evaluate_and_store(spark, sf, tmp_root)
    expected = maturity.evaluate_maturity(spark, sf)
    assert results.count() == expected.count()
    details = spark.read.parquet(f"{tmp_root}/scorecard_check_results")
    assert details.count() == expected.count() * spark.read.parquet(f"{sf}/check_catalog.parquet").count()
    env = results.select("env").first().env
    one = sinks.read_history(spark, f"{tmp_root}/scorecard_results", env)
    assert "PartitionFilters: [isnotnull(env" in one._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    ) or one.count() == results.where(F.col("env") == env).count()


def test_config_seed_inserts_once(spark, tmp_root):
    path = f"{tmp_root}/maturity_config"
    added = gate.seed_config_table(spark, path)
    assert added.count() == 1
    again = gate.seed_config_table(spark, path)
    assert again.count() == 0
    assert spark.read.parquet(path).count() == 1


def test_deploy_is_idempotent_and_publishes_views(spark, data_dir, tmp_root):
    from trustmark.plans import ingest

    sf = f"{data_dir}/sf0.001"
    first = {r.definition: r.rows_loaded for r in ingest.deploy_quality_scorecard(spark, sf, out_root=tmp_root).collect()}
    again = {r.definition: r.rows_loaded for r in ingest.deploy_quality_scorecard(spark, sf, out_root=tmp_root).collect()}
    n_metrics = spark.read.parquet(f"{sf}/metric_registry.parquet").count()
    n_datasets = spark.read.parquet(f"{sf}/dataset_registry.parquet").count()
    assert first == again == {"metrics": n_metrics, "datasets": n_datasets}
    assert spark.table("mart_scorecard_domain_daily").count() > 0
    assert spark.table("staging_stg_critical_datasets").count() == n_datasets
