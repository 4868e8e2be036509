"""The command-line runner finds jobs by name and writes their result."""

import pytest

from trustmark.__main__ import find_job, main
from trustmark.plans.gate import GateFailure
from trustmark.plans.validation import ValidationFailure


def test_runner_writes_job_output(spark, data_dir, tmp_root):
    out = f"{tmp_root}/latest"
    assert main(["latest_readiness", f"{data_dir}/sf0.001", out]) == 0
    readiness = spark.read.parquet(f"{data_dir}/sf0.001/readiness_log.parquet")
    assert spark.read.parquet(out).count() == readiness.select("env").distinct().count()


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_gate_fails_the_run_after_writing_its_decisions(spark, data_dir, tmp_root):
    out = f"{tmp_root}/decisions"
    with pytest.raises(GateFailure):
        main(["release_gate", f"{data_dir}/sf0.001", out])
    decisions = spark.read.parquet(out)
    assert decisions.count() == spark.read.parquet(f"{data_dir}/sf0.001/deploy_requests.parquet").count()


def test_table_validation_fails_the_run_after_writing_its_report(spark, data_dir, tmp_root):
    spark.read.parquet(f"{data_dir}/sf0.001/check_catalog.parquet").createOrReplaceTempView("probed_checks")
    with open(f"{tmp_root}/manifest.json", "w") as file:
        file.write('[{"name": "probed_checks", "checks": ["describe", "query_limit_1"]},\n {"name": "no_such_table"}]')
    with pytest.raises(ValidationFailure, match="2 checked"):
        main(["validate_manifest", tmp_root, f"{tmp_root}/report"])
    assert [(r.object, r.ok) for r in spark.read.parquet(f"{tmp_root}/report").orderBy("entry_no").collect()] == [("probed_checks", True), ("no_such_table", False)]
