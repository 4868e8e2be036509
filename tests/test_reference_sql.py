"""Each job that has reference SQL returns exactly the SQL's rows (as multisets)."""

import pytest
from frames import diff, duck_rows, spark_rows

from trustmark.plans import gate, ingest, maturity, quality
from trustmark.plans.sql import reference_sql

TABLES = [
    "alert_feed", "monitor_feed", "asset_feed", "dataset_registry", "metric_registry", "response_log",
    "check_catalog", "status_log", "status_uploads", "gate_config", "readiness_log", "deploy_requests",
]
JOBS = {}
for module in (quality, maturity, gate, ingest):
    for name in reference_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    sf = f"{data_dir}/{folder}"
    df = JOBS[name](spark, sf)
    got = spark_rows(df)
    want = duck_rows(sf, reference_sql()[name], TABLES, df.columns)
    assert got == want, diff(got, want)
