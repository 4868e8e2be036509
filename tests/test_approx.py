"""Approximate jobs stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from trustmark.functions import utc_date
from trustmark.plans import quality


def test_distinct_names_per_day(spark, data_dir):
    sf = f"{data_dir}/sf0.1"
    approx = {(r.feed, r.day): r.approx_names for r in quality.approx_distinct_evidence_names(spark, sf).collect()}
    ev = quality.staged_evidence(spark, sf)
    from trustmark.operators.evidence import tagged_names

    exact = (
        tagged_names(ev.monitors, ev.alerts, ev.assets)
        .groupBy("feed", utc_date(F.col("ingested_at")).alias("day"))
        .agg(F.countDistinct("dataset_name").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.feed, r.day)]
        if r.n < 100:
            assert a == r.n
        else:
            assert abs(a - r.n) <= 0.05 * r.n


def test_score_quantiles(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    got = {r.domain_name: r for r in quality.approx_dataset_score_quantiles(spark, sf).collect()}
    scores = {}
    for r in quality.dataset_scores(spark, sf).collect():
        scores.setdefault(r.domain_name, []).append(r.dataset_score)
    for domain, values in scores.items():
        values.sort()
        n = len(values)
        row = got[domain]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(spark, data_dir):
    sf = f"{data_dir}/sf0.1"
    got = {r.dataset_name: r.approx_share for r in quality.approx_alert_heavy_hitters(spark, sf).collect()}
    alerts = quality.stage_alerts(spark, sf).where(F.col("dataset_name").isNotNull())
    total = alerts.count()
    true = {r.dataset_name: r["count"] / total for r in alerts.groupBy("dataset_name").count().collect()}
    for name, share in true.items():
        if share >= 0.01:
            assert name in got
        if share < 0.005:
            assert name not in got
    for name, share in got.items():
        assert abs(share - true[name]) <= 0.0025
