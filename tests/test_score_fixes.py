"""Fix lists against a direct greedy pass over each domain's metrics."""

from collections import defaultdict
from fractions import Fraction

import pytest

from trustmark.operators.fixes import score_fixes
from trustmark.plans import quality


def greedy(metrics):
    """Fixes by domain from (domain, id, name, metric, score) rows of equal weight, in exact arithmetic."""
    domains, found = defaultdict(list), {}
    for domain, *row in set(metrics):
        domains[domain].append(row)
    for domain, rows in domains.items():
        total, n = sum(Fraction(r[3]) for r in rows), len(rows)
        rows.sort(key=lambda r: (r[3], *((x is not None, x or "") for x in r[:3])))
        for number, (dataset_id, name, metric, score) in enumerate(rows, 1):
            if total >= 90 * n:
                break
            total += 100 - Fraction(score)
            found[domain, number] = (dataset_id, name, metric, score, float(total / n))
    return found


def fixes_of(df):
    rows = df.collect()
    found = {(r[0], r[1]): tuple(r[2:6]) + (pytest.approx(r[6], abs=1e-9),) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fixes_of_the_scorecard(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    scores = quality.metric_scores(spark, base).select("domain_name", "dataset_id", "dataset_name", "metric_id", "metric_score")
    want = greedy(tuple(r) for r in scores.collect())
    assert want and fixes_of(quality.plan_score_fixes(spark, base)) == want


def test_exact_bar_null_domain_and_ties(spark):
    """One domain is exactly at the bar, one reaches it exactly, one has no name (rows made up for the test)."""
    rows = [("at", "1", "a", "M", 80.0), ("at", "2", "b", "M", 100.0)]
    rows += [("below", str(i), None, "M", 40.0 if i < 3 else 100.0) for i in range(12)]
    rows += [(None, None, "x", "M", 50.0), (None, "1", None, "M", 50.0), (None, "1", "x", "N", 50.0)]
    schema = "domain_name string, dataset_id string, dataset_name string, metric_id string, metric_score double, weight double"
    metrics = spark.createDataFrame([(*r, 20.0) for r in rows], schema)
    found = fixes_of(score_fixes(metrics))
    assert found == greedy(rows)
    assert {domain for domain, _ in found} == {"below", None}
    assert score_fixes(metrics.limit(0)).count() == 0
