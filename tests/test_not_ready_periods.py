"""Not Ready periods against a replay of every moment of the status log."""

import random
from datetime import datetime, timedelta

import pytest
from test_audit import ancestors

from trustmark.operators.readiness import not_ready_periods
from trustmark.plans import maturity
from trustmark.sources.tables import read_table

T0 = datetime(2026, 10, 1)


def replay(security, log):
    """Periods by environment from (env, check, time, status) rows, looking at one moment after the other."""
    found = set()
    for env in {r[0] for r in log if r[0]}:
        best, open_since, failed = {}, None, set()
        rows = sorted((r for r in log if r[1] in security and r[0] in (env, None)), key=lambda r: r[2])
        for at, now in sorted({r[2]: None for r in rows}.items()):
            while rows and rows[0][2] == at:
                scope, check, _, status = rows.pop(0)
                best[check, scope] = max(best.get((check, scope), (at, "")), (at, status))
            failing = {c for c in security if best.get((c, env), best.get((c, None), (None, None)))[1] == "Fail"}
            if failing and open_since is None:
                open_since, failed = at, set()
            failed |= failing
            if not failing and open_since is not None:
                found.add((env, open_since, at, tuple(sorted(failed))))
                open_since = None
        if open_since is not None:
            found.add((env, open_since, None, tuple(sorted(failed))))
    return found


def periods(df):
    rows = [(r.env, r.valid_from, r.valid_to, tuple(r.failed_checks)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_of_the_status_log(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    security = {r[0] for r in read_table(spark, base, "check_catalog").where("dimension = 'Security'").select("check_id").collect()}
    log = [tuple(r) for r in read_table(spark, base, "status_log").select("env", "check_id", "updated_at", "status").collect()]
    want = replay(security, log)
    assert want and periods(maturity.not_ready_periods(spark, base)) == want


def test_random_logs(spark):
    """Few moments, so that many reports share one; the log is made up for the test."""
    rnd = random.Random(3)
    catalog = spark.createDataFrame([("S1", "Security"), ("S2", "Security"), ("S3", "Security"), ("R1", "Reliability")], "check_id string, dimension string")
    envs = [f"e{i}" for i in range(12)] + [None, None, ""]
    log = [
        (rnd.choice(envs), rnd.choice(["S1", "S2", "S3", "R1", "gone"]), T0 + timedelta(minutes=7 * rnd.randrange(60)), rnd.choice(["Pass", "Fail", "fail", "Partial"]))
        for _ in range(700)
    ]
    df = spark.createDataFrame(log, "env string, check_id string, updated_at timestamp, status string")
    want = replay({"S1", "S2", "S3"}, log)
    assert periods(not_ready_periods(catalog, df)) == want
    assert periods(not_ready_periods(catalog, df.union(df).orderBy("status"))) == want
    assert not periods(not_ready_periods(catalog, df.limit(0)))


def test_inherited_reports_are_shuffled_once(spark, data_dir, capsys):
    """Environments without own reports take over all shared ones, which makes many rows."""
    maturity.not_ready_periods(spark, f"{data_dir}/sf0.001").explain()
    after = ancestors(capsys.readouterr().out, "Join [check_id")
    assert len([s for s in after if s.startswith("Exchange")]) == 1
