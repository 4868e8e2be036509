"""A status log where one environment holds most rows (rows made up for the test)."""

import random
from datetime import datetime, timedelta, timezone
from trustmark.plans import maturity as jobs

T0 = datetime(2026, 10, 1, tzinfo=timezone.utc)
SCHEMA = "check_id string, status string, notes string, env string, updated_at timestamp, updated_by string"


def skewed_log(n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        env = "hot" if rnd.random() < 0.8 else rnd.choice(["a", "b", None, ""])
        at = T0 + timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        rows.append((f"C{rnd.randrange(5)}", rnd.choice(["Pass", "Fail", "pass"]), rnd.choice([None, "n1", "n2"]), env, at, rnd.choice(["u", None])))
    rows += rows[:50]
    return rows


def test_history_numbering_with_a_hot_environment(spark, tmp_root):
    rows = skewed_log()
    folder = f"{tmp_root}/t"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/status_log.parquet")
    got = {
        (r.env, r.position): (r.check_id, r.status, r.notes, r.from_global, r.updated_at.replace(tzinfo=timezone.utc), r.updated_by)
        for r in jobs.check_status_history(spark, folder).collect()
    }

    def key(r):
        c, s, n, g, at, by = r
        return (-at.timestamp(), c, g, s is None, s or "", n is None, n or "", by is None, by or "")

    want = {}
    for env in {r[3] for r in rows if r[3]}:
        mine = [(c, s, n, e is None, at, by) for c, s, n, e, at, by in rows if e == env or e is None]
        for pos, r in enumerate(sorted(mine, key=key), start=1):
            want[(env, pos)] = r
    # Rows tied on every ordering field are identical, so positions must match exactly.
    assert got == want
