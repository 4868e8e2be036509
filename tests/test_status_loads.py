"""Loading uploads run by run and scoring right after, against a direct computation per run."""

from pathlib import Path

import pytest

from trustmark.plans import maturity


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_match_a_direct_computation(spark, data_dir, folder, tmp_root):
    sf = f"{data_dir}/{folder}"

    def rows(name):
        return spark.read.parquet(f"{sf}/{name}.parquet").collect()

    uploads, checks = {r.upload_id for r in rows("status_uploads")}, rows("check_catalog")
    rejected = {r.upload_id for r in maturity.status_upload_rejections(spark, sf).collect()}
    entries = {}
    for r in maturity.load_status_evidence(spark, sf).collect():
        entries.setdefault(r.upload_id, []).append(r)
    log = [(r.env, r.check_id, r.updated_at, r.status, r.notes or "") for r in rows("status_log")]

    runs = {}
    for r in rows("status_load_runs"):
        env, mode = r.env or "unknown", (r.write_mode or "").strip().lower()
        bad = r.upload_id not in uploads or r.upload_id in rejected
        runs[r.load_id] = (r, env, "rejected" if bad else "appended" if mode == "append" else "dry_run")
        if runs[r.load_id][2] == "appended":
            log += [(env, e.check_id, r.started_at, e.status, e.notes or "") for e in entries.get(r.upload_id, [])]

    want = {}
    for load_id, (r, env, result) in runs.items():
        if result == "rejected":
            want[load_id] = (env, result, 0, None, None, None)
            continue
        seen = {}
        for at_env, check, at, status, notes in log:
            if at <= r.started_at and at_env in (env, None):
                seen[check] = max(seen.get(check, (False,)), (at_env is not None, at, status, notes))
        status = {c.check_id: seen[c.check_id][2] if c.check_id in seen else "Unknown" for c in checks}
        total = sum(c.weight * {"Pass": 1.0, "Partial": 0.5}.get(status[c.check_id], 0.0) for c in checks)
        blocked = any(c.dimension == "Security" and status[c.check_id] == "Fail" for c in checks)
        unknown = sum(s == "Unknown" for s in status.values())
        warned = [f"{unknown} checks missing status"] if unknown else []
        want[load_id] = (env, result, len(entries.get(r.upload_id, [])), total, blocked, warned)

    got = {
        r.load_id: (
            r.env, r.result, r.entry_count, r.total_score,
            None if r.overall_status is None else r.overall_status == "Not Ready", r.warned_reasons,
        )
        for r in maturity.load_and_score_statuses(spark, sf, tmp_root).collect()
    }
    assert got == want
    stored = spark.read.parquet(f"{tmp_root}/{maturity.STATUS_TABLE}")
    assert stored.count() == len(log)
    assert spark.read.parquet(f"{tmp_root}/rejected_loads").where("reason is null").count() == 0
    for table in (maturity.RESULTS_TABLE, maturity.CHECK_RESULTS_TABLE):  # files follow the data, not the environments
        files = [*Path(tmp_root.removeprefix("file:"), table).rglob("*.parquet")]
        assert 0 < len(files) < len({env for _, env, result in runs.values() if result != "rejected"})
