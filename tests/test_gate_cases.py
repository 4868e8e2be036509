"""Gate decisions on small made-up requests, configuration and readiness snapshots."""

from datetime import datetime, timedelta, timezone

import pytest

from trustmark.operators import gate

T = datetime(2026, 12, 1, tzinfo=timezone.utc)
REQ = (
    "request_id long, requested_at timestamp, env string, run_id string, commit_sha string, repo string, "
    "bundle_name string, git_ref string, workflow_run_id string, enforcement_mode string, maturity_override string"
)
CFG = (
    "env string, config_key string, value_type string, value_string string, value_double double, value_long long, "
    "value_int int, value_boolean boolean, value_json string, description string, updated_at timestamp, updated_by string"
)
RDY = (
    "collected_at timestamp, env string, run_id string, commit_sha string, readiness_passed boolean, "
    "blocked_reasons array<string>, warned_reasons array<string>, gate_summary_json string"
)


def req(i, env, mode, override, at=T):
    return (i, at, env, "r", "c", None, None, None, None, mode, override)


def cfg(env, value, at):
    return (env, "enforcement_mode", "string", value, None, None, None, None, None, None, at, "x")


def snap(env, blocked, at=T - timedelta(days=1), run="1"):
    return (at, env, run, "c", True, blocked, [], "{}")


@pytest.fixture()
def frames(spark):
    requests = spark.createDataFrame(
        [
            req(1, "a", "block", " SKIP", T),
            req(2, "nosnap", "off", "none"),
            req(3, "a", "block", None),
            req(4, "w", "Block ", ""),
            req(5, "a", "block", "Warn_Only"),
            req(6, "a", "strict", None),
            req(7, "a", "", None),
            req(8, "", None, None),
        ],
        REQ,
    )
    config = spark.createDataFrame(
        [cfg("*", "warn", T - timedelta(days=9)), cfg("a", " Block", T - timedelta(days=5)), cfg("a", "", T - timedelta(days=2))],
        CFG,
    )
    readiness = spark.createDataFrame(
        [snap("a", ["Security check failed"]), snap("w", None), snap("unknown", ["x"]), snap("a", [], T - timedelta(days=3))],
        RDY,
    )
    return requests, config, readiness


def test_release_gate_outcomes(frames):
    got = {r.request_id: (r.mode, r.decision) for r in gate.release_gate(*frames).collect()}
    assert got == {
        1: ("block", "skipped"),
        2: ("off", "error"),
        3: ("block", "fail"),
        4: ("block", "pass"),
        5: ("warn", "pass"),
        6: ("warn", "pass"),
        7: ("warn", "pass"),
        8: ("warn", "pass"),
    }


def test_empty_winning_value_means_default_not_fallback(spark, frames):
    _, config, _ = frames
    envs = spark.createDataFrame([("a",), ("zz",)], "env string")
    got = {r.env: (r.value, r.from_fallback) for r in gate.resolve_setting(config, envs).collect()}
    assert got == {"a": ("warn", False), "zz": ("warn", True)}


def test_history_sees_only_the_past(spark, frames):
    requests, config, readiness = frames
    early = spark.createDataFrame(
        [req(20, "a", "", None, T - timedelta(days=4)), req(21, "a", "", None, T - timedelta(days=10))], REQ
    )
    got = {r.request_id: (r.mode, r.decision) for r in gate.gate_history(early, config, readiness).collect()}
    # Day -4: config " Block" is visible, the snapshot of day -3 is not yet.
    assert got == {20: ("block", "error"), 21: ("warn", "error")}


def test_defaults_are_inserted_once(spark, frames):
    _, config, _ = frames
    assert gate.with_defaults(config).count() == config.count()
    empty = spark.createDataFrame([], CFG)
    once = gate.with_defaults(empty)
    assert once.count() == 1
    assert gate.with_defaults(once).count() == 1


def test_gate_job_fails_on_blocked_or_unknown_readiness(spark, data_dir, tmp_root):
    from trustmark.plans import gate as jobs

    sf = f"{data_dir}/sf0.01"
    decisions = jobs.release_gate(spark, sf)
    bad = decisions.where(decisions.decision.isin("fail", "error")).count()
    config_path = f"{tmp_root}/maturity_config"
    if bad:
        with pytest.raises(jobs.GateFailure):
            jobs.run_release_gate(spark, sf, config_path)
    else:
        jobs.run_release_gate(spark, sf, config_path)
    stored = spark.read.parquet(config_path)
    assert stored.where("env = '*' AND config_key = 'enforcement_mode'").count() == 1
