"""Release gate jobs over ``gate_config``, ``readiness_log`` and ``deploy_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmark import sinks
from trustmark.operators import gate
from trustmark.plans.maturity import request_checks, run_summaries
from trustmark.schemas import DEPLOYMENT, READINESS
from trustmark.session import scratch_dir
from trustmark.sources.tables import read_table


class GateFailure(RuntimeError):
    """At least one deployment request failed or could not be evaluated."""


def _config(spark, base_dir):
    return read_table(spark, base_dir, "gate_config")


def _readiness(spark, base_dir):
    return read_table(spark, base_dir, "readiness_log")


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "deploy_requests")


def resolve_config(spark: SparkSession, base_dir: str) -> DataFrame:
    req = _requests(spark, base_dir)
    envs = req.where(F.col("env").isNotNull() & (F.col("env") != "")).select("env").distinct()
    return gate.resolve_setting(_config(spark, base_dir), envs)


def enforcement_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.enforcement_modes(_requests(spark, base_dir), _config(spark, base_dir))


def latest_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.latest_readiness(_readiness(spark, base_dir))


def recent_readiness_runs(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return gate.recent_readiness(_readiness(spark, base_dir), n)


def seed_gate_config(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Store the configuration, append the missing defaults to it and return it (existing rows never change)."""
    path = f"{scratch_dir(spark, 'config')}/maturity_config"
    sinks.append(_config(spark, base_dir), path)
    seed_config_table(spark, path, as_of)
    return sinks.read(spark, path).select("env", "config_key", "value_type", "value_string", "description", "updated_at")


def seed_config_table(spark: SparkSession, config_path: str, as_of=None) -> DataFrame:
    """Append the missing default rows to a stored config table; returns the rows added."""
    defaults = gate.default_settings(spark, as_of)
    if sinks.table_exists(spark, config_path):
        defaults = sinks.align_to_schema(defaults, sinks.read(spark, config_path).schema)
    return sinks.insert_missing(spark, config_path, defaults, ["env", "config_key"])


def release_gate(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Decision per request; the stored configuration gets its '*' default first when missing.

    :func:`enforce` then fails the run; the command line does so once the decisions are written.
    """
    config = seed_gate_config(spark, base_dir, as_of)
    return gate.release_gate(_requests(spark, base_dir), config, _readiness(spark, base_dir))


def enforce(decisions: DataFrame) -> None:
    """Fail the run for every request whose decision is fail or error."""
    bad = decisions.where(F.col("decision").isin("fail", "error"))
    sample = bad.limit(20).collect()
    if sample:
        total = bad.count()
        listed = ", ".join(f"{r.request_id}:{r.env}:{r.decision}" for r in sample)
        raise GateFailure(f"{total} deployment(s) blocked: {listed}")


def gate_decisions_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.gate_history(_requests(spark, base_dir), _config(spark, base_dir), _readiness(spark, base_dir))


def deployments_missing_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.missing_readiness(_requests(spark, base_dir), _readiness(spark, base_dir))


def collect_readiness(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Store a placeholder snapshot and a deployment record per request; a repeated run replaces its own rows."""
    records = gate.readiness_records(_requests(spark, base_dir))
    root = out_root or scratch_dir(spark, "readiness")
    readiness_cols = [
        "collected_at", "env", "run_id", "commit_sha", "readiness_passed", "blocked_reasons", "warned_reasons",
        "gate_summary_json", "request_id",
    ]
    deploy_cols = [
        F.col("collected_at").alias("deployed_at"), "env", "repo", "bundle_name",
        F.col("commit_sha").alias("git_sha"), "git_ref", "workflow_run_id", "run_id", "request_id",
    ]
    sinks.store_batch(records.select(*readiness_cols), f"{root}/prod_readiness", READINESS, "all")
    sinks.store_batch(records.select(*deploy_cols), f"{root}/bundle_deployments", DEPLOYMENT, "all")
    return records


def gate_on_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate each request on its freshly computed maturity verdict instead of a stored snapshot."""
    modes = gate.enforcement_modes(_requests(spark, base_dir), _config(spark, base_dir))
    verdicts = run_summaries(request_checks(spark, base_dir)).select("request_id", "blocked_reasons")
    joined = modes.join(verdicts, "request_id", "left")
    blocked_n = F.coalesce(F.size("blocked_reasons"), F.lit(0))
    decision = (
        F.when(F.col("override") == "skip", F.lit("skipped"))
        .when((F.col("mode") == "block") & (blocked_n > 0), F.lit("fail"))
        .otherwise(F.lit("pass"))
    )
    return joined.select("request_id", "env", "mode", "blocked_reasons", decision.alias("decision"))



def run_release_gate(spark: SparkSession, base_dir: str, config_path: str | None = None, as_of=None) -> DataFrame:
    """The gate as a job: seed missing defaults, decide every request, fail on fail or error.

    With ``config_path`` the stored configuration table is seeded (insert-only)
    and read; otherwise the defaults are merged into the given table in memory.
    """
    if config_path:
        seed_config_table(spark, config_path, as_of)
        config = sinks.read(spark, config_path)
    else:
        config = gate.with_defaults(_config(spark, base_dir), as_of)
    decisions = gate.release_gate(_requests(spark, base_dir), config, _readiness(spark, base_dir))
    enforce(decisions)
    return decisions
