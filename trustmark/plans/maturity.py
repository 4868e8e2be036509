"""Maturity scorecard jobs over ``check_catalog``, ``status_log`` and ``deploy_requests``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmark import sinks
from trustmark.functions import end_of
from trustmark.operators import audit, maturity, readiness
from trustmark.operators.history import SPAN_END, SPAN_START
from trustmark.schemas import CHECK_RESULT, RUN_RESULT
from trustmark.session import checkpoint_root, scratch_dir
from trustmark.sources import uploads
from trustmark.sources.tables import read_table

RESULTS_TABLE = "scorecard_results"
CHECK_RESULTS_TABLE = "scorecard_check_results"
DEFINITION_TABLE = "scorecard_definition"
STATUS_TABLE = "scorecard_check_status"


class DefinitionError(ValueError):
    """The check definitions break a rule; the run stops before scoring."""


def _catalog(spark, base_dir):
    return read_table(spark, base_dir, "check_catalog")


def _log(spark, base_dir):
    return read_table(spark, base_dir, "status_log")


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "deploy_requests")


def normalize_status_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.normalized_statuses(_log(spark, base_dir))


def latest_status_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.latest_scoped(_log(spark, base_dir))


def latest_status_any_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.latest_any_scope(_log(spark, base_dir))


def scored_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.scored_checks(_catalog(spark, base_dir), _log(spark, base_dir))


def dimension_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.dimension_summary(scored_checks(spark, base_dir))


def maturity_details_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.details_json(scored_checks(spark, base_dir))


def environments_not_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.not_ready(scored_checks(spark, base_dir))


def not_ready_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When and for how long each environment was Not Ready, and which Security checks failed meanwhile."""
    return readiness.not_ready_periods(_catalog(spark, base_dir), _log(spark, base_dir))


def check_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report that applies to each environment (its own and global ones), newest first."""
    return audit.reports_newest_first(_log(spark, base_dir))


def validate_check_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return maturity.definition_violations(_catalog(spark, base_dir))


def require_valid_definitions(catalog: DataFrame) -> None:
    """Stop the run when any definition rule is broken."""
    stop_on_violations(maturity.definition_violations(catalog))


def stop_on_violations(violations: DataFrame) -> None:
    """Fail the run with every violation of the checklist, if there is any."""
    problems = violations.collect()
    if problems:
        listed = "; ".join(f"{r.rule}:{r.subject}:{r.detail}" for r in problems)
        raise DefinitionError(f"check definitions are invalid: {listed}")


def placeholder_statuses(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return maturity.placeholder_statuses(_catalog(spark, base_dir), _log(spark, base_dir), _requests(spark, base_dir), as_of)


def write_placeholders(spark: SparkSession, base_dir: str, status_path: str, mode: str = "dry_run", as_of=None) -> DataFrame:
    """Append placeholders to a status table only in ``append`` mode (dry run by default)."""
    rows = placeholder_statuses(spark, base_dir, as_of)
    sinks.append_if_requested(rows, status_path, mode)
    return rows


def load_baseline_statuses(spark: SparkSession, base_dir: str, as_of=None, status_path: str | None = None) -> DataFrame:
    """Append one baseline batch (every env x check) to a status table and return the batch."""
    batch = maturity.baseline_statuses(_catalog(spark, base_dir), _requests(spark, base_dir), as_of)
    path = status_path or f"{scratch_dir(spark, 'status')}/{STATUS_TABLE}"
    sinks.append(batch, path)
    return batch


def maturity_score_history(spark: SparkSession, base_dir: str, start: date = SPAN_START, end: date = SPAN_END) -> DataFrame:
    return maturity.daily_maturity(_catalog(spark, base_dir), _log(spark, base_dir), start, end)


def request_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deployment request x catalog check, scored with statuses known at request time."""
    return maturity.scored_as_of_requests(_catalog(spark, base_dir), _log(spark, base_dir), _requests(spark, base_dir))


def check_result_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-check rows of every deployment run, as an evaluation stored them."""
    return store_evaluation(spark, base_dir, scratch_dir(spark, "maturity")).select(
        "request_id",
        "collected_at",
        "env",
        "run_id",
        "commit_sha",
        "check_id",
        "dimension",
        "check_name",
        "weight",
        "status_norm",
        "notes",
        "score",
        "weighted_score",
    )


def run_summaries(checks: DataFrame) -> DataFrame:
    """One summary per request: total, verdict, reasons and details JSON."""
    return maturity.summarize(checks, ["request_id", "requested_at", "env", "run_id", "commit_sha"])


def evaluate_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, verdict and reasons of each deployment run's environment, validated, evaluated and stored."""
    return evaluate_and_store(spark, base_dir).select(
        "request_id", "env", "run_id", "total_score", "overall_status", "blocked_reasons", "warned_reasons"
    )


def evaluate_and_store(spark: SparkSession, base_dir: str, out_root: str | None = None, day: date | None = None) -> DataFrame:
    """The full evaluation run: validate and store definitions, then store results.

    With ``day``, only the requests of that UTC day are evaluated; without it, all. Repeating a run replaces what it
    stored, so one that stopped half-way is simply run again. Keep runs by day and runs of all requests in different
    roots: each would store the other's requests once more.
    """
    root = out_root or scratch_dir(spark, "maturity")
    store_evaluation(spark, base_dir, root, day)
    return sinks.read(spark, f"{root}/{RESULTS_TABLE}", RUN_RESULT)


def store_evaluation(spark: SparkSession, base_dir: str, root: str, day: date | None = None) -> DataFrame:
    """The work of ``evaluate_and_store``; returns all stored check results instead of the summaries."""
    catalog = _catalog(spark, base_dir)
    require_valid_definitions(catalog)
    sinks.overwrite(catalog, f"{root}/{DEFINITION_TABLE}")
    requests = _requests(spark, base_dir)
    if day:
        requests = requests.where((F.col("requested_at") >= end_of(day - timedelta(days=1))) & (F.col("requested_at") < end_of(day)))
    checks = maturity.scored_as_of_requests(catalog, _log(spark, base_dir), requests)
    return store_results(spark, checks, root, day.isoformat() if day else "all")


def store_results(spark: SparkSession, checks: DataFrame, root: str, batch: str, env_folders: bool = True) -> DataFrame:
    """Store scored checks and the summary of each of their runs; returns all stored check results.

    The rows replace those of the same batch. Details are written before summaries, which are computed from them, so a
    summary row never points at missing per-check rows. Both history tables are partitioned by batch and, with
    ``env_folders``, by env.
    Opening a table lists a folder for each environment, so use the returned rows rather than read them again.
    """
    results = f"{root}/{CHECK_RESULTS_TABLE}"
    sinks.store_batch(check_result_rows_from(checks), results, CHECK_RESULT, batch, env_folders)
    stored = sinks.read(spark, results, CHECK_RESULT)
    summaries = maturity.summarize(stored.where(F.col("batch") == batch), ["request_id", "collected_at", "env", "run_id", "commit_sha"]).drop("unknown_checks")
    sinks.store_batch(summaries, f"{root}/{RESULTS_TABLE}", RUN_RESULT, batch, env_folders)
    return stored


def check_result_rows_from(checks: DataFrame) -> DataFrame:
    return checks.select(
        F.col("requested_at").alias("collected_at"),
        "env",
        "run_id",
        "commit_sha",
        "check_id",
        "dimension",
        "check_name",
        "weight",
        "status_norm",
        "notes",
        "score",
        "weighted_score",
        "request_id",
    )


def status_upload_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.upload_rejections(uploads.parsed_uploads(read_table(spark, base_dir, "status_uploads")))


def load_status_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.upload_statuses(uploads.parsed_uploads(read_table(spark, base_dir, "status_uploads")))


def load_status_uploads(spark: SparkSession, base_dir: str, status_path: str, mode: str = "dry_run") -> DataFrame:
    """Parse uploads; append accepted rows only in ``append`` mode; return the rejections."""
    parsed = uploads.parsed_uploads(read_table(spark, base_dir, "status_uploads"))
    rows = uploads.upload_statuses(parsed).select("check_id", "status", "notes", "env", "updated_at", "updated_by")
    sinks.append_if_requested(rows, status_path, mode)
    return uploads.upload_rejections(parsed)


def recent_maturity_runs(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Evaluate and store every run, then list the ``n`` newest stored summaries of each environment."""
    root = scratch_dir(spark, "maturity")
    store_evaluation(spark, base_dir, root)
    return recent_results(spark, f"{root}/{RESULTS_TABLE}", n).select(
        "env", "position", "collected_at", "request_id", "run_id", "commit_sha", "total_score", "overall_status", "blocked_reasons", "warned_reasons"
    )


def numbered_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole checklist in the order of its ids, numbered from 1."""
    from pyspark.sql import Window

    position = F.row_number().over(Window.orderBy("check_id"))
    return _catalog(spark, base_dir).select(
        position.alias("position"), "check_id", "dimension", "check_name", F.col("weight").cast("int").alias("weight"), "pass_criteria"
    ).orderBy("position")


def list_checks(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Definitions or a status snapshot ordered by check id, optionally the first ``limit``."""
    ordered = df.orderBy("check_id")
    return ordered.limit(limit) if limit is not None else ordered


def recent_results(spark: SparkSession, results_path: str, n: int = 20) -> DataFrame:
    """The ``n`` newest stored run summaries of each environment."""
    from pyspark.sql import Window

    results = sinks.read(spark, results_path, RUN_RESULT)
    w = Window.partitionBy("env").orderBy(F.desc("collected_at"), F.desc("request_id"))
    return results.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def check_history(spark: SparkSession, check_results_path: str, env: str) -> DataFrame:
    """Stored per-check rows of one environment (only its partition is read), newest run first."""
    rows = sinks.read_history(spark, check_results_path, env, CHECK_RESULT)
    return rows.orderBy(F.desc("collected_at"), F.asc("check_id"))


def maturity_dimension_history(spark: SparkSession, base_dir: str, start: date = SPAN_START, end: date = SPAN_END) -> DataFrame:
    """Dimension points per environment and day, to see which dimension moved a total."""
    return maturity.daily_dimensions(_catalog(spark, base_dir), _log(spark, base_dir), start, end)


def maturity_check_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate and store every run, then list its checks, newest run first, with their status in the run before."""
    root = scratch_dir(spark, "maturity")
    stored = store_evaluation(spark, base_dir, root)
    runs = maturity.numbered_runs(sinks.read(spark, f"{root}/{RESULTS_TABLE}", RUN_RESULT))
    return maturity.with_previous_status(stored, runs).orderBy("env", "run_number", "check_id")


def load_and_score_statuses(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load each run's upload and score the run's environment with all statuses loaded by then.

    Only runs in append mode add to the stored status log. Rejected uploads are stored with their reason, and every
    other run with its summary and check results, in tables without a folder for each environment. So give ``out_root`` a
    folder that holds no evaluations of deployment runs.
    """
    root, catalog = out_root or scratch_dir(spark, "status-loads"), _catalog(spark, base_dir)
    require_valid_definitions(catalog)
    checkpoint_root(spark)
    parsed = uploads.parsed_uploads(read_table(spark, base_dir, "status_uploads")).checkpoint(eager=True)
    known = read_table(spark, base_dir, "status_uploads").select("upload_id")
    loads = uploads.load_results(read_table(spark, base_dir, "status_load_runs"), known, parsed)
    loads = loads.checkpoint(eager=True)
    sinks.overwrite(loads.where(F.col("result") == "rejected"), f"{root}/rejected_loads")

    added = uploads.loaded_statuses(loads.where(F.col("result") == "appended"), parsed)
    log = _log(spark, base_dir)
    sinks.append(log.unionByName(added), f"{root}/{STATUS_TABLE}")
    requests = loads.where(F.col("result") != "rejected").select(
        F.col("load_id").alias("request_id"),
        F.col("started_at").alias("requested_at"),
        "env",
        F.col("load_id").cast("string").alias("run_id"),
        F.lit(None).cast("string").alias("commit_sha"),
    )
    checks = maturity.scored_as_of_requests(catalog, sinks.read(spark, f"{root}/{STATUS_TABLE}", log.schema), requests)
    store_results(spark, checks, root, "all", env_folders=False)
    summaries = sinks.read(spark, f"{root}/{RESULTS_TABLE}", RUN_RESULT).select(
        F.col("request_id").alias("load_id"), "total_score", "overall_status", "blocked_reasons", "warned_reasons"
    )
    return loads.select("load_id", "env", "result", "entry_count").join(summaries, "load_id", "left")
