"""Maturity scorecard: resolve each check's status per environment and score it.

The status log is append-only; the current status of a check for an
environment is resolved on read. Environment-specific reports beat global
(null-env) ones whatever their age; among equals the newest wins, then the
larger status, then the larger notes. One job scores every environment.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmark.functions import end_of, normalize_status, strip_all, utc_date
from trustmark.operators.asof import latest_as_of
from trustmark.operators.expand import with_all, with_days, with_each
from trustmark.session import ts_lit

SECURITY_DIMENSION = "Security"
BLOCK_REASON = "Security check failed"
DETAILS_SOURCE = "embedded"
DETAILS_PATH = ""
PLACEHOLDER_NOTE = "Status not yet provided"
PLACEHOLDER_WRITER = "evidence_stub"
BASELINE_NOTE = "baseline"
BASELINE_WRITER = "baseline_loader"
REQUIRED_FIELDS = ["check_id", "dimension", "check_name"]
WEIGHT_TOTAL = 100


def status_envs(log: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty environments named in the status log."""
    return log.where(F.col("env").isNotNull() & (F.col("env") != "")).select("env").distinct()


def request_envs(requests: DataFrame) -> DataFrame:
    """Distinct environments of deployment requests that are neither null nor blank."""
    return requests.where(F.col("env").isNotNull() & (strip_all(F.col("env")) != "")).select("env").distinct()


def normalized_statuses(log: DataFrame) -> DataFrame:
    """Every status row with its canonical status beside the raw one."""
    return log.select("check_id", "env", "updated_at", "status", normalize_status(F.col("status")).alias("status_norm"))


def _report(extra: list[Column] | None = None) -> Column:
    fields = [
        F.col("updated_at").alias("updated_at"),
        F.col("status").alias("status"),
        F.col("notes").alias("notes"),
    ]
    return F.struct(*(fields + (extra or [])))


def _only_checks(df: DataFrame, checks: DataFrame | None) -> DataFrame:
    return df if checks is None else df.join(checks.select("check_id").distinct(), "check_id", "left_semi")


def latest_scoped(log: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Per environment and check: the env's newest report, else the newest global report.

    With ``checks`` (the checklist) only those checks are resolved, which also
    bounds the global winners handed to every environment by the checklist.
    """
    scoped = (
        _only_checks(log.where(F.col("env").isNotNull() & (F.col("env") != "")), checks)
        .groupBy("env", "check_id")
        .agg(F.max(_report()).alias("s"))
    )
    global_best = (
        _only_checks(log.where(F.col("env").isNull()), checks).groupBy("check_id").agg(F.max(_report()).alias("g"))
    )
    expanded = with_all(status_envs(log), global_best)
    both = scoped.join(expanded, ["env", "check_id"], "full")
    best = F.coalesce(F.col("s"), F.col("g"))
    return both.select(
        "env",
        "check_id",
        best.status.alias("status"),
        best.notes.alias("notes"),
        F.col("s").isNull().alias("from_global"),
        best.updated_at.alias("updated_at"),
    )


def latest_any_scope(log: DataFrame) -> DataFrame:
    """Per environment and check: the newest report, scoped or global (ties favour scoped)."""

    def report(specific: bool) -> Column:
        return F.struct(
            F.col("updated_at").alias("updated_at"),
            F.lit(specific).alias("specific"),
            F.col("status").alias("status"),
            F.col("notes").alias("notes"),
            F.col("updated_by").alias("updated_by"),
        )

    scoped = (
        log.where(F.col("env").isNotNull() & (F.col("env") != ""))
        .groupBy("env", "check_id")
        .agg(F.max(report(True)).alias("s"))
    )
    global_best = log.where(F.col("env").isNull()).groupBy("check_id").agg(F.max(report(False)).alias("g"))
    both = scoped.join(with_all(status_envs(log), global_best), ["env", "check_id"], "full")
    best = F.greatest(F.col("s"), F.col("g"))
    return both.select(
        "env",
        "check_id",
        best.status.alias("status"),
        best.notes.alias("notes"),
        best.updated_at.alias("updated_at"),
        best.updated_by.alias("updated_by"),
    )


def score_of(status_norm: Column) -> Column:
    """Pass 1.0, Partial 0.5, anything else 0.0."""
    return F.when(status_norm == "Pass", 1.0).when(status_norm == "Partial", 0.5).otherwise(0.0)


def attach_statuses(envs: DataFrame, catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every catalog check for every environment with its resolved status, scored."""
    checks = catalog.select("check_id", "dimension", "check_name", F.col("weight").cast("int").alias("weight"))
    rows = with_each(envs, checks).join(
        resolved.select("env", "check_id", "status", "notes"), ["env", "check_id"], "left"
    )
    return score_rows(rows)


def score_rows(rows: DataFrame) -> DataFrame:
    """Add status_norm (Unknown when missing, otherwise stored as is), score and weighted score."""
    status_norm = F.coalesce(F.col("status"), F.lit("Unknown"))
    score = score_of(status_norm)
    return rows.withColumns(
        {
            "status_norm": status_norm,
            "score": score,
            "weighted_score": score * F.col("weight"),
        }
    ).drop("status")


def scored_checks(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Scored checklist of every environment named in the log."""
    scored = attach_statuses(status_envs(log), catalog, latest_scoped(log, catalog))
    return scored.select(
        "env", "check_id", "dimension", "check_name", "weight", "status_norm", "notes", "score", "weighted_score"
    )


def dimension_summary(scored: DataFrame) -> DataFrame:
    """Points earned and possible and counts per canonical status, per environment and dimension."""
    s = F.col("status_norm")
    return scored.groupBy("env", "dimension").agg(
        F.sum("weighted_score").alias("dimension_score"),
        F.sum("weight").cast("long").alias("dimension_weight"),
        F.count_if(s == "Pass").alias("pass_count"),
        F.count_if(s == "Partial").alias("partial_count"),
        F.count_if(s == "Fail").alias("fail_count"),
        F.count_if(s == "Unknown").alias("unknown_count"),
    )


def verdict_columns(blocked: Column, unknown: Column) -> dict[str, Column]:
    """Verdict and reason arrays from the blocked flag and the number of Unknown checks."""
    empty = F.array().cast("array<string>")
    return {
        "overall_status": F.when(blocked, F.lit("Not Ready")).otherwise(F.lit("Ready")),
        "blocked_reasons": F.when(blocked, F.array(F.lit(BLOCK_REASON))).otherwise(empty),
        "warned_reasons": F.when(
            unknown > 0, F.array(F.format_string("%d checks missing status", unknown))
        ).otherwise(empty),
    }


def summarize(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Total, verdict, reasons and details JSON per group of scored checks (one aggregation)."""
    blocked = F.coalesce(
        F.bool_or((F.col("dimension") == SECURITY_DIMENSION) & (F.col("status_norm") == "Fail")), F.lit(False)
    )
    details = F.to_json(
        F.struct(
            F.array_sort(
                F.collect_list(
                    F.struct("check_id", "dimension", "check_name", "weight", "status_norm", "notes", "weighted_score")
                )
            ).alias("checks"),
            F.lit(DETAILS_SOURCE).alias("scorecard_source"),
            F.lit(DETAILS_PATH).alias("scorecard_path"),
        )
    )
    agg = scored.groupBy(*keys).agg(
        F.coalesce(F.sum("weighted_score"), F.lit(0.0)).alias("total_score"),
        blocked.alias("_blocked"),
        F.count_if(F.col("status_norm") == "Unknown").alias("unknown_checks"),
        details.alias("details_json"),
    )
    return agg.withColumns(verdict_columns(F.col("_blocked"), F.col("unknown_checks"))).drop("_blocked")


def details_json(scored: DataFrame) -> DataFrame:
    """The stored details document of each environment's scored checklist."""
    return summarize(scored, ["env"]).select("env", "details_json")


def not_ready(scored: DataFrame) -> DataFrame:
    """Environments whose verdict is Not Ready, with total and reasons."""
    return (
        summarize(scored, ["env"])
        .where(F.col("overall_status") == "Not Ready")
        .select("env", "total_score", "blocked_reasons", "warned_reasons")
    )


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with env ``unknown`` and run id ``manual`` when blank, and null empty commits."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return requests.select(
        "request_id",
        "requested_at",
        F.when(blank("env"), F.lit("unknown")).otherwise(F.col("env")).alias("env"),
        F.when(blank("run_id"), F.lit("manual")).otherwise(F.col("run_id")).alias("run_id"),
        F.when(F.col("commit_sha") == "", F.lit(None)).otherwise(F.col("commit_sha")).alias("commit_sha"),
    )


def scored_as_of_requests(catalog: DataFrame, log: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request x catalog check, scored with statuses known at the request time.

    Scoped and global statuses are two point-in-time lookups (see
    :mod:`trustmark.operators.asof`); the scoped one wins when present.
    """
    checks = catalog.select("check_id", "dimension", "check_name", F.col("weight").cast("int").alias("weight"))
    req = normalized_requests(requests)
    rc = with_each(req, checks)
    value = F.struct("status", "notes")
    scoped, everywhere = log.where(F.col("env").isNotNull()), log.where(F.col("env").isNull())
    keys = ["env", "check_id"]
    with_s = latest_as_of(rc, keys, "requested_at", scoped, keys, "updated_at", value, "s")
    with_g = latest_as_of(with_s, ["check_id"], "requested_at", everywhere, ["check_id"], "updated_at", value, "g")
    best = F.coalesce(F.col("s"), F.col("g"))
    rows = with_g.withColumns({"status": best.status, "notes": best.notes}).drop("s", "g")
    return score_rows(rows)


def daily_scored_checks(catalog: DataFrame, log: DataFrame, start: date, end: date) -> DataFrame:
    """Every environment x check x day of the span, scored with the reports visible that day.

    Reports are reduced to the best one per (env, check, day) and carried
    forward with a running max over a dense ``env x check x day`` grid; the
    global timeline is tiny (checks x days) and joined per (check, day).
    """
    report = F.struct("updated_at", "status")
    day = F.greatest(utc_date(F.col("updated_at")), F.lit(start))
    visible = log.where(F.col("updated_at") < end_of(end)).withColumn("day", day)
    checks = catalog.select("check_id", "dimension", F.col("weight").cast("int").alias("weight"))
    to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    scoped_daily = (
        visible.where(F.col("env").isNotNull() & (F.col("env") != ""))
        .groupBy("env", "check_id", "day")
        .agg(F.max(report).alias("s_day"))
    )
    global_daily = visible.where(F.col("env").isNull()).groupBy("check_id", "day").agg(F.max(report).alias("g_day"))
    global_carried = (
        with_days(checks.select("check_id"), start, end)
        .join(global_daily, ["check_id", "day"], "left")
        .select("check_id", "day", F.max("g_day").over(to_date.partitionBy("check_id")).alias("g"))
    )
    grid = with_days(with_each(status_envs(log), checks), start, end)
    carried = grid.join(scoped_daily, ["env", "check_id", "day"], "left").select(
        "env",
        "check_id",
        "dimension",
        "weight",
        "day",
        F.max("s_day").over(to_date.partitionBy("env", "check_id")).alias("s"),
    )
    rows = carried.join(global_carried, ["check_id", "day"], "left")
    return score_rows(rows.withColumn("status", F.coalesce("s", "g")["status"])).drop("s", "g")


def daily_maturity(catalog: DataFrame, log: DataFrame, start: date, end: date) -> DataFrame:
    """Total, verdict and Unknown count per environment at the end of every day in the span."""
    scored = daily_scored_checks(catalog, log, start, end)
    blocked = F.coalesce(
        F.bool_or((F.col("dimension") == SECURITY_DIMENSION) & (F.col("status_norm") == "Fail")), F.lit(False)
    )
    agg = scored.groupBy("env", "day").agg(
        F.coalesce(F.sum("weighted_score"), F.lit(0.0)).alias("total_score"),
        blocked.alias("blocked"),
        F.count_if(F.col("status_norm") == "Unknown").cast("int").alias("unknown_checks"),
    )
    return agg.select(
        "env",
        F.col("day").alias("report_date"),
        "total_score",
        F.when(F.col("blocked"), F.lit("Not Ready")).otherwise(F.lit("Ready")).alias("overall_status"),
        "unknown_checks",
    )


def placeholder_statuses(catalog: DataFrame, log: DataFrame, requests: DataFrame, as_of=None) -> DataFrame:
    """One Unknown placeholder per environment and check that has no report of its own yet."""
    have = log.where(F.col("env").isNotNull()).select("env", "check_id").distinct()
    rows = with_each(request_envs(requests), catalog.select("check_id")).join(have, ["env", "check_id"], "left_anti")
    return rows.select(
        "env",
        "check_id",
        F.lit("Unknown").alias("status"),
        F.lit(PLACEHOLDER_NOTE).alias("notes"),
        ts_lit(as_of).alias("updated_at"),
        F.lit(PLACEHOLDER_WRITER).alias("updated_by"),
    )


def baseline_statuses(catalog: DataFrame, requests: DataFrame, as_of=None) -> DataFrame:
    """A baseline status per check and environment: Partial for weight 10 or more, else Pass."""
    baseline = catalog.select(
        "check_id",
        F.when(F.col("weight") >= 10, F.lit("Partial")).otherwise(F.lit("Pass")).alias("status"),
        F.lit(BASELINE_NOTE).alias("notes"),
    )
    return stamp_statuses(with_each(request_envs(requests), baseline), as_of, BASELINE_WRITER).select(
        "env", "check_id", "status", "notes", "updated_at", "updated_by"
    )


def stamp_statuses(df: DataFrame, as_of: str | datetime | None, updated_by: str) -> DataFrame:
    """Add ``updated_at`` (one time for the whole batch) and ``updated_by``."""
    return df.withColumns({"updated_at": ts_lit(as_of), "updated_by": F.lit(updated_by)})


def definition_violations(catalog: DataFrame) -> DataFrame:
    """Every rule the checklist breaks: missing fields, repeated ids, weights not totalling 100."""
    missing = []
    for field in REQUIRED_FIELDS:
        bad = F.col(field).isNull() | (strip_all(F.col(field)) == "")
        missing.append(
            catalog.where(bad).select(
                F.lit("missing_field").alias("rule"), F.col("check_id").alias("subject"), F.lit(field).alias("detail")
            )
        )
    missing.append(
        catalog.where(F.col("weight").isNull()).select(
            F.lit("missing_field").alias("rule"), F.col("check_id").alias("subject"), F.lit("weight").alias("detail")
        )
    )
    dups = (
        catalog.where(F.col("check_id").isNotNull())
        .groupBy("check_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("duplicate_id").alias("rule"), F.col("check_id").alias("subject"), F.col("n").cast("string").alias("detail")
        )
    )
    total = F.coalesce(F.sum("weight"), F.lit(0)).cast("long")
    weight = (
        catalog.agg(total.alias("total"))
        .where(F.col("total") != WEIGHT_TOTAL)
        .select(
            F.lit("weight_total").alias("rule"),
            F.lit(None).cast("string").alias("subject"),
            F.col("total").cast("string").alias("detail"),
        )
    )
    out = missing[0]
    for part in missing[1:] + [dups, weight]:
        out = out.unionByName(part)
    return out


def daily_dimensions(catalog: DataFrame, log: DataFrame, start: date, end: date) -> DataFrame:
    """Points earned and possible per environment, dimension and day of the span."""
    scored = daily_scored_checks(catalog, log, start, end)
    return scored.groupBy("env", F.col("day").alias("report_date"), "dimension").agg(
        F.sum("weighted_score").alias("dimension_score"),
        F.sum("weight").cast("long").alias("dimension_weight"),
        F.count_if(F.col("status_norm") == "Fail").alias("fail_count"),
        F.count_if(F.col("status_norm") == "Unknown").alias("unknown_count"),
    )


def numbered_runs(summaries: DataFrame) -> DataFrame:
    """Each stored run with its number within its environment, counted from the newest."""
    newest_first = Window.partitionBy("env").orderBy(F.desc("collected_at"), F.desc("request_id"))
    return summaries.select("env", "request_id", F.row_number().over(newest_first).cast("long").alias("run_number"))


def with_previous_status(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored check results with their run's number and the check's status in the environment's run before."""
    rows = results.join(runs.select("request_id", "run_number"), "request_id")
    older = rows.select(
        "env", "check_id", (F.col("run_number") - 1).alias("run_number"), F.col("status_norm").alias("previous_status")
    )
    return rows.join(older, ["env", "check_id", "run_number"], "left").select(
        "env",
        "run_number",
        "collected_at",
        "request_id",
        "run_id",
        "check_id",
        "dimension",
        "weight",
        "status_norm",
        "previous_status",
        "score",
        "weighted_score",
        "notes",
    )
