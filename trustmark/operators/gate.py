"""Release gate: layered configuration, readiness snapshots and gate decisions.

Configuration rows are typed key/value settings; ``env = '*'`` is the
fallback for every environment. The exact environment's newest row wins over
any fallback row, and a winning row with an empty value means the default.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmark.functions import strip_all
from trustmark.operators.asof import latest_as_of
from trustmark.session import ts_lit

FALLBACK_ENV = "*"
MODE_KEY = "enforcement_mode"
DEFAULT_MODE = "warn"
VALID_MODES = ["off", "warn", "block"]

# Settings inserted when absent: (env, config_key, value_type, value_string, description).
DEFAULT_SETTINGS = [
    (FALLBACK_ENV, MODE_KEY, "string", DEFAULT_MODE, "Default enforcement mode (*): warn"),
]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def clean_word(c: Column) -> Column:
    """Trim white space and lower-case (null stays null)."""
    return F.lower(strip_all(c))


def gate_requests(requests: DataFrame) -> DataFrame:
    """Requests with env (``unknown`` when blank), cleaned parameter mode and override."""
    override = clean_word(F.col("maturity_override"))
    return requests.select(
        "*",
        F.when(_blank(F.col("env")), F.lit("unknown")).otherwise(F.col("env")).alias("gate_env"),
        F.coalesce(clean_word(F.col("enforcement_mode")), F.lit("")).alias("param_mode"),
        F.when(_blank(override), F.lit("none")).otherwise(override).alias("override"),
    )


def _setting() -> Column:
    return F.struct(F.col("updated_at").alias("updated_at"), F.col("value_string").alias("value_string"))


def resolve_setting(config: DataFrame, envs: DataFrame, key: str = MODE_KEY, default: str = DEFAULT_MODE) -> DataFrame:
    """Effective value of one setting for each environment in ``envs`` (column ``env``).

    Exact environment first, then the fallback; newest, then larger value.
    The fallback's winner is a scalar subquery, so no row is multiplied.
    """
    rows = config.where(F.col("config_key") == key)
    exact = rows.where(F.col("env") != FALLBACK_ENV).groupBy("env").agg(F.max(_setting()).alias("x"))
    fallback = rows.where(F.col("env") == FALLBACK_ENV).select(F.max(_setting())).scalar()
    joined = envs.join(exact, "env", "left")
    chosen = F.coalesce(F.col("x"), fallback)
    value = chosen.value_string
    return joined.select(
        "env",
        F.when(_blank(value), F.lit(default)).otherwise(value).alias("value"),
        F.when(F.col("x").isNotNull(), F.lit(False)).when(fallback.isNotNull(), F.lit(True)).alias("from_fallback"),
    )


def final_mode(param: Column, config_value: Column, override: Column) -> Column:
    """Request parameter, else configured value; ``warn_only`` forces warn; invalid → warn."""
    mode = F.when(param != "", param).otherwise(clean_word(config_value))
    mode = F.when(override == "warn_only", F.lit("warn")).otherwise(mode)
    return F.when(mode.isin(VALID_MODES), mode).otherwise(F.lit(DEFAULT_MODE))


def enforcement_modes(requests: DataFrame, config: DataFrame) -> DataFrame:
    """Mode and override each deployment request runs under."""
    req = gate_requests(requests)
    envs = req.select(F.col("gate_env").alias("env")).distinct()
    resolved = resolve_setting(config, envs).withColumnRenamed("env", "gate_env")
    joined = req.join(resolved, "gate_env", "left")
    return joined.select(
        "request_id",
        F.col("gate_env").alias("env"),
        "override",
        final_mode(F.col("param_mode"), F.col("value"), F.col("override")).alias("mode"),
    )


READINESS_COLUMNS = [
    "collected_at",
    "run_id",
    "commit_sha",
    "readiness_passed",
    "blocked_reasons",
    "warned_reasons",
]


def _snapshot() -> Column:
    return F.struct(*[F.col(c).alias(c) for c in READINESS_COLUMNS])


def latest_readiness(readiness: DataFrame) -> DataFrame:
    """Newest snapshot per environment; ties by larger run id, then larger commit."""
    best = readiness.groupBy("env").agg(F.max(_snapshot()).alias("r"))
    return best.select("env", *[F.col(f"r.{c}").alias(c) for c in READINESS_COLUMNS])


def recent_readiness(readiness: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest snapshots of each environment, numbered from 1."""
    w = Window.partitionBy("env").orderBy(
        F.desc("collected_at"), F.desc("run_id"), F.col("commit_sha").desc_nulls_last()
    )
    ranked = readiness.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n).select(
        "env", "position", "collected_at", "run_id", "readiness_passed", "blocked_reasons"
    )


def decide(override: Column, mode: Column, has_snapshot: Column, blocked: Column) -> Column:
    """skipped / error / fail / pass, in that order of precedence."""
    blocked_n = F.coalesce(F.size(blocked), F.lit(0))
    return (
        F.when(override == "skip", F.lit("skipped"))
        .when(~has_snapshot, F.lit("error"))
        .when((mode == "block") & (blocked_n > 0), F.lit("fail"))
        .otherwise(F.lit("pass"))
    )


def release_gate(requests: DataFrame, config: DataFrame, readiness: DataFrame) -> DataFrame:
    """Decision per deployment request from its mode, override and env's newest snapshot."""
    modes = enforcement_modes(requests, config)
    latest = latest_readiness(readiness).select("env", F.col("blocked_reasons").alias("_blocked"), F.lit(True).alias("_has"))
    joined = modes.join(latest, "env", "left")
    return joined.select(
        "request_id",
        "env",
        "mode",
        decide(F.col("override"), F.col("mode"), F.coalesce(F.col("_has"), F.lit(False)), F.col("_blocked")).alias(
            "decision"
        ),
    )


def gate_history(requests: DataFrame, config: DataFrame, readiness: DataFrame) -> DataFrame:
    """Replay each request's gate with only the configuration and snapshots known at its time."""
    req = gate_requests(requests).select("request_id", "requested_at", "gate_env", "param_mode", "override")
    rows = config.where(F.col("config_key") == MODE_KEY)
    setting = F.struct(F.col("value_string").alias("v"))
    exact, fallback = rows.where(F.col("env") != FALLBACK_ENV), rows.where(F.col("env") == FALLBACK_ENV)
    with_exact = latest_as_of(req, ["gate_env"], "requested_at", exact, ["env"], "updated_at", setting, "x")
    with_star = latest_as_of(
        with_exact.withColumn("_env", F.lit(FALLBACK_ENV)), ["_env"], "requested_at", fallback, ["env"], "updated_at", setting, "star"
    )
    snap = F.struct("run_id", "blocked_reasons")
    with_snap = latest_as_of(with_star, ["gate_env"], "requested_at", readiness, ["env"], "collected_at", snap, "snap")
    value = F.coalesce(F.col("x"), F.col("star")).v
    config_value = F.when(_blank(value), F.lit(DEFAULT_MODE)).otherwise(value)
    mode = final_mode(F.col("param_mode"), config_value, F.col("override"))
    return with_snap.select(
        "request_id",
        "requested_at",
        F.col("gate_env").alias("env"),
        mode.alias("mode"),
        decide(F.col("override"), mode, F.col("snap").isNotNull(), F.col("snap.blocked_reasons")).alias("decision"),
    )


def missing_readiness(requests: DataFrame, readiness: DataFrame) -> DataFrame:
    """Requests that would stop with an error: not skipped and no snapshot for their env."""
    req = gate_requests(requests).where(F.col("override") != "skip")
    envs = readiness.select(F.col("env").alias("gate_env")).distinct()
    return req.join(envs, "gate_env", "left_anti").select("request_id", "requested_at", F.col("gate_env").alias("env"))


def readiness_records(requests: DataFrame) -> DataFrame:
    """The placeholder readiness snapshot and deployment record of each request."""

    def unknown_if_blank(c: str) -> Column:
        return F.when(_blank(F.col(c)), F.lit("unknown")).otherwise(F.col(c)).alias(c)

    def null_if_blank(c: str) -> Column:
        return F.when(_blank(F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)

    empty = F.array().cast("array<string>")
    return requests.select(
        "request_id",
        F.col("requested_at").alias("collected_at"),
        unknown_if_blank("env"),
        unknown_if_blank("run_id"),
        null_if_blank("commit_sha"),
        F.lit(True).alias("readiness_passed"),
        empty.alias("blocked_reasons"),
        empty.alias("warned_reasons"),
        F.lit("{}").alias("gate_summary_json"),
        null_if_blank("repo"),
        unknown_if_blank("bundle_name"),
        null_if_blank("git_ref"),
        null_if_blank("workflow_run_id"),
    )


def missing_settings(config: DataFrame, defaults: DataFrame) -> DataFrame:
    """Default rows whose (env, config_key) occurs in no existing row."""
    return defaults.join(config.select("env", "config_key").distinct(), ["env", "config_key"], "left_anti")


def default_settings(spark, as_of: str | datetime | None = None) -> DataFrame:
    """The built-in default settings stamped with ``as_of``."""
    df = spark.createDataFrame(
        DEFAULT_SETTINGS, "env string, config_key string, value_type string, value_string string, description string"
    )
    return df.withColumn("updated_at", ts_lit(as_of))


def with_defaults(config: DataFrame, as_of=None) -> DataFrame:
    """Configuration after an insert-only merge of the defaults (other columns null)."""
    add = missing_settings(config, default_settings(config.sparkSession, as_of))
    return config.unionByName(add, allowMissingColumns=True)
