"""Ingestion jobs over logged API responses (``response_log``) and definition deploys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trustmark import sinks
from trustmark.operators import seed
from trustmark.session import checkpoint_root, scratch_dir, ts_lit
from trustmark.sources import responses
from trustmark.sources.tables import read_table

RAW_TABLES = {"monitors": "monitor_payloads", "alerts": "alert_payloads", "assets": "asset_payloads"}
SEED_TABLE = "quality_seed_payloads"
RUN_TABLE = "ingest_runs"
DEFINITION_TABLES = {"metrics": "metric_definitions", "datasets": "critical_datasets"}


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "response_log")


def unwrap_monitoring_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _responses(spark, base_dir).where(F.col("source") == "monitoring").select("response_id", "body")
    return responses.unwrap_envelope(rows, responses.MONITORING_KEYS).select("response_id", "position", "record")


def unwrap_catalog_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _responses(spark, base_dir).where(F.col("source") == "catalog").select("response_id", "body")
    return responses.unwrap_envelope(rows, responses.CATALOG_KEYS).select("response_id", "position", "record")


def normalize_sdk_records(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _responses(spark, base_dir).where(F.col("source") == "monitoring").select("response_id", "body")
    return responses.normalize_records(rows)


def profile_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.profile(_responses(spark, base_dir))


def evidence_seed(records: DataFrame) -> DataFrame:
    """Seed rows from ingested records; the last asset is the latest by fetch, response, position."""
    def feed(name: str) -> DataFrame:
        return records.where(F.col("feed") == name).select(
            F.col("fetched_at").alias("ingested_at"), F.col("record").alias("payload"), "response_id", "position"
        )

    counts = seed.seed_counts(feed("monitors"), feed("alerts"))
    assets = seed.seed_assets(feed("assets"), order=["ingested_at", "response_id", "position"])
    return seed.merge_seed(counts, assets)


def _pinned(rows: DataFrame, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """The rows, computed once, and the values of ``counts`` observed in that pass."""
    checkpoint_root(rows.sparkSession)
    seen = Observation()
    return rows.observe(seen, *(c.alias(name) for name, c in counts.items())).checkpoint(), seen.get


def run_ingest(spark: SparkSession, base_dir: str, as_of=None, out_root: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Append each feed's records and the merged seed as payload rows stamped ``as_of``; an empty feed appends nothing.

    Returns the seed rows, and the number of records of each feed and of seed rows. Each body is parsed once. The
    numbers are also appended to the table ``ingest_runs``.
    """
    root, stamp = out_root or scratch_dir(spark, "ingest"), ts_lit(as_of)
    records, counts = _pinned(responses.evidence_records(_responses(spark, base_dir)), **{name: F.count_if(F.col("feed") == name) for name in RAW_TABLES})
    seed_rows, seeds = _pinned(evidence_seed(records), seed=F.count("*"))
    counts |= seeds
    for name, table in RAW_TABLES.items():
        if counts[name]:
            sinks.append(records.where(F.col("feed") == name).select(stamp.alias("ingested_at"), F.col("record").alias("payload")), f"{root}/{table}")
    if counts["seed"]:
        sinks.append(seed_rows.select(stamp.alias("ingested_at"), F.to_json(F.struct("*")).alias("payload")), f"{root}/{SEED_TABLE}")
    run = spark.range(1).select(stamp.alias("ingested_at"), *(F.lit(n).cast("long").alias(name) for name, n in counts.items()))
    sinks.append(run, f"{root}/{RUN_TABLE}")
    return seed_rows, counts


def ingest_evidence(spark: SparkSession, base_dir: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """The seed rows of an ingest run, in the order of their names."""
    return run_ingest(spark, base_dir, as_of, out_root)[0].orderBy("dataset_name")


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per feed and distinct seed names of one ingest run (exactly four rows)."""
    return spark.createDataFrame(list(run_ingest(spark, base_dir)[1].items()), "item string, count long")


def deploy_quality_scorecard(
    spark: SparkSession,
    base_dir: str,
    as_of=None,
    out_root: str | None = None,
    staging_prefix: str = "staging_",
    mart_prefix: str = "mart_",
) -> DataFrame:
    """Replace both definition tables with this deploy's payloads; report rows loaded.

    Missing tables of the layout are created first; overwriting makes a re-run
    idempotent. The nine scorecard views -- five staging views (evidence from
    ``base_dir``, definitions from the stored tables) and four marts -- are then
    published under the given layer prefixes.
    """
    from trustmark.operators import quality, staging
    from trustmark.plans.quality import publish_views

    layout = sinks.Layout(out_root or scratch_dir(spark, "scorecard"))
    sinks.ensure_tables(spark, layout)
    stamp = ts_lit(as_of)
    sources = {"metrics": "metric_registry", "datasets": "dataset_registry"}
    stored = {}
    for name, source in sources.items():
        path = layout.path("staging", DEFINITION_TABLES[name])
        rows = read_table(spark, base_dir, source).select(stamp.alias("ingested_at"), "payload")
        sinks.overwrite(rows, path)
        stored[name] = sinks.read(spark, path)

    stg = {
        "stg_monitors": staging.stage_monitors(read_table(spark, base_dir, "monitor_feed")),
        "stg_alerts": staging.stage_alerts(read_table(spark, base_dir, "alert_feed")),
        "stg_assets": staging.stage_assets(read_table(spark, base_dir, "asset_feed")),
        "stg_metric_definitions": staging.stage_metric_definitions(stored["metrics"]),
        "stg_critical_datasets": staging.stage_critical_datasets(stored["datasets"]),
    }
    d360 = quality.dataset_360(stg["stg_critical_datasets"], stg["stg_monitors"], stg["stg_alerts"], stg["stg_assets"], as_of)
    metrics = quality.metric_scores(d360)
    datasets = quality.dataset_scores(metrics)
    publish_views(stg, staging_prefix)
    publish_views(
        {
            "dataset_quality_360": d360,
            "scorecard_metric_daily": metrics,
            "scorecard_dataset_daily": datasets,
            "scorecard_domain_daily": quality.domain_scores(datasets),
        },
        mart_prefix,
    )
    parts = [
        stored[name].agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(name).alias("definition"), "rows_loaded")
        for name in sources
    ]
    return parts[0].unionByName(parts[1])
