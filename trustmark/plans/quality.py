"""Quality scorecard jobs over the raw evidence tables.

Inputs: ``dataset_registry`` and ``metric_registry`` (definition payloads),
``monitor_feed``, ``alert_feed`` and ``asset_feed`` (evidence payloads).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmark import sinks
from trustmark.operators import catalog, evidence, fixes, formulas, history, names, quality, seed, staging
from trustmark.session import checkpoint_root, scratch_dir
from trustmark.sources.tables import read_table


@dataclass
class Evidence:
    """The staged inputs of the quality scorecard."""

    inventory: DataFrame
    monitors: DataFrame
    alerts: DataFrame
    assets: DataFrame


def staged_evidence(spark: SparkSession, base_dir: str) -> Evidence:
    return Evidence(
        inventory=staging.stage_critical_datasets(read_table(spark, base_dir, "dataset_registry")),
        monitors=staging.stage_monitors(read_table(spark, base_dir, "monitor_feed")),
        alerts=staging.stage_alerts(read_table(spark, base_dir, "alert_feed")),
        assets=staging.stage_assets(read_table(spark, base_dir, "asset_feed")),
    )


def stage_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_monitors(read_table(spark, base_dir, "monitor_feed"))


def stage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_alerts(read_table(spark, base_dir, "alert_feed"))


def stage_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_assets(read_table(spark, base_dir, "asset_feed"))


def stage_metric_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_metric_definitions(read_table(spark, base_dir, "metric_registry"))


def stage_critical_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_critical_datasets(read_table(spark, base_dir, "dataset_registry"))


def active_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    inv = staging.stage_critical_datasets(read_table(spark, base_dir, "dataset_registry"))
    return staging.active_datasets(inv).select("dataset_id", "dataset_name", "domain_name", "is_active")


def monitor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.monitor_counts(stage_monitors(spark, base_dir))


def recent_alert_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return quality.recent_alert_counts(stage_alerts(spark, base_dir), as_of)


def latest_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.latest_assets(stage_assets(spark, base_dir))


def dataset_360(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    ev = staged_evidence(spark, base_dir)
    return quality.dataset_360(ev.inventory, ev.monitors, ev.alerts, ev.assets, as_of)


def metric_scores(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return quality.metric_scores(dataset_360(spark, base_dir, as_of))


def dataset_scores(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return quality.dataset_scores(metric_scores(spark, base_dir, as_of))


def scorecard_relations(spark: SparkSession, base_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The four mart relations of one scorecard refresh."""
    d360 = dataset_360(spark, base_dir, as_of)
    metrics = quality.metric_scores(d360)
    datasets = quality.dataset_scores(metrics)
    domains = quality.domain_scores(datasets)
    return {
        "dataset_quality_360": d360,
        "scorecard_metric_daily": metrics,
        "scorecard_dataset_daily": datasets,
        "scorecard_domain_daily": domains,
    }


def publish_views(relations: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Expose relations as temporary views named ``<prefix><name>``."""
    names = []
    for name, df in relations.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names


def quality_scorecard_refresh(spark: SparkSession, base_dir: str, as_of=None, view_prefix: str = "") -> DataFrame:
    """Score every active critical dataset and roll up to a score and band per domain.

    The 360, metric, dataset and domain relations are also published as views.
    """
    relations = scorecard_relations(spark, base_dir, as_of)
    publish_views(relations, view_prefix)
    return relations["scorecard_domain_daily"]


def domain_coverage_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return quality.domain_coverage(dataset_360(spark, base_dir, as_of))


def unmonitored_critical_datasets(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    ev = staged_evidence(spark, base_dir)
    return quality.unmonitored_datasets(ev.inventory, ev.monitors, ev.alerts, as_of)


def unlisted_evidence_names(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = staged_evidence(spark, base_dir)
    return evidence.unlisted_names(evidence.tagged_names(ev.monitors, ev.alerts, ev.assets), ev.inventory)


def match_unlisted_names(spark: SparkSession, base_dir: str, max_distance: int = 2) -> DataFrame:
    """Inventory names that unlisted evidence names probably mean, with the evidence rows that hang on each."""
    checkpoint_root(spark)
    per_feed = unlisted_evidence_names(spark, base_dir)
    unlisted = per_feed.groupBy(F.col("dataset_name").alias("evidence_name")).agg(F.sum("evidence_rows").alias("evidence_rows")).checkpoint()
    listed = stage_critical_datasets(spark, base_dir).where(F.col("dataset_name").isNotNull()).select("dataset_name").distinct()
    nearest = names.nearest_names(unlisted.select("evidence_name"), listed, max_distance)
    return nearest.join(unlisted, "evidence_name").select("evidence_name", "dataset_name", "distance", "evidence_rows")


def plan_score_fixes(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The fewest metric fixes that lift each domain to Green, in the order in which they gain most."""
    return fixes.score_fixes(fixes.distinct_metric_scores(dataset_360(spark, base_dir, as_of)))


def top_alerting_datasets(spark: SparkSession, base_dir: str, as_of=None, n: int = 20) -> DataFrame:
    return quality.top_alerting(stage_alerts(spark, base_dir), as_of, n)


def quarantine_bad_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unusable raw rows to a quarantine table (raw tables untouched) and return it."""
    bad = evidence.bad_payloads(
        read_table(spark, base_dir, "monitor_feed"),
        read_table(spark, base_dir, "alert_feed"),
        read_table(spark, base_dir, "asset_feed"),
    )
    path = f"{out_dir or scratch_dir(spark, 'quarantine')}/quarantined_payloads"
    sinks.overwrite(bad, path)
    return sinks.read(spark, path)


def duplicate_evidence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.repeat_report(read_table(spark, base_dir, "monitor_feed"), read_table(spark, base_dir, "alert_feed"))


def daily_dataset_scores(spark: SparkSession, base_dir: str, start: date = history.SPAN_START, end: date = history.SPAN_END) -> DataFrame:
    ev = staged_evidence(spark, base_dir)
    return history.daily_dataset_scores(ev.inventory, ev.monitors, ev.alerts, ev.assets, start, end)


def daily_domain_score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.daily_domain_scores(daily_dataset_scores(spark, base_dir))


def dataset_score_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.band_changes(daily_dataset_scores(spark, base_dir))


def approx_distinct_evidence_names(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = staged_evidence(spark, base_dir)
    return evidence.approx_daily_names(evidence.tagged_names(ev.monitors, ev.alerts, ev.assets))


def approx_dataset_score_quantiles(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    scores = dataset_scores(spark, base_dir, as_of)
    agg = scores.groupBy("domain_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dataset_score", [0.5, 0.9], 10000).alias("q"),
    )
    return agg.select("domain_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_alert_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = stage_alerts(spark, base_dir).where(F.col("dataset_name").isNotNull())
    return evidence.heavy_hitters(alerts)


def seed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return seed.seed_counts(read_table(spark, base_dir, "monitor_feed"), read_table(spark, base_dir, "alert_feed"))


def seed_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    return seed.seed_assets(read_table(spark, base_dir, "asset_feed"))


def quality_seed(spark: SparkSession, base_dir: str, ordered: bool = True) -> DataFrame:
    return seed.quality_seed(
        read_table(spark, base_dir, "monitor_feed"),
        read_table(spark, base_dir, "alert_feed"),
        read_table(spark, base_dir, "asset_feed"),
        ordered,
    )


def seed_view_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = staged_evidence(spark, base_dir)
    mon = quality.monitor_counts(ev.monitors)
    alerts_all = (
        ev.alerts.where(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )
    counts = mon.join(alerts_all, "dataset_name", "full")
    return seed.seed_differences(quality_seed(spark, base_dir, ordered=False), counts, quality.latest_assets(ev.assets))


def evaluate_metric_formulas(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Dataset scores from the stored formulas, weights and thresholds of the metric definitions."""
    definitions = staging.stage_metric_definitions(read_table(spark, base_dir, "metric_registry"))
    metrics = formulas.formula_scores(dataset_360(spark, base_dir, as_of), definitions)
    return formulas.formula_dataset_scores(metrics)


def metric_formula_scores(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per dataset and metric of ``metric_formulas``: the formula's score and the metric's own band."""
    return formulas.formula_scores(dataset_360(spark, base_dir, as_of), read_table(spark, base_dir, "metric_formulas"))


def evidence_freshness(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Hours since each active dataset's newest monitor, alert and catalog evidence."""
    ev = staged_evidence(spark, base_dir)
    return quality.evidence_freshness(ev.inventory, ev.monitors, ev.alerts, ev.assets, as_of)


def catalog_fact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of unchanged endorsement, owner, steward and lineage per dataset name, for audits."""
    return catalog.fact_periods(stage_assets(spark, base_dir))


def route_alerts_to_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert once, with the owner and steward its dataset had at the time."""
    return catalog.routed_alerts(read_table(spark, base_dir, "alert_feed"), stage_assets(spark, base_dir))


def compact_evidence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the newest version of each evidence record, one table per feed, and report on every record.

    ``<feed>`` holds raw rows (ingested_at, payload) that can stand in for the feed, ``<feed>_records`` the same with
    id and counts, and ``<feed>_without_id`` the rows that no record can claim. The feeds stay as they are.
    """
    root, reports = out_dir or scratch_dir(spark, "compacted"), []
    feeds = {"monitors": "monitor_feed", "alerts": "alert_feed", "assets": "asset_feed"}
    for feed, table in feeds.items():
        raw, field = read_table(spark, base_dir, table), evidence.RECORD_IDS[feed]
        records = f"{root}/{feed}_records"
        sinks.overwrite(evidence.newest_versions(raw, field), records)
        stored = sinks.read(spark, records)
        sinks.overwrite(stored.select("ingested_at", "payload"), f"{root}/{feed}")
        sinks.overwrite(
            evidence.with_record_id(raw, field, wanted=False).select("ingested_at", "payload"), f"{root}/{feed}_without_id"
        )
        reports.append(stored.select(F.lit(feed).alias("feed"), "record_id", "ingested_at", "payload", "first_ingested_at", "copies"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
