"""Quality scorecard: evidence aggregates, the dataset 360, metric, dataset and domain scores.

Evidence is aggregated per dataset name *before* it meets the inventory, so
each join sees at most one row per name (no fan-out, and a hot name is
absorbed by map-side partial aggregation).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmark.functions import score_band, utc_date
from trustmark.operators.staging import active_datasets
from trustmark.session import ts_lit

ALERT_WINDOW_DAYS = 7

# Metric ids, display names and the weight each carries in the dataset score.
METRICS = [
    ("OBS_MONITOR_COVERAGE", "Monitor Coverage"),
    ("OBS_ALERT_HEALTH", "Alert Health"),
    ("GOV_ENDORSEMENT", "Endorsement"),
    ("GOV_OWNERSHIP", "Ownership"),
    ("GOV_LINEAGE", "Lineage"),
]
METRIC_WEIGHT = 20.0


def monitor_counts(monitors: DataFrame) -> DataFrame:
    """Monitor rows per non-null dataset name over all history."""
    return (
        monitors.where(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("monitor_count"))
    )


def recent_alert_counts(alerts: DataFrame, as_of: str | datetime | None = None, days: int = ALERT_WINDOW_DAYS) -> DataFrame:
    """Alert rows per name ingested at or after ``as_of - days`` (no upper bound)."""
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    return (
        alerts.where((F.col("ingested_at") >= since) & F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("alert_count_7d"))
    )


def newest_asset_struct() -> Column:
    """Ordering struct of an asset row: newest ingestion, then larger payload text."""
    return F.struct(
        F.col("ingested_at").alias("t"),
        F.col("payload").alias("p"),
        F.col("endorsed").alias("endorsed"),
        F.col("owner").alias("owner"),
        F.col("steward").alias("steward"),
        F.col("lineage_present").alias("lineage_present"),
    )


def latest_assets(assets: DataFrame) -> DataFrame:
    """Endorsement, owner, steward and lineage from the newest whole row of each name."""
    best = (
        assets.where(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(F.max(newest_asset_struct()).alias("a"))
    )
    return best.select(
        "dataset_name",
        F.col("a.endorsed").alias("endorsed"),
        F.col("a.owner").alias("owner"),
        F.col("a.steward").alias("steward"),
        F.col("a.lineage_present").alias("lineage_present"),
    )


def join_evidence(
    inventory: DataFrame, monitor_n: DataFrame, alert_n: DataFrame, asset_facts: DataFrame, report_date: Column
) -> DataFrame:
    """Active inventory rows left-joined to per-name evidence, with defaults for the missing."""
    active = active_datasets(inventory)
    joined = (
        active.join(monitor_n, "dataset_name", "left")
        .join(alert_n, "dataset_name", "left")
        .join(asset_facts, "dataset_name", "left")
    )
    monitor_count = F.coalesce(F.col("monitor_count"), F.lit(0)).cast("long")
    return joined.select(
        report_date.alias("report_date"),
        "dataset_id",
        "dataset_name",
        "domain_name",
        "criticality",
        "contains_pii",
        "is_active",
        monitor_count.alias("monitor_count"),
        F.coalesce(F.col("alert_count_7d"), F.lit(0)).cast("long").alias("alert_count_7d"),
        F.coalesce(F.col("endorsed"), F.lit(False)).alias("endorsed"),
        "owner",
        "steward",
        F.coalesce(F.col("lineage_present"), F.lit(False)).alias("lineage_present"),
        F.when(monitor_count > 0, 1).otherwise(0).cast("int").alias("monitored_dataset_flag"),
    )


def dataset_360(
    inventory: DataFrame,
    monitors: DataFrame,
    alerts: DataFrame,
    assets: DataFrame,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """One row per active inventory row with its monitor count, recent alerts and catalog facts."""
    return join_evidence(
        inventory,
        monitor_counts(monitors),
        recent_alert_counts(alerts, as_of),
        latest_assets(assets),
        utc_date(ts_lit(as_of)),
    )


def metric_values(
    monitored: Column, alerts: Column, endorsed: Column, owner: Column, steward: Column, lineage: Column
) -> list[Column]:
    """The five built-in metric scores, in :data:`METRICS` order."""
    owned = owner.isNotNull().cast("int") + steward.isNotNull().cast("int")
    return [
        F.when(monitored == 1, 100.0).otherwise(0.0),
        F.when(alerts == 0, 100.0).when(alerts <= 3, 85.0).otherwise(60.0),
        F.when(endorsed, 100.0).otherwise(40.0),
        F.when(owned == 2, 100.0).when(owned == 1, 70.0).otherwise(30.0),
        F.when(lineage, 100.0).otherwise(50.0),
    ]


def metric_scores(d360: DataFrame) -> DataFrame:
    """Unpivot each 360 row into its five weighted metric rows in one pass."""
    values = metric_values(
        F.col("monitored_dataset_flag"),
        F.col("alert_count_7d"),
        F.col("endorsed"),
        F.col("owner"),
        F.col("steward"),
        F.col("lineage_present"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(mid).alias("metric_id"),
                F.lit(mname).alias("metric_name"),
                F.lit(METRIC_WEIGHT).alias("weight"),
                v.cast("double").alias("metric_score"),
            )
            for (mid, mname), v in zip(METRICS, values)
        ]
    )
    return d360.select("report_date", "dataset_id", "dataset_name", "domain_name", F.inline(rows))


def dataset_scores(metrics: DataFrame) -> DataFrame:
    """Weighted mean metric score per (date, id, name, domain) with its band."""
    agg = metrics.groupBy("report_date", "dataset_id", "dataset_name", "domain_name").agg(
        F.sum(F.col("metric_score") * F.col("weight")).alias("_points"),
        F.sum("weight").alias("_weight"),
    )
    score = F.when(F.col("_weight") != 0, F.col("_points") / F.col("_weight"))
    return agg.select(
        "report_date",
        "dataset_id",
        "dataset_name",
        "domain_name",
        score.alias("dataset_score"),
        score_band(score).alias("dataset_status"),
    )


def domain_scores(datasets: DataFrame) -> DataFrame:
    """Plain mean of dataset scores per (date, domain); a null domain is its own group."""
    agg = datasets.groupBy("report_date", "domain_name").agg(
        F.avg("dataset_score").alias("domain_score"),
        F.count(F.lit(1)).alias("dataset_count"),
    )
    return agg.select(
        "report_date",
        "domain_name",
        "domain_score",
        score_band(F.col("domain_score")).alias("domain_status"),
        "dataset_count",
    )


def domain_coverage(d360: DataFrame) -> DataFrame:
    """Per domain: how many active datasets are monitored, alerting, endorsed, owned, tracked."""
    return d360.groupBy("domain_name").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.count_if(F.col("monitor_count") > 0).alias("monitored"),
        F.count_if(F.col("alert_count_7d") > 0).alias("alerting"),
        F.count_if(F.col("endorsed")).alias("endorsed"),
        F.count_if(F.col("owner").isNotNull() & F.col("steward").isNotNull()).alias("fully_owned"),
        F.count_if(F.col("lineage_present")).alias("with_lineage"),
    )


def unmonitored_datasets(inventory: DataFrame, monitors: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    """Active inventory rows whose name has no monitor row, with their recent alert count."""
    monitored = monitors.where(F.col("dataset_name").isNotNull()).select("dataset_name").distinct()
    rows = (
        active_datasets(inventory)
        .join(monitored, "dataset_name", "left_anti")
        .select("dataset_id", "dataset_name", "domain_name", "business_owner", "technical_owner")
        .distinct()
    )
    return rows.join(recent_alert_counts(alerts, as_of), "dataset_name", "left").select(
        "dataset_id",
        "dataset_name",
        "domain_name",
        "business_owner",
        "technical_owner",
        F.coalesce(F.col("alert_count_7d"), F.lit(0)).cast("long").alias("alert_count_7d"),
    )


def top_alerting(alerts: DataFrame, as_of=None, n: int = 20) -> DataFrame:
    """The ``n`` names with most recent alert rows (count desc, name asc) and their rank."""
    top = recent_alert_counts(alerts, as_of).orderBy(F.desc("alert_count_7d"), F.asc("dataset_name")).limit(n)
    w = F.row_number().over(Window.orderBy(F.desc("alert_count_7d"), F.asc("dataset_name")))
    return top.select(w.cast("int").alias("rank"), "dataset_name", "alert_count_7d")


def evidence_freshness(
    inventory: DataFrame, monitors: DataFrame, alerts: DataFrame, assets: DataFrame, as_of=None
) -> DataFrame:
    """Per active dataset: hours since its newest monitor, alert and catalog row at ``as_of``.

    Rows ingested after ``as_of`` are not yet visible; a feed with no row gives null.
    """
    at = ts_lit(as_of)

    def newest(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("dataset_name").isNotNull() & (F.col("ingested_at") <= at))
            .groupBy("dataset_name")
            .agg(F.max("ingested_at").alias(name))
        )

    def hours(c: str) -> Column:
        return ((F.unix_micros(at) - F.unix_micros(F.col(c))) / F.lit(3_600_000_000)).alias(c.replace("last_", "hours_since_"))

    rows = (
        active_datasets(inventory)
        .select("dataset_id", "dataset_name", "domain_name")
        .distinct()
        .join(newest(monitors, "last_monitor"), "dataset_name", "left")
        .join(newest(alerts, "last_alert"), "dataset_name", "left")
        .join(newest(assets, "last_asset"), "dataset_name", "left")
    )
    return rows.select(
        "dataset_id",
        "dataset_name",
        "domain_name",
        hours("last_monitor"),
        hours("last_alert"),
        hours("last_asset"),
    )
