"""Catalog facts over time: who owned a dataset when, and whom an alert belonged to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmark.operators.asof import latest_as_of
from trustmark.operators.evidence import with_record_id
from trustmark.operators.quality import newest_asset_struct
from trustmark.operators.staging import stage_alerts

FACTS = ["endorsed", "owner", "steward", "lineage_present"]


def facts_by_time(assets: DataFrame) -> DataFrame:
    """The facts of each dataset name at each ingestion time; of several rows the larger payload counts."""
    best = (
        assets.where(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name", "ingested_at")
        .agg(F.max(newest_asset_struct()).alias("a"))
    )
    return best.select("dataset_name", "ingested_at", F.struct(*[F.col(f"a.{c}").alias(c) for c in FACTS]).alias("facts"))


def fact_periods(assets: DataFrame) -> DataFrame:
    """One row per dataset name and longest period without a change of facts.

    ``valid_to`` is the start of the next period, or null for the current one.
    """
    line = Window.partitionBy("dataset_name").orderBy("ingested_at")
    seen = facts_by_time(assets).withColumn("before", F.lag("facts").over(line))
    starts = seen.where(~F.col("facts").eqNullSafe(F.col("before")))
    return starts.select(
        "dataset_name",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(line).alias("valid_to"),
        "facts.*",
    )


def routed_alerts(alerts: DataFrame, assets: DataFrame) -> DataFrame:
    """Every alert with the owner and steward that its dataset had when the alert first came in.

    Rows with the same id are one alert. ``alerts`` are raw rows, ``assets`` staged ones.
    """
    first = (
        with_record_id(alerts, "id")
        .groupBy("record_id")
        .agg(F.max(F.struct((-F.unix_micros("ingested_at")).alias("age"), "payload", "ingested_at")).alias("r"))
        .select("record_id", "r.ingested_at", "r.payload")
    )
    ids = first.select(F.col("record_id").alias("alert_id"), "ingested_at", "payload")
    staged = stage_alerts(ids, keep=["alert_id"]).select("alert_id", "ingested_at", "dataset_name", "severity")
    owned = latest_as_of(
        staged,
        ["dataset_name"],
        "ingested_at",
        facts_by_time(assets),
        ["dataset_name"],
        "ingested_at",
        F.struct("facts.owner", "facts.steward"),
        "of",
    )
    return owned.select("alert_id", "ingested_at", "dataset_name", "severity", "of.owner", "of.steward")
