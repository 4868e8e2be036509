"""Staging: project raw JSON payload tables into typed, named rows.

Raw tables are ``(ingested_at timestamp, payload string)``. Each stager parses
a payload once (``json_tuple``), keeps every row (repeats included) and
normalises the dataset name with :func:`name_key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmark.functions import first_field, name_key, parse_bool, utc_date, with_fields

# Field aliases, in the order they are tried.
EVIDENCE_NAME_FIELDS = ["dataset_name", "dataset", "table_name", "table"]
ASSET_NAME_FIELDS = ["name", "title", "dataset_name", "table_name"]

METRIC_FIELDS = [
    "metric_id",
    "metric_name",
    "section",
    "weight",
    "formula",
    "threshold_green",
    "threshold_yellow",
    "threshold_red",
    "owner_team",
    "description",
]
DATASET_FIELDS = [
    "dataset_id",
    "dataset_name",
    "domain_name",
    "business_owner",
    "technical_owner",
    "criticality",
    "sla_freshness",
    "contains_pii",
    "is_active",
    "notes",
]


def stage_monitors(raw: DataFrame) -> DataFrame:
    """Monitor rows with a normalised dataset name; null payloads dropped."""
    df = with_fields(raw.where(F.col("payload").isNotNull()), "payload", EVIDENCE_NAME_FIELDS)
    return df.select(
        "ingested_at",
        name_key(first_field(EVIDENCE_NAME_FIELDS)).alias("dataset_name"),
        "payload",
    )


def stage_alerts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Alert rows with name, UTC alert date of ingestion and severity (or priority) as given.

    ``keep`` names further columns of ``raw`` to carry along.
    """
    fields = EVIDENCE_NAME_FIELDS + ["severity", "priority"]
    df = with_fields(raw.where(F.col("payload").isNotNull()), "payload", fields)
    return df.select(
        *keep,
        "ingested_at",
        utc_date(F.col("ingested_at")).alias("alert_date"),
        name_key(first_field(EVIDENCE_NAME_FIELDS)).alias("dataset_name"),
        F.coalesce(F.col("f_severity"), F.col("f_priority")).alias("severity"),
        "payload",
    )


def stage_assets(raw: DataFrame) -> DataFrame:
    """Catalog assets: name, endorsement, owner, steward and lineage per row."""
    fields = ASSET_NAME_FIELDS + [
        "endorsed",
        "endorsed_flag",
        "owner",
        "owner_name",
        "steward",
        "steward_name",
        "lineage_present",
        "has_lineage",
    ]
    fields = list(dict.fromkeys(fields))
    df = with_fields(raw.where(F.col("payload").isNotNull()), "payload", fields)
    return df.select(
        "ingested_at",
        name_key(first_field(ASSET_NAME_FIELDS)).alias("dataset_name"),
        parse_bool(F.coalesce(F.col("f_endorsed"), F.col("f_endorsed_flag"), F.lit("false"))).alias("endorsed"),
        F.coalesce(F.col("f_owner"), F.col("f_owner_name")).alias("owner"),
        F.coalesce(F.col("f_steward"), F.col("f_steward_name")).alias("steward"),
        parse_bool(F.coalesce(F.col("f_lineage_present"), F.col("f_has_lineage"), F.lit("false"))).alias(
            "lineage_present"
        ),
        "payload",
    )


def stage_metric_definitions(raw: DataFrame) -> DataFrame:
    """The ten metric definition fields; weight as a double (null when not numeric text)."""
    df = with_fields(raw, "payload", METRIC_FIELDS)
    cols = [F.col("ingested_at")]
    for name in METRIC_FIELDS:
        c = F.col(f"f_{name}")
        cols.append((c.try_cast("double") if name == "weight" else c).alias(name))
    return df.select(*cols)


def stage_critical_datasets(raw: DataFrame) -> DataFrame:
    """Critical-dataset inventory with typed flags and a normalised name; nothing filtered."""
    df = with_fields(raw, "payload", DATASET_FIELDS)
    return df.select(
        "ingested_at",
        F.col("f_dataset_id").alias("dataset_id"),
        name_key(F.col("f_dataset_name")).alias("dataset_name"),
        F.col("f_domain_name").alias("domain_name"),
        F.col("f_business_owner").alias("business_owner"),
        F.col("f_technical_owner").alias("technical_owner"),
        F.col("f_criticality").alias("criticality"),
        F.col("f_sla_freshness").alias("sla_freshness"),
        parse_bool(F.col("f_contains_pii")).alias("contains_pii"),
        parse_bool(F.col("f_is_active")).alias("is_active"),
        F.col("f_notes").alias("notes"),
    )


def active_datasets(inventory: DataFrame) -> DataFrame:
    """Inventory rows that count as active: is_active true or null (only false drops a row)."""
    return inventory.where(F.coalesce(F.col("is_active"), F.lit(True)))
