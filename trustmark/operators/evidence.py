"""Evidence hygiene and monitoring: unlisted names, bad payloads, repeats, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmark.functions import first_field, is_json_object, is_valid_json, utc_date, with_fields
from trustmark.functions.json import as_written
from trustmark.operators.staging import ASSET_NAME_FIELDS, EVIDENCE_NAME_FIELDS

FEEDS = ("monitors", "alerts", "assets")


def tagged_names(monitors: DataFrame, alerts: DataFrame, assets: DataFrame) -> DataFrame:
    """``(feed, dataset_name, ingested_at)`` for every staged row with a name."""
    parts = [
        df.where(F.col("dataset_name").isNotNull()).select(F.lit(feed).alias("feed"), "dataset_name", "ingested_at")
        for feed, df in zip(FEEDS, (monitors, alerts, assets))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unlisted_names(names: DataFrame, inventory: DataFrame) -> DataFrame:
    """Evidence names no inventory row carries, with row counts and last ingestion per feed."""
    per_name = names.groupBy("feed", "dataset_name").agg(
        F.count(F.lit(1)).alias("evidence_rows"), F.max("ingested_at").alias("last_ingested_at")
    )
    listed = inventory.where(F.col("dataset_name").isNotNull()).select("dataset_name").distinct()
    return per_name.join(listed, "dataset_name", "left_anti").select(
        "feed", "dataset_name", "evidence_rows", "last_ingested_at"
    )


def classify_payloads(raw: DataFrame, feed: str, name_fields: list[str]) -> DataFrame:
    """Every raw row with its first defect (null, unparsable, not an object, no name) or null."""
    df = with_fields(raw, "payload", name_fields)
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~is_valid_json(F.col("payload")), F.lit("invalid_json"))
        .when(~is_json_object(F.col("payload")), F.lit("not_object"))
        .when(first_field(name_fields).isNull(), F.lit("no_name"))
    )
    return df.select(F.lit(feed).alias("feed"), "ingested_at", reason.alias("reason"), "payload")


def bad_payloads(monitor_raw: DataFrame, alert_raw: DataFrame, asset_raw: DataFrame) -> DataFrame:
    """Raw rows the scorecard cannot use, one reason each; repeats stay repeated."""
    parts = [
        classify_payloads(monitor_raw, "monitors", EVIDENCE_NAME_FIELDS),
        classify_payloads(alert_raw, "alerts", EVIDENCE_NAME_FIELDS),
        classify_payloads(asset_raw, "assets", ASSET_NAME_FIELDS),
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrows.where(F.col("reason").isNotNull())


def repeat_report(monitor_raw: DataFrame, alert_raw: DataFrame) -> DataFrame:
    """Rows, distinct records and exact duplicates per feed and dataset name.

    Three nested aggregations instead of two ``count(distinct)``: the finest
    level (record, ingestion, payload digest) is combined map-side, so a hot
    dataset never reaches one reducer as raw rows and payload text is never
    shuffled -- only a SHA-256 digest of it.
    """

    def identify(raw: DataFrame, feed: str, id_field: str) -> DataFrame:
        fields = EVIDENCE_NAME_FIELDS + [id_field]
        df = with_fields(raw.where(F.col("payload").isNotNull()), "payload", fields)
        return df.select(
            F.lit(feed).alias("feed"),
            F.lower(F.trim(first_field(EVIDENCE_NAME_FIELDS))).alias("dataset_name"),
            as_written(F.col("payload"), id_field, F.col(f"f_{id_field}")).alias("record_id"),
            "ingested_at",
            F.sha2(F.col("payload"), 256).alias("digest"),
        ).where(F.col("dataset_name").isNotNull() & F.col("record_id").isNotNull())

    rows = identify(monitor_raw, "monitors", "monitor_id").unionByName(identify(alert_raw, "alerts", "id"))
    copies = rows.groupBy("feed", "dataset_name", "record_id", "ingested_at", "digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_record = copies.groupBy("feed", "dataset_name", "record_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_copies")
    )
    out = per_record.groupBy("feed", "dataset_name").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("n") - F.col("distinct_copies")).alias("exact_duplicates"),
    )
    return out.select(
        "feed",
        "dataset_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("records").cast("long").alias("records"),
        (F.col("rows") - F.col("records")).cast("long").alias("repeated_rows"),
        F.col("exact_duplicates").cast("long").alias("exact_duplicates"),
    )


def approx_daily_names(names: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct names per feed and UTC day from mergeable HLL sketches.

    A sketch holds at most 2^lg_config_k small registers whatever the data
    size; in its sparse mode (small days) the estimate is exact.
    """
    return names.groupBy("feed", utc_date(F.col("ingested_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dataset_name", lg_config_k)).alias("approx_names")
    )


def heavy_hitters(names: DataFrame, min_share: float = 0.01, max_tracked: int = 10000) -> DataFrame:
    """Names holding a large share of rows, found with a frequent-items sketch.

    The sketch keeps at most ``max_tracked`` counters per partial aggregate;
    names above ``min_share`` are guaranteed candidates and the reported share
    is cut at three quarters of ``min_share`` to exclude the rare ones.
    """
    k = int(1.0 / (min_share / 2)) + 1
    sketch = names.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(dataset_name, {k}, {max_tracked})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t"))
    share = F.col("t.count") / F.col("total")
    return items.where(share >= min_share * 0.75).select(
        F.col("t.item").alias("dataset_name"), share.cast("double").alias("approx_share")
    )


def usable_payloads(raw: DataFrame, feed: str) -> DataFrame:
    """The raw rows of one feed that pass every check, ready for staging (the complement of the quarantine)."""
    names = ASSET_NAME_FIELDS if feed == "assets" else EVIDENCE_NAME_FIELDS
    classified = classify_payloads(raw, feed, names)
    return classified.where(F.col("reason").isNull()).select("ingested_at", "payload")


# The payload field that identifies a record, per feed.
RECORD_IDS = {"monitors": "monitor_id", "alerts": "id", "assets": "id"}


def with_record_id(raw: DataFrame, field: str, wanted: bool = True) -> DataFrame:
    """Raw rows with the text of their id field as ``record_id``, or with ``wanted`` false those without an id."""
    named = raw.select("ingested_at", "payload", F.json_tuple("payload", field).alias("record_id"))
    named = named.withColumn("record_id", as_written(F.col("payload"), field, F.col("record_id")))
    usable = F.col("record_id").isNotNull() & is_valid_json(F.col("payload"))
    return named.where(usable if wanted else ~usable)


def newest_versions(raw: DataFrame, field: str) -> DataFrame:
    """One row per record: its newest payload, when it was first and last ingested, and how many rows it had."""
    agg = with_record_id(raw, field).groupBy("record_id").agg(
        F.max(F.struct("ingested_at", "payload")).alias("r"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("record_id", "r.ingested_at", "r.payload", "first_ingested_at", "copies")
