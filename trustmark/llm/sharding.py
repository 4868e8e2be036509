"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a number for every key, and the best draw takes the record. A draw depends on the key and that shard
alone: another shard takes records only for itself, and one that goes gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmark.session import checkpoint_root


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """``-log(u) / weight``, with u between 0 and 1: the least one of several is each shard's in proportion to its weight."""
    even = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((-F.log(even) / weight).alias("draw"), shard.alias("shard"))


def best_shard(key: Column, weights: Sequence[float], start: int = 0) -> Column:
    """``draw, shard`` of the shard that takes the key; the shards are numbered from ``start``.

    Those of weight 0 take nothing. Equal keys, null among them, share a shard.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    taking = [F.struct(F.lit(start + i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0]
    return F.array_min(F.transform(F.array(*taking), lambda x: _draw(key, x["shard"], x["weight"])))


def assign_shards(docs: DataFrame, weights: Sequence[float], more: Sequence[float] = (), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each record with its shard and its place there.

    Columns: ``doc_id, size`` (bytes of the text as UTF-8 and 8 for the id), ``text_crc32, shard, slot`` (from 0 in each
    shard, without gaps) and ``grown_shard``, the shard once those of the weights ``more`` are added, or null without
    any. Null texts count as empty. Repeated rows share a shard and have slots of their own; no rows give no rows.

    Slots are counted within each part of the input, and over one row for each part and shard, so no task gets a
    whole shard.
    """
    checkpoint_root(docs.sparkSession)
    key, content = F.col(doc_id), F.coalesce(F.col(text), F.lit(""))
    best = best_shard(key, weights)
    grown = F.least(best, best_shard(key, more, len(weights)))["shard"] if more else F.lit(None).cast("int")
    placed = docs.select(
        key.alias("doc_id"), (F.octet_length(content) + F.lit(8).cast("long")).alias("size"), F.crc32(content).alias("text_crc32"),
        best["shard"].alias("shard"), grown.alias("grown_shard"), F.spark_partition_id().alias("part"),
    ).checkpoint()
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("n"))
    before = counts.select("part", "shard", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part", "shard").orderBy("doc_id", "size", "text_crc32"))
    slots = placed.withColumn("within", within).join(before, ["part", "shard"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write the records with all their columns to a new folder, each shard in its own ``shard=<n>``.

    Adaptive execution cuts a large shard into several files. ``docs`` must have no column named ``shard``.
    """
    dealt = docs.withColumn("shard", best_shard(F.col(key), weights)["shard"])
    dealt.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
