"""The shortest list of metric fixes that lifts each domain to a wanted score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmark.operators.quality import metric_scores
from trustmark.session import checkpoint_root

GREEN = 90.0
FULL = 100.0


def distinct_metric_scores(d360: DataFrame) -> DataFrame:
    """Metric scores with repeated inventory rows counted once; other inventory columns don't set rows apart."""
    inputs = ["monitored_dataset_flag", "alert_count_7d", "endorsed", "owner", "steward", "lineage_present"]
    return metric_scores(d360.select("report_date", "dataset_id", "dataset_name", "domain_name", *inputs).distinct())


def score_fixes(metrics: DataFrame, bar: float = GREEN) -> DataFrame:
    """For each domain below ``bar``, the metrics to raise to 100 until it gets there, most points first.

    ``metrics`` holds each metric of a dataset once, and every dataset has the same total weight, so a domain's score
    is its points over its weight. Scores and weights are whole numbers, whose sums are exact in a double.

    One sort by domain and gain spreads a large domain over many tasks. Each range then starts from the summed gains
    of the ranges before it, and ranges past the bar are left out before they are numbered.
    """
    checkpoint_root(metrics.sparkSession)
    domains = metrics.groupBy(F.col("domain_name").alias("_domain")).agg(
        F.sum(F.col("metric_score") * F.col("weight")).alias("_points"), F.sum("weight").alias("_weight")
    )
    behind = domains.where(F.col("_points") < F.lit(bar) * F.col("_weight"))
    order = [F.desc("_gain"), F.asc("dataset_id"), F.asc("dataset_name"), F.asc("metric_id")]
    fixes = (
        metrics.where(F.col("metric_score") < FULL)
        .join(behind, F.col("domain_name").eqNullSafe(F.col("_domain")))
        .withColumn("_gain", (F.lit(FULL) - F.col("metric_score")) * F.col("weight"))
        .repartitionByRange("domain_name", *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )

    earlier = Window.partitionBy("_domain").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)

    def before(total: Column, window) -> Column:
        return F.coalesce(F.sum(total).over(window), F.lit(0))

    ranges = (
        fixes.groupBy("_domain", F.col("_range"))
        .agg(F.sum("_gain").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("_domain").alias("_d"),
            F.col("_range").alias("_r"),
            before(F.col("_sum"), earlier).alias("_gained"),
            before(F.col("_n"), earlier).alias("_taken"),
        )
    )
    wanted = F.lit(bar) * F.col("_weight")
    inside = Window.partitionBy("_domain", "_range").orderBy(*order)
    numbered = (
        fixes.join(ranges, F.col("_domain").eqNullSafe(F.col("_d")) & (F.col("_range") == F.col("_r")))
        .where(F.col("_points") + F.col("_gained") < wanted)
        .withColumn("fix_no", F.col("_taken") + F.row_number().over(inside))
        .withColumn("_after", F.col("_points") + F.col("_gained") + F.sum("_gain").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return numbered.where(F.col("_after") - F.col("_gain") < wanted).select(
        "domain_name",
        F.col("fix_no").cast("long").alias("fix_no"),
        "dataset_id",
        "dataset_name",
        "metric_id",
        "metric_score",
        (F.col("_after") / F.col("_weight")).alias("domain_score_after"),
    )
