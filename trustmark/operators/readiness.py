"""Periods in which an environment was Not Ready.

An environment is Not Ready while at least one Security check fails. Each check's reports are reduced to the moments
at which it starts or stops failing; the running number of failing checks gives the periods.

An environment takes over the reports for all environments until it has its own, which makes far more rows than the log
has. They are brought together by environment once, and every later step works on them where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmark.operators.expand import with_all, with_each
from trustmark.operators.maturity import SECURITY_DIMENSION, status_envs
from trustmark.session import checkpoint_root


def state_changes(rows: DataFrame, keys: list[str], time: str, state: str) -> DataFrame:
    """The rows whose boolean ``state`` differs from the key's row before; it is false before the first row.

    A key has at most one row for each time.
    """
    before = F.lag(state, 1, False).over(Window.partitionBy(*keys).orderBy(time))
    return rows.withColumn("_before", before).where(F.col(state) != F.col("_before")).drop("_before")


def not_ready_periods(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Each environment's longest unbroken periods with a failing Security check, and the checks that failed in them.

    Reports for all environments count for a check until the environment's first report of its own. Of several reports
    at one time the larger status counts, as in scoring. The end of a period is null while it lasts.
    """
    checkpoint_root(log.sparkSession)
    security = catalog.where(F.col("dimension") == SECURITY_DIMENSION).select("check_id")
    reports = (
        log.join(security, "check_id", "left_semi")
        .groupBy("env", "check_id", "updated_at")
        .agg(F.coalesce(F.max("status") == "Fail", F.lit(False)).alias("failing"))
        .checkpoint()
    )
    own = reports.where(F.col("env").isNotNull() & (F.col("env") != ""))
    everywhere = state_changes(reports.where(F.col("env").isNull()).drop("env"), ["check_id"], "updated_at", "failing")
    first_own = own.groupBy("env", "check_id").agg(F.min("updated_at").alias("_first"))
    waiting = with_each(status_envs(log), security.distinct()).join(first_own, ["env", "check_id"], "left")
    inherited = (
        with_all(waiting, everywhere.withColumnRenamed("check_id", "_of"))
        .where((F.col("check_id") == F.col("_of")) & (F.col("_first").isNull() | (F.col("updated_at") < F.col("_first"))))
        .drop("_first", "_of")
    )

    changes = state_changes(own.unionByName(inherited).repartition("env"), ["env", "check_id"], "updated_at", "failing")
    moments = changes.groupBy("env", "updated_at").agg(
        F.sum(F.when(F.col("failing"), 1).otherwise(-1)).alias("_change"),
        F.collect_set(F.when(F.col("failing"), F.col("check_id"))).alias("_checks"),
    )
    so_far = Window.partitionBy("env").orderBy("updated_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.withColumn("_failing", F.sum("_change").over(so_far))
    begins = (F.col("_failing") > 0) & (F.col("_failing") == F.col("_change"))
    numbered = counted.withColumn("_begins", begins.cast("int")).withColumn("_period", F.sum("_begins").over(so_far))
    return numbered.groupBy("env", "_period").agg(
        F.min("updated_at").alias("valid_from"),
        F.max(F.when(F.col("_failing") == 0, F.col("updated_at"))).alias("valid_to"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_checks")))).alias("failed_checks"),
    ).drop("_period")
