"""Reading the parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``.

    Feeds may repeat a key within a JSON object. The session is set to keep its last value; by default such a
    document would count as unreadable.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
