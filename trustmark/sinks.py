"""Writing results: appends, overwrites and insert-only merges on parquet tables.

Tables are folders of parquet files under a layout root (a shared location
on a cluster). Appends write new files only, so a lost executor's retried
task never leaves a partial table behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from trustmark.session import checkpoint_root


@dataclass(frozen=True)
class Layout:
    """Where each layer's tables live: ``<root>/<layer>/<table>``."""

    root: str
    raw: str = "raw"
    staging: str = "staging"
    mart: str = "mart"
    maturity: str = "maturity"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{getattr(self, layer)}/{table}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop-compatible file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file, in whatever store it lies."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def ensure_table(spark: SparkSession, path: str, schema: StructType | str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with ``schema`` (a struct or DDL) unless one already exists; existing data is left alone."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; with ``partition_by`` the table is laid out by those columns."""
    if partition_by:  # a few files for each value: large ones are split, small ones share a task
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table's contents (an empty frame empties it)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], **counts: Column) -> dict[str, int]:
    """Write rows in place of those that their partitions have; other partitions stay, so a repeated run adds nothing.

    Returns the value of each of ``counts``, aggregates over the rows, observed in the pass that writes them.
    """
    df = df.hint("rebalance", *partition_by)
    seen = Observation()
    if counts:
        df = df.observe(seen, *(c.alias(name) for name, c in counts.items()))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return seen.get if counts else {}


def store_batch(rows: DataFrame, path: str, schema: str, batch: str, env_folders: bool = True) -> None:
    """Store the rows of one batch of runs, cast to the table's types, in place of those the batch had before.

    The table is partitioned by ``batch`` (a plain name such as a day) and ``env``; ``schema`` (DDL) has both. Without
    ``env_folders`` it has only the batches' folders, whose rows are sorted by ``env``: so the number of files follows the
    data, not the environments. Keep to one of the two in each table.
    """
    typed = align_to_schema(rows, StructType.fromDDL(schema)).hint("rebalance", "env")
    if not env_folders:
        typed.sortWithinPartitions("env").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={batch}")
        return
    # Tasks put their files in place themselves; one process would take long to move those of many environments.
    writer = typed.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.option("partitionOverwriteMode", "static").partitionBy("env").parquet(f"{path}/batch={batch}")


def append_if_requested(df: DataFrame, path: str, mode: str | None) -> bool:
    """Append only when ``mode`` (trimmed, lower-cased) is ``append``; anything else is a dry run."""
    if (mode or "").strip().lower() != "append":
        return False
    append(df, path)
    return True


def insert_missing(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the source rows whose keys the table lacks; never updates. Returns the rows added.

    Safe for one writer at a time (parquet has no transactional merge).
    """
    if table_exists(spark, path):
        existing = spark.read.schema(source.schema).parquet(path)
        missing = source.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    else:
        missing = source
    # Pin the rows to add before the table changes under the anti-join.
    checkpoint_root(spark)
    missing = missing.checkpoint(eager=True)
    append(missing, path)
    return missing


def read(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a table written by this module (give ``schema`` for tables that may still be empty)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns the target also has to the target's types; nothing added, dropped or moved."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[df[c].cast(types[c]).alias(c) if c in types else df[c] for c in df.columns])


__all__ = [
    "Layout",
    "align_to_schema",
    "append",
    "append_if_requested",
    "ensure_table",
    "insert_missing",
    "overwrite",
    "read",
    "remove",
    "replace_partitions",
    "store_batch",
    "table_exists",
    "versions",
]


def ensure_tables(spark: SparkSession, layout: Layout) -> list[str]:
    """Create every missing table of the layout, empty and typed; existing data is left alone."""
    from trustmark.schemas import TABLES

    created = []
    for (layer, table), (schema, partition_by) in TABLES.items():
        path = layout.path(layer, table)
        if not table_exists(spark, path):
            ensure_table(spark, path, schema, partition_by)
            created.append(path)
    return created


def read_history(spark: SparkSession, path: str, env: str | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Scan an env-partitioned history table; with ``env`` only that partition is read."""
    from pyspark.sql import functions as F

    df = read(spark, path, schema)
    return df if env is None else df.where(F.col("env") == env)


def payload_rows(records: DataFrame, as_of=None) -> DataFrame:
    """Records serialised as JSON payload rows stamped ``ingested_at = as_of``."""
    from pyspark.sql import functions as F

    from trustmark.session import ts_lit

    return records.select(ts_lit(as_of).alias("ingested_at"), F.to_json(F.struct(*records.columns)).alias("payload"))


def append_payloads(records: DataFrame, path: str, as_of=None) -> bool:
    """Append records to a raw payload table; an empty input writes nothing. True when written."""
    if records.isEmpty():
        return False
    append(payload_rows(records, as_of), path)
    return True


def replace_payloads(records: DataFrame, path: str, as_of=None) -> None:
    """Replace a definition table's contents with these records (an empty input empties it)."""
    overwrite(payload_rows(records, as_of), path)
