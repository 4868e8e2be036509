"""Post-deploy probes: can each table named in a manifest be described and read?"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

REPORT_SCHEMA = "entry_no int, object string, ok boolean, messages array<string>"
DEFAULT_CHECKS = ("describe",)


class ValidationFailure(RuntimeError):
    """At least one manifest entry failed a probe."""


def _probe(spark: SparkSession, name: str, check: str) -> None:
    if check == "describe":
        spark.table(name).schema
    elif check == "query_limit_1":
        spark.table(name).limit(1).collect()


def validate_tables(spark: SparkSession, manifest: Iterable[Mapping]) -> DataFrame:
    """One report row per manifest entry, in order.

    Known checks are ``describe`` (the default) and ``query_limit_1``; other
    names are ignored. A failure ends that entry's checks, not the run.
    """
    rows = []
    for n, entry in enumerate(manifest, start=1):
        name = entry.get("name")
        checks = entry.get("checks") or list(DEFAULT_CHECKS)
        messages = []
        for check in checks:
            if check not in ("describe", "query_limit_1"):
                continue
            try:
                _probe(spark, name, check)
            except Exception as exc:
                messages.append(f"{check} failed: {type(exc).__name__}: {str(exc).splitlines()[0][:200]}")
                break
        rows.append((n, name, not messages, messages))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def validate_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe the tables that ``<base_dir>/manifest.json`` lists: an array of objects with ``name`` and, if wanted, ``checks``."""
    entries = spark.read.schema("name string, checks array<string>").json(f"{base_dir.rstrip('/')}/manifest.json", multiLine=True)
    return validate_tables(spark, [row.asDict() for row in entries.collect()])


def overall(report: DataFrame) -> tuple[bool, int]:
    """(all entries passed, number of entries checked)."""
    from pyspark.sql import functions as F

    row = report.agg(F.count(F.lit(1)).alias("checked"), F.count_if(~F.col("ok")).alias("failed")).first()
    return row.failed == 0, row.checked


def require_valid(report: DataFrame) -> None:
    """Fail the run at the end when any entry failed."""
    ok, checked = overall(report)
    if not ok:
        raise ValidationFailure(f"table validation failed ({checked} checked)")
