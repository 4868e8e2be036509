"""Run one job and write its result: ``spark-submit -m trustmark <job> <base_dir> <out_path>``.

Jobs are the ``(spark, base_dir)`` functions of :mod:`trustmark.plans` and
:mod:`trustmark.streaming.jobs`; the result is written as parquet (or shown
when no output path is given). Gate and validation jobs fail the run once
their result is written, if it holds a blocked deployment or a violation.
"""

from __future__ import annotations

import argparse
import sys

from trustmark.plans import daily, gate, ingest, maturity, published, quality, validation
from trustmark.streaming import jobs as streaming

MODULES = (quality, maturity, gate, ingest, daily, published, validation, streaming)

# What fails a run after its result is written.
FINAL_CHECKS = {"release_gate": gate.enforce, "validate_check_definitions": maturity.stop_on_violations, "validate_manifest": validation.require_valid}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trustmark", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"trustmark-{args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    df = find_job(args.job)(spark, args.base_dir)
    if args.out_path:
        df.write.mode(args.mode).parquet(args.out_path)
    else:
        df.show(50, truncate=False)
        print(f"{df.count()} rows in all; give an output path to keep them")
    if args.job in FINAL_CHECKS:
        FINAL_CHECKS[args.job](df)
    return 0


if __name__ == "__main__":
    sys.exit(main())
