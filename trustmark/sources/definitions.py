"""Definition documents: a JSON object whose list under a key holds one definition per item."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmark.sources.responses import element_json

# The YAML helper runs inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_definitions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per item of the list under ``key`` in each document at ``path``.

    A missing key gives no rows; a value that is not a list fails the job.
    Non-object items are kept and flagged by ``is_object``. A JSON document
    cannot be split, so each file is read whole by one task.
    """
    docs = spark.read.text(path, wholetext=True).select(F.col("value").alias("doc"))
    # The items are parsed one by one: a variant of a whole document has a size limit, beyond which it would be null.
    text = F.get_json_object(F.col("doc"), f"$.{key}")
    arr = F.from_json(F.col("doc"), f"struct<`{key}`: array<variant>>")[key]
    zipped = F.arrays_zip(arr.alias("var"), F.from_json(text, "array<string>").alias("txt"))
    not_list = text.isNotNull() & arr.isNull()
    items = docs.select(
        F.posexplode(
            F.when(not_list, F.raise_error(F.lit(f"definition key '{key}' does not hold a list"))).otherwise(zipped)
        ).alias("position", "e")
    )
    var = F.col("e.var")
    return items.select(
        F.lit(key).alias("doc_key"),
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.try_variant_get(var, "$", "map<string,variant>").isNotNull(), F.lit(False)).alias("is_object"),
        element_json(var, F.col("e.txt")).alias("item"),
    )


def _yaml_items(key: str):
    import json

    import pandas as pd
    import yaml

    def parse(batches):
        for pdf in batches:
            out = []
            for doc in pdf["doc"]:
                data = yaml.safe_load(doc) if doc else None
                items = data.get(key) if isinstance(data, dict) else None
                if items is None:
                    continue
                if not isinstance(items, list):
                    raise ValueError(f"definition key '{key}' does not hold a list")
                objects = [i for i in items if isinstance(i, dict)]
                for pos, item in enumerate(objects):
                    out.append((key, pos, True, json.dumps(item, default=str, separators=(",", ":"))))
            yield pd.DataFrame.from_records(out, columns=["doc_key", "position", "is_object", "item"])

    return parse


def read_yaml_definitions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per mapping under ``key`` of each YAML document; non-mapping items are dropped.

    YAML has no Spark reader, so each whole document is parsed by a small
    helper inside ``mapInPandas``; Spark spreads the documents over tasks.
    """
    docs = spark.read.text(path, wholetext=True).select(F.col("value").alias("doc"))
    return docs.mapInPandas(_yaml_items(key), "doc_key string, position int, is_object boolean, item string")
