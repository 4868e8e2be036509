"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and works on what the stage before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmark.llm import decontamination, labels, line_dedup, packing, queries, similarity_join
from trustmark.llm.encode import tokenizer_file
from trustmark.session import checkpoint_root
from trustmark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the quality classifier passes."""
    scored = labels.add_score(docs, queries.quality_model(spark, base_dir), *docs.columns, name="__quality")
    return scored.where(F.col("__quality") >= queries.QUALITY_BAR).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the lines that a source repeats on many of its documents; every document stays."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return similarity_join.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(found.where(F.col("n_hit") > 0), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared checkpoint folder before the next reads it."""
    docs, root = read_table(spark, base_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
