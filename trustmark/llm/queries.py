"""The corpus operators applied to whole tables: each job takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmark.llm import decontamination, exact_dedup, labels, line_dedup, packing, personal_data, phrases, quality, secrets, sharding, similarity_join, token_files, toxicity
from trustmark.llm.encode import tokenizer_file
from trustmark.session import checkpoint_root
from trustmark.sources.tables import read_table

#: Rows that the finders of personal data and secrets are fitted to at most.
TRAINING_ROWS = 2000

#: The least probability of being good with which a document passes.
QUALITY_BAR = 0.3


def cleaned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents, and how many lines went."""
    docs = read_table(spark, base_dir, "documents")
    cleaned = line_dedup.drop_boilerplate(docs, dropped="dropped_lines")
    return cleaned.select("doc_id", "source", "dropped_lines", "text")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens, with a checksum of each piece."""
    packed = packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's tokens to ORC files and return each document's place and checksum as read back."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_index(spark, path)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the id that stays among documents of equal text."""
    return exact_dedup.duplicate_groups(read_table(spark, base_dir, "documents"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in passages of benchmark items, and those items."""
    found = decontamination.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids",
    )


def quality_model(spark: SparkSession, base_dir: str) -> quality.QualityModel:
    """The quality classifier, fitted to labelled documents outside the held-out fold."""
    learnt = read_table(spark, base_dir, "labels").where(labels.fold("doc_id", 5) != 0)
    return quality.train(labels.training_rows(read_table(spark, base_dir, "documents"), learnt, "quality"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being good text, and whether it passes the bar of 0.3."""
    scored = labels.add_score(read_table(spark, base_dir, "documents"), quality_model(spark, base_dir), "doc_id")
    return scored.select("doc_id", (labels.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic; ``predicted`` has one bar, ``flagged`` that of the document's language."""
    docs = read_table(spark, base_dir, "documents")
    learnt = read_table(spark, base_dir, "labels").where(labels.fold("doc_id", 3) != 1)
    model = toxicity.train(labels.training_rows(docs, learnt, "toxic", "lang"))
    scored = labels.add_score(docs, model, "doc_id", "lang")
    return scored.select(
        "doc_id", (labels.fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        (F.col("score") >= model.threshold(F.col("lang"))).alias("flagged"),
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the pattern matches, and all spans as text."""
    docs = read_table(spark, base_dir, "documents")
    field = personal_data.train(personal_data.training_texts(docs, TRAINING_ROWS // 2))
    found = personal_data.personal_data(docs, field)
    shown = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    certain = F.filter("spans", lambda x: x["certain"])
    count = lambda kind: F.size(F.filter(certain, lambda x: x["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(shown(certain), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string in the documents that might be a credential, with the forest's verdict."""
    docs = read_table(spark, base_dir, "documents")
    return secrets.find_secrets(docs, secrets.SecretFinder.fit_table(docs, TRAINING_ROWS))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and the number of documents similar to it."""
    return similarity_join.similar_documents(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 equal shards, and its shard once there is one more."""
    placed = sharding.assign_shards(read_table(spark, base_dir, "documents"), [1] * 24, [1])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def strongest_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.top_phrases(read_table(spark, base_dir, "documents"))
