"""Exact duplicates of texts, with frequent texts settled apart from the shuffle.

A Misra-Gries summary (``freqItems``) names every digest that a given share of the rows has. Their groups are
counted exactly, map-side first, and the few winners are broadcast: at most one for each share, whatever the input.
Only the other digests are shuffled by their value, so no task gets a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmark.session import checkpoint_root

#: Texts that this share of all rows has are settled by broadcast; there are at most ``1 / FREQUENT`` of them.
FREQUENT = 0.001


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", frequent: float = FREQUENT) -> DataFrame:
    """For each row: the id that stays among rows of equal text (the largest), the group's size and the text's digest.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. A null text counts as empty. Texts are equal when
    their UTF-8 bytes are. Repeated rows count each; an id that occurs twice with one text is kept in both rows.
    No rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select(
        F.col(doc_id).alias("doc_id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256")
    ).checkpoint()

    group = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    named = digests.stat.freqItems(["text_sha256"], frequent).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = digests.join(F.broadcast(named), "text_sha256", "left_semi").groupBy("text_sha256").agg(*group).checkpoint()

    settled = digests.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", F.max("doc_id").over(same_text).alias("keep_id"), F.count("*").over(same_text).alias("group_size")
    )
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose id stays, with all their columns."""
    dropped = duplicate_groups(docs, doc_id, text).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs[doc_id] == dropped["dropped_id"], "left_anti")
