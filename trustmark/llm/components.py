"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmark.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links (a, b)``; the root is the smallest node it is connected to.

    Every round points each node's larger neighbours, then its smaller ones, at its smallest neighbour, until each
    component is a star. The number of links never grows, minima are taken before the shuffle, and each round is
    written to the shared checkpoint folder. Links of a node to itself count; without links there are no nodes.
    """
    checkpoint_root(links.sparkSession)
    state = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (seen := state(now)) != before:
        before = seen
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        now = both.join(least, "a").where(F.col("b") >= F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        now = now.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        now = now.select("x.a", "x.b").distinct().checkpoint()
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
