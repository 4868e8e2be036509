"""Removing lines that a site repeats on many of its pages: menus, notices, footers.

The share is taken within each site, so a line common on one site stays where it is rare.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmark.session import checkpoint_root

#: Pages are near copies from this similarity on.
SIMILAR = 0.8


def _lines(text: Column) -> Column:
    """``key, words`` of each line: a 64-bit hash, null for a blank line, and its number of words. Outer white space doesn't count."""
    key = lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))).alias("key")
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(key(x), F.regexp_count(x, F.lit(r"\S+")).alias("words")))


def _near_copy(lines: Column, frequent: Column) -> Column:
    """Whether frequent lines hold so many of a page's words that another page with them is a near copy.

    Two pages that share s words and have o others each are similar by s / (s + 2 o).
    """
    weigh = lambda total, x: total + x["words"] * F.when(F.array_contains(frequent, x["key"]), 1 - SIMILAR).otherwise(-2 * SIMILAR)
    return F.aggregate(F.filter(lines, lambda x: x["key"].isNotNull()), F.lit(0.0), weigh) > 1e-9


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows from a table under the checkpoint folder, whose size tells the planner whether to broadcast them."""
    path = f"{checkpoint_root(rows.sparkSession)}/boilerplate-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_share: float, min_pages: int) -> DataFrame:
    """The hashes of each site's frequent lines: ``host, lines, frames``.

    ``frames`` are those that are as frequent on pages that aren't near copies of each other; the rest may be the
    content of a page with many near copies. A site's list can't outgrow its average number of lines a page divided by ``max_share``.
    """
    own = pages.select(F.col(host).alias("host"), _lines(F.col(text)).alias("own"))
    keys = lambda: F.array_distinct(F.filter(F.transform("own", lambda x: x["key"]), lambda x: x.isNotNull()))
    totals = own.groupBy("host").agg(F.count("*").alias("pages"))

    def frequent(lines: DataFrame) -> DataFrame:
        counts = lines.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).alias("c")
        return counts.join(totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host"))).where(F.col("n") > max_share * F.col("pages")).select("c.host", "key")

    found = frequent(own.select("host", F.explode(keys()).alias("key")))
    sites = _stored(found.groupBy(F.col("host").alias("site")).agg(F.collect_list("key").alias("lines")))
    framed = own.join(sites, F.col("host").eqNullSafe(F.col("site"))).where(~_near_copy(F.col("own"), F.col("lines")))
    frames = frequent(framed.select("host", F.explode(F.array_intersect(keys(), "lines")).alias("key"))).groupBy("host").agg(F.collect_list("key").alias("frames"))
    both = sites.join(frames, F.col("site").eqNullSafe(F.col("host")), "left")
    return _stored(both.select(F.col("site").alias("host"), "lines", F.coalesce("frames", F.array().cast("array<long>")).alias("frames")))


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", max_share: float = 0.05, min_pages: int = 5, dropped: str | None = None
) -> DataFrame:
    """The same rows and columns, without the lines that more than ``max_share`` of their site's pages have.

    A line must also be on ``min_pages`` pages; on one page it counts once, and blank lines stay. Near copies of a page
    don't make its content boilerplate: where such lines hold nearly all words, so that pages with them are similar by
    0.8, only those go that are as frequent on the site's other pages. A page that would lose everything stays whole.
    Pages with a null site form a site of their own; a null text stays null, and no rows give no rows. ``dropped`` names
    a column for the number of lines that went.
    """
    found = boilerplate_lines(pages, host, text, max_share, min_pages).select(F.col("host").alias("__host"), F.col("lines").alias("__lines"), F.col("frames").alias("__frames"))
    rows = pages.join(found, pages[host].eqNullSafe(found["__host"]), "left")
    rows = rows.withColumn("__lines", F.when(F.col("__lines").isNotNull(), F.when(_near_copy(_lines(F.col(text)), F.col("__lines")), F.col("__frames")).otherwise(F.col("__lines"))))
    lines = F.split(F.col(text), "\n")
    keep = F.filter(lines, lambda x: F.coalesce((F.trim(x) == "") | ~F.array_contains("__lines", F.xxhash64(F.trim(x))), F.lit(True)))
    rows = rows.withColumn("__kept", F.when(F.col("__lines").isNotNull(), keep))
    changed = F.exists("__kept", lambda x: F.trim(x) != "")
    if dropped:
        rows = rows.withColumn(dropped, F.coalesce(F.when(changed, F.size(lines) - F.size("__kept")), F.lit(0)))
    new = F.when(changed, F.array_join("__kept", "\n")).otherwise(F.col(text))
    return rows.withColumn(text, new).drop("__host", "__lines", "__frames", "__kept")
