"""Expansions whose product *is* the output: every environment gets every check, every name every day.

The small side (a checklist, the metric definitions, global winners per check)
is gathered once by a scalar subquery and ``inline``-d into each row, which
ships it to every task like a broadcast; day grids are generated per row with
``sequence``. No join is planned for either.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_each(df: DataFrame, small: DataFrame) -> DataFrame:
    """Every row of ``df`` paired with every row of ``small`` (a bounded list such as the checklist)."""
    items = small.select(F.collect_list(F.struct(*[F.col(c) for c in small.columns]))).scalar()
    return df.select("*", F.inline(items))


def with_days(df: DataFrame, first: date, last: date, name: str = "day") -> DataFrame:
    """Every row of ``df`` repeated for each calendar day in ``[first, last]``."""
    return df.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


# Parts that the second side of a product is dealt to.
PARTS = 16


def with_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Every row of ``df`` paired with every row of ``other``, where that product is the output and either side grows.

    ``other`` is dealt to PARTS parts and each row of ``df`` meets each part once, by an equal part number. So one
    plan serves every size, and the planner broadcasts, shuffles and splits it like any other join.
    """
    part = F.pmod(F.xxhash64(*other.columns), F.lit(PARTS)).cast("int")
    dealt = df.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(other.withColumn("_part", part), "_part").drop("_part")
