"""The listed names nearest to misspelt ones, without comparing every pair.

Names that are equal but for white space are matched first. Each other name is cut into three parts for each edit
allowed. Edits touch few of them, so names meet on hashes of all parts but those few. Where many listed names share such
a hash, names meet on their shortened forms instead: two names within ``d`` edits of each other become equal once at most
``d`` characters are left out of each. There are hundreds of these, but few names share one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import accumulate, combinations, pairwise, product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmark.functions import strip_all
from trustmark.session import checkpoint_root

#: Names over this many characters never meet on shortened forms, whose number grows with the square of the length.
LONG = 128
#: Listed names that may share a hash of parts before shortened forms are used.
CROWD = 32


def _one_left_out(text: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))),
    )


def _shortened(text: Column, distance: int) -> Column:
    """Hashes of the text with up to ``distance`` characters left out."""
    forms = latest = F.array(text)
    for _ in range(distance):
        latest = F.array_distinct(F.flatten(F.transform(latest, _one_left_out)))
        forms = F.concat(forms, latest)
    return F.transform(F.array_distinct(forms), lambda form: F.xxhash64(form))


def part_keys(distance: int, most: int) -> Callable[[str], set[str]]:
    """Gives a text without ``distance`` of its parts, for each choice of these.

    The parts are those of the other name, whose left-out parts may be up to ``most`` characters shorter or longer in all;
    with 0, they are the text's own.
    """
    count = max(1, 3 * distance)

    @cache
    def cuts(length: int) -> list[tuple[str, list[slice]]]:
        found = {}
        for left_out in combinations(range(count), distance):
            for longer in product(range(-most, most + 1), repeat=distance):
                size = length - sum(longer)
                if sum(map(abs, longer)) <= most and size > 0:
                    moved = zip(pairwise((-1, *left_out, count)), (0, *accumulate(longer)), strict=True)
                    kept = [(size * (a + 1) // count + by, size * b // count + by) for (a, b), by in moved if a + 1 < b]
                    found[f"{size} {left_out} ", *kept] = [slice(max(0, a), max(0, b)) for a, b in kept]
        return [(start, kept) for (start, *_), kept in found.items()]

    return lambda text: {start + "\n".join([text[x] for x in kept]) for start, kept in cuts(len(text))}


def _parts(text: Column, distance: int, most: int) -> Column:
    """The texts of ``part_keys`` as an array."""

    @F.pandas_udf("array<string>")
    def keys(texts: pd.Series) -> pd.Series:
        of = part_keys(distance, most)
        return texts.map(lambda x: [*of(x)])

    return keys(text)


def _keyed(names: DataFrame, keys: Column) -> DataFrame:
    """One row for each name and key. A name has many keys, so even a small table of names is spread over all tasks first."""
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(tasks, names.columns[0]).select("*", F.explode(keys).alias("_key")).withColumn("_key", F.xxhash64("_key"))


def _candidates(names: DataFrame, listed: DataFrame, distance: int) -> DataFrame:
    """Pairs of names among which are all that are within ``distance`` edits; each listed name adds few that aren't."""
    text = F.col("_text")
    ours, theirs = _keyed(names, _parts(text, distance, 0)), _keyed(listed, _parts(text, distance, distance))
    shared = theirs.where(F.length(text) <= LONG).groupBy("_key").count().where(F.col("count") > CROWD).select("_key")
    crowded = shared.join(ours.select("_key"), "_key", "left_semi").checkpoint()
    # Size estimates leave out that a name has many keys, so they must not decide on a broadcast.
    few = ours.hint("merge").join(theirs.join(crowded, "_key", "left_anti").drop("_text"), "_key")
    forms = [
        _keyed(keyed.join(crowded, "_key", "left_semi").drop("_key").distinct(), _shortened(text, distance))
        for keyed in (ours, theirs)
    ]
    many = forms[0].hint("merge").join(forms[1].drop("_text"), "_key")
    return few.select("evidence_name", "dataset_name").union(many.select("evidence_name", "dataset_name"))


def nearest_names(names: DataFrame, listed: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each ``evidence_name``, the ``dataset_name`` values with the fewest edits to it, at most ``max_distance``.

    Both columns hold each name once. An edit inserts, deletes or replaces one character (code point); white space at
    the ends doesn't count, and names without other characters match nothing. Equally near names are all returned.
    """
    checkpoint_root(names.sparkSession)
    names, listed = (
        x.select(name, strip_all(F.col(name)).alias("_text")).where(F.length("_text") > 0)
        for x, name in ((names, "evidence_name"), (listed, "dataset_name"))
    )
    equal = names.join(listed, "_text").select("evidence_name", "dataset_name", F.lit(0).alias("distance"))
    pairs = _candidates(names.join(listed, "_text", "left_anti").select("evidence_name", "_text"), listed, max_distance)
    distance = F.levenshtein(strip_all(F.col("evidence_name")), strip_all(F.col("dataset_name")), max_distance)
    close = pairs.select("evidence_name", "dataset_name", distance.alias("distance")).where(F.col("distance") >= 0).distinct()
    least = F.min("distance").over(Window.partitionBy("evidence_name"))
    return equal.union(close.withColumn("_least", least).where(F.col("distance") == F.col("_least")).drop("_least"))
