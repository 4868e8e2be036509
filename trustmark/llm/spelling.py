"""Grouping spelling variants of words with permuterm rotations.

A word with a mark at its end is turned so that it begins after the edited place: ``b$a`` and one more letter where a
letter was replaced or inserted. Words that differ in that one place are then neighbours in sorted order, in the range of
the prefix ``b$a``. A range has one word for each letter of the alphabet at most, so no group is large, however common
its words are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmark.session import checkpoint_root

#: Letters of words: basic Latin and the accented ones of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
#: Stands at the end of each word; no letter.
END = "$"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: all words of at least so many letters and occurrences. A-Z count as a-z; null texts have no words."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(f"([{LETTERS}]{{{least_length},}})"))).alias("word"))
    lower = runs.select(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word"))
    return lower.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


#: Ranges of more letters go by their digest, so that a very long word takes memory in proportion to its length.
LONG = 64


def _range(after: str, before: str) -> str:
    turned = f"concat({after}, '{END}', {before})"
    return f"if(length({turned}) > {LONG}, sha2({turned}, 256), {turned})"


#: Each place of a word, once with the letter behind it left out (``skips``) and once, for one letter more, as it is.
#: Any letter of a run of equal ones can go with the same result, so only the run's first place counts (``first``).
_TURNED = f"""concat(
    transform(sequence(0, length(word)), i -> struct(
        {_range("substring(word, i + 1)", "substring(word, 1, i)")} AS range, false AS skips, true AS first)),
    transform(sequence(1, length(word)), i -> struct(
        {_range("substring(word, i + 1)", "substring(word, 1, i - 1)")} AS range, true AS skips,
        i = 1 OR substring(word, i - 1, 1) != substring(word, i, 1) AS first)))"""


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near``: how many words differ by one inserted, deleted or replaced letter, and the most frequent of them.

    ``words``: distinct words, not empty, and their counts: ``word, n``. ``near`` is ``rank, word``, the smallest word
    among the most frequent, with its count negated. A word without any near word is left out.
    """
    turned = words.select("word", "n", F.inline(F.expr(_TURNED)))
    same = Window.partitionBy("range").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct((-F.col("n")).alias("rank"), "word")
    ranges = turned.select(
        "word", "n", "skips", "first", F.count_if("skips").over(same).alias("skipping"), F.count_if(F.col("skips") & F.col("first")).over(same).alias("longer"),
        F.count_if(~F.col("skips")).over(same).alias("shorter"), this.alias("this"), F.first(this).over(same).alias("top"), F.nth_value(this, 2).over(same).alias("next"),
    ).where(F.col("next").isNotNull())
    others = F.when(F.col("skips"), F.col("skipping") - 1 + F.when(F.col("first"), F.col("shorter")).otherwise(0)).otherwise(F.col("longer"))
    best = F.when(F.col("top") == F.col("this"), F.col("next")).otherwise(F.col("top"))
    return ranges.groupBy("word", "n").agg(F.sum(others).alias("n_near"), F.min(best).alias("near"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` ends. Each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with the word it is probably a misspelling of.

    Columns: ``word, form`` (the most frequent word one letter away, the smallest of equally frequent ones, if it occurs
    ``ratio`` times as often; else null), ``root`` (the last word on following forms, or the word itself), ``n`` (its
    occurrences), ``n_near`` (words one letter away) and ``form_n`` (occurrences of the form). Words are runs of letters,
    with A-Z as a-z, of ``least_length`` letters and ``least_count`` occurrences at least. A form is more frequent than
    its variants, as ``ratio`` must be above 1, so following them ends. Null and empty texts have no words; without words there are no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text, least_length, least_count).checkpoint()
    near = near_words(words).select("word", "n_near", "near.word", (-F.col("near.rank")).alias("form_n")).toDF("word", "n_near", "form", "form_n")
    found = words.join(near, "word", "left").withColumn("misspelt", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).checkpoint()
    roots = _last_forms(found.where("misspelt").select("word", "form"))
    only = lambda name: F.when(F.col("misspelt"), F.col(name)).alias(name)
    return found.join(roots, "word", "left").select(
        "word", only("form"), F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), only("form_n")
    )
