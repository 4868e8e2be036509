"""Small tables for the tests of the corpus operators. All texts are made up for the tests."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower(text))


def prose(seed, n, vocabulary=2000):
    """n invented words, with marks and line breaks."""
    r = random.Random(seed)
    return "".join(f"{r.choice(['ka', 'Lo', 'mié', 'tu'])}{r.randrange(vocabulary)}x{r.choice([' ', ' ', ', ', chr(10)])}" for _ in range(n)).strip()


def documents(spark, texts, **more):
    """A documents table with ids from 0, one null in every other column, and extra columns whose names clash."""
    rows = [(i, t, None if i == 0 else "en", more["source"][i] if "source" in more else None, None, "x", i % 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, host string, key int")
