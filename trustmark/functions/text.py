"""Text normalisation: dataset name keys, flags, status words and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Words read as booleans (compared after trimming and lower-casing).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Raw status words and the canonical status they map to.
PASS_WORDS = ["pass", "passed"]
PARTIAL_WORDS = ["partial", "partially"]
FAIL_WORDS = ["fail", "failed"]


def strip_all(col: Column) -> Column:
    """Remove every kind of white space at both ends (tabs, no-break spaces, line breaks)."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def name_key(col: Column) -> Column:
    """The scorecard's dataset key: lower case, U+0020 spaces trimmed at both ends only.

    Tabs and no-break spaces stay, and an empty string is a real key.
    """
    return F.lower(F.trim(col))


def parse_bool(col: Column) -> Column:
    """Read text as a boolean; unknown words (and "") give null, never an error."""
    word = F.lower(strip_all(col))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def normalize_status(col: Column) -> Column:
    """Map a raw status word to Pass, Partial, Fail or Unknown (null and blanks too)."""
    word = F.lower(strip_all(col))
    return (
        F.when(word.isin(PASS_WORDS), F.lit("Pass"))
        .when(word.isin(PARTIAL_WORDS), F.lit("Partial"))
        .when(word.isin(FAIL_WORDS), F.lit("Fail"))
        .otherwise(F.lit("Unknown"))
    )


def score_band(score: Column) -> Column:
    """Green at 90 or more, Yellow at 75 or more, else Red (a null score is Red)."""
    return F.when(score >= 90, F.lit("Green")).when(score >= 75, F.lit("Yellow")).otherwise(F.lit("Red"))
