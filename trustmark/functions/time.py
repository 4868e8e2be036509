"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def end_of(day: date) -> Column:
    """The first moment after a UTC day, as a literal that a scan can filter by."""
    return F.lit(datetime.combine(day + timedelta(days=1), time.min, timezone.utc))
