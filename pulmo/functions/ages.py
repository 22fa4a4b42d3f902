"""Column expressions for patient ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text age: ASCII digits followed by exactly one unit letter (years, months, days).
AGE_TEXT_PATTERN = r"^([0-9]+)([YMD])\z"


def parse_age_text(col="patient_age") -> Column:
    """Whole years from text such as '058Y', '013M' or '001D'.

    Months are divided by 12 and days by 365, rounding down.  Anything that is
    not digits followed by one upper-case unit gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(AGE_TEXT_PATTERN)
    number = F.regexp_extract(c, AGE_TEXT_PATTERN, 1).try_cast("bigint")
    unit = F.regexp_extract(c, AGE_TEXT_PATTERN, 2)
    years = (F.when(unit == "Y", number)
             .when(unit == "M", F.floor(number / 12))
             .when(unit == "D", F.floor(number / 365)))
    return F.when(ok, years).try_cast("int")


def null_above(col="patient_age", limit: int = 100) -> Column:
    """The age when at or below ``limit``; null when above it or null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c <= limit, c)


def adult_or_missing(col="patient_age", low: int = 18, high: int = 120) -> Column:
    """True for ages in [low, high) and for missing ages."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ((c >= low) & (c < high))
