"""Column expressions that parse and validate what users type or click.

All of them are built-in Catalyst expressions (regex match, ``try_cast``), so they run
inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest score the service accepts (half-star scale).
MIN_SCORE = 0.5
MAX_SCORE = 5.0

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for null or for text that is empty after removing surrounding white space."""
    return c.isNull() | (strip_blanks(c) == "")


def parse_id(c: Column) -> Column:
    """ASCII digits (after trimming) that fit in a bigint, else null."""
    t = strip_blanks(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def parse_score(c: Column, lo: float = MIN_SCORE, hi: float = MAX_SCORE) -> Column:
    """Plain decimal text (digits, optional point and digits) within [lo, hi], else null.

    Exponents, signs, commas, 'NaN' and 'inf' never match the pattern, so a value that
    ``try_cast`` alone would accept (such as 'NaN' or '1e0') is rejected.
    """
    t = strip_blanks(c)
    v = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL) & v.between(lo, hi), v)


def is_valid_rating(c: Column, lo: float = MIN_SCORE, hi: float = MAX_SCORE) -> Column:
    """A stored score is usable when it is not null, not NaN and within [lo, hi]."""
    return c.isNotNull() & ~F.isnan(c) & c.between(lo, hi)


def rating_reject_reason(c: Column, lo: float = MIN_SCORE, hi: float = MAX_SCORE) -> Column:
    return (F.when(c.isNull(), F.lit("null"))
             .when(F.isnan(c), F.lit("nan"))
             .when(~c.between(lo, hi), F.lit("out_of_range")))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in seconds, microseconds as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
