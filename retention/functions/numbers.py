"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in plain decimal notation: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN counts as missing: NaN sorts above every number and poisons ``avg``."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def strip_space(c) -> Column:
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def plain_decimal(c) -> Column:
    """The double a text spells in plain decimal notation after trimming white space, else NULL.

    Comma decimals, exponents, ``NaN`` and the empty string are not plain decimals.
    """
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def is_bad_decimal_text(c) -> Column:
    """A non-null text that is not a plain decimal."""
    c = col_of(c)
    return c.isNotNull() & ~strip_space(c).rlike(PLAIN_DECIMAL)


def clip_above(c, hi) -> Column:
    """Values strictly above ``hi`` become ``hi``; NULL stays NULL (``least`` would not)."""
    c = col_of(c)
    return F.when(c > hi, F.lit(hi)).otherwise(c)


def clip_below(c, lo) -> Column:
    c = col_of(c)
    return F.when(c < lo, F.lit(lo)).otherwise(c)
