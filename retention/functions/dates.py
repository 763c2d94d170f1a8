"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import col_of


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A zone-less timestamp literal at midnight of a date, or of a given datetime, in any machine's zone."""
    moment = value if isinstance(value, dt.datetime) else dt.datetime.combine(as_date(value), dt.time())
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def day_offset(anchor, day) -> Column:
    """Day number before the anchor: the anchor day is 1, the day before it 2; 0 or less is after."""
    return F.datediff(col_of(anchor), col_of(day)) + 1


def compact_date(c) -> Column:
    """``yyyyMMdd`` text as a date: exactly eight digits forming a real calendar day, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def age_years(birth, as_of) -> Column:
    """Whole years as ``floor(days / 365)``, leap days ignored."""
    return F.floor(F.datediff(date_lit(as_of), col_of(birth)) / 365).cast("int")


def days_between_or(start, end, default=-1) -> Column:
    """Days from the date of ``start`` to the date of ``end``; ``default`` when either is NULL."""
    return F.coalesce(F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))), F.lit(default))
