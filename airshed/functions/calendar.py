"""Time handling for zone-less local hours.

Readings carry local wall-clock hours as text (``2026-09-01T07:00``) with no zone.  They
are parsed to ``timestamp_ntz`` so no session time zone or daylight-saving rule can
shift them; days and months are taken from that value directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_hour(c: Column | str) -> Column:
    """Text hour to ``timestamp_ntz``; null when the text is not a timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col)


def is_weekend(day: Column | str) -> Column:
    """True on Saturday and Sunday.  Spark numbers Sunday 1 and Saturday 7."""
    col = F.col(day) if isinstance(day, str) else day
    return F.dayofweek(col).isin(1, 7)


def month_start(day: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.trunc(col, "month")


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole and fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros / F.lit(3_600_000_000.0)
