"""Joins whose keys may be as unevenly spread as the data likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as frequent from this share of all rows on, so there are at most as many frequent keys.
FREQUENT = 1000


def join_counted(rows: DataFrame, table: DataFrame, on: list[str], count: str) -> DataFrame:
    """``rows`` left-joined with ``table``, whose column ``count`` tells how many of them hold each key.

    Frequent keys are at most ``FREQUENT`` and are broadcast, so their rows stay where they
    are; only the rest is shuffled, and no key of it holds more than a thousandth of all rows.
    Both sides are read twice and should be stored tables.  ``on`` has no nulls in ``table``.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > max(total // FREQUENT, FREQUENT)
    frequent = F.broadcast(table.where(often))
    rest = rows.join(F.broadcast(table.where(often).select(on)), on, "left_anti").join(table.where(~often), on, "left")
    return rows.join(frequent, on).unionByName(rest)
