"""Alerts while a station's running mean is above the guideline limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def running_means(levels: DataFrame, limit: float = 45.0, hours: int = 24) -> DataFrame:
    """station, ts, mean, above: the mean of a station's values at ``ts`` and less than ``hours`` before.

    ``levels`` has one row per station and ts with a value.  The limit is compared with exact sums;
    only where a value has no place in a decimal with 9 digits after the point is it the mean.
    """
    span = Window.partitionBy("station").orderBy("_at").rangeBetween(1 - hours * HOUR, 0)
    exact = F.col("value").try_cast("decimal(28,9)")
    known = F.count(exact).over(span) == F.count("value").over(span)
    mean = F.avg("value").over(span)
    above = F.when(known, F.sum(exact).over(span) > F.lit(limit).cast("decimal(18,9)") * F.count("value").over(span)).otherwise(mean > limit)
    return levels.withColumn("_at", _micros("ts")).select("station", "ts", mean.alias("mean"), above.alias("above"))


def alerts(means: DataFrame, hours: int = 24) -> DataFrame:
    """Successive values with a running mean above the limit, merged: station, start_ts, end_ts, hours, peak_mean.

    A value whose mean is not above ends an alert, and so do ``hours`` without any value.
    """
    order = Window.partitionBy("station").orderBy("ts")
    goes_on = F.lag("above").over(order) & (F.col("_at") - F.lag("_at").over(order) < hours * HOUR)
    opened = means.withColumn("_at", _micros("ts")).withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
    numbered = opened.withColumn("_alert", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).where("above")
    return numbered.groupBy("station", "_alert").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours"), F.max("mean").alias("peak_mean")).drop("_alert")
