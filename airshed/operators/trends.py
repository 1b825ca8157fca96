"""Figures over long spans: the lasting daily history, yearly trends and forecast skill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import is_weekend, month_start
from airshed.operators.history import by_reading
from airshed.operators.rollup import DAILY_COLUMNS

STORED = [c for c in DAILY_COLUMNS if c not in ("station", "day", "weekend")]


def daily_history(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Every station-day of either table, whole rows: the current one, else the latest archived.

    Archived rows are ordered by ``stored_at`` and ``run_id``.  Rows that tie in both are merged
    column by column, the largest non-null value winning.
    """
    merged = archive.groupBy("station", "day", "stored_at", "run_id").agg(*[F.max(c).alias(c) for c in STORED])
    latest = merged.groupBy("station", "day").agg(F.max(F.struct("stored_at", "run_id", *STORED)).alias("row"))
    older = latest.join(current.select("station", "day"), ["station", "day"], "left_anti")
    kept = older.select("station", "day", *[F.col("row")[c].alias(c) for c in STORED], is_weekend("day").alias("weekend"))
    return current.select(*DAILY_COLUMNS).unionByName(kept)


def station_trend(history: DataFrame) -> DataFrame:
    """Monthly mean PM10 of each station against the same month a year before, where both exist."""
    months = history.where("pm10 IS NOT NULL").groupBy("station", month_start("day").alias("month")).agg(
        F.count("*").cast("long").alias("days"), F.avg("pm10").alias("pm10_avg"))
    prior = months.select("station", F.add_months("month", 12).alias("month"), F.col("days").alias("prior_days"), F.col("pm10_avg").alias("prior_pm10_avg"))
    return months.join(prior, ["station", "month"]).select(
        "station", "month", "days", "prior_days", "pm10_avg", "prior_pm10_avg", (F.col("pm10_avg") - F.col("prior_pm10_avg")).alias("change"))


def forecast_skill(rows: DataFrame) -> DataFrame:
    """Per source, station and variable, how far forecast hours were from the values observed later.

    ``rows`` are delivered readings with ``doc_id`` and ``fetched_at``.  A document's latest date
    is its forecast; earlier dates are observed.  The newest delivery of either kind counts.
    These dates, one for each document, are sent to the readings.
    """
    dated = rows.withColumn("day", F.substring("ts", 1, 10))
    # Distinct first: these few pairs combine where rows are read, a maximum of text would sort every row.
    latest = dated.select("doc_id", "day").distinct().groupBy("doc_id").agg(F.max("day").alias("latest"))
    newest = lambda kind: F.max(F.when(kind & F.col("value").isNotNull(), F.struct("fetched_at", "value")))["value"]
    forecast = F.col("day") == F.col("latest")
    hours = by_reading(dated.join(F.broadcast(latest), "doc_id"), rows.count()).agg(newest(forecast).alias("f"), newest(~forecast).alias("o"))
    off = F.col("f") - F.col("o")
    return hours.where("f IS NOT NULL AND o IS NOT NULL").groupBy("source", "station", "variable").agg(
        F.count("*").cast("long").alias("hours"), F.avg("f").alias("mean_forecast"), F.avg("o").alias("mean_observed"),
        F.avg(off).alias("bias"), F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"))
