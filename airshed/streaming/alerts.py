"""Live PM10 alerts: running means kept current as readings arrive in any order.

Each micro-batch adds its hourly values to a table partitioned by day.  Then the running means of
the days it touched, and of the days right after, are worked out anew from those days and the
ones before them; the newest mean of an hour counts.  So a late reading can start, extend, split
or withdraw an alert, and a step reads a few days however long the history is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import day_of, parse_hour
from airshed.operators.alerts import alerts, running_means
from airshed.sources.deltas import SEQ, DeltaTable
from airshed.sources.storage import new_run_dir
from airshed.streaming.common import run_until_caught_up, table_stream


def current_means(means: DeltaTable) -> DataFrame:
    """The newest running mean of every station and hour."""
    newest = F.max(F.struct(F.col(SEQ).alias("s"), "mean", "above")).alias("n")
    return means.read().groupBy("station", "ts").agg(newest).select("station", "ts", "n.mean", "n.above")


def alert_stream(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str, variable: str = "pm10", compact_after: int = 16) -> DataFrame:
    """Keep running means at ``out`` from a stream of long rows; returns the alerts."""
    levels, means = DeltaTable(spark, f"{out}/levels"), DeltaTable(spark, f"{out}/means")
    highest = lambda rows: rows.groupBy("station", "ts", "day").agg(F.max("value").alias("value"))

    def handle(batch: DataFrame, epoch: int) -> None:
        key = f"batch-{epoch}"
        if means.is_committed(key):
            return
        read = batch.where((F.col("variable") == variable) & F.col("value").isNotNull()).select("station", parse_hour("ts").alias("ts"), "value").where("ts IS NOT NULL")
        levels.append(highest(read.withColumn("day", day_of("ts"))), key, partition_by=["day"])
        touched = {r.day for r in levels.read(key).select("day").distinct().collect()}
        days = touched | {day + timedelta(days=1) for day in touched}
        needed = days | {day - timedelta(days=1) for day in days}
        new = running_means(highest(levels.read().where(F.col("day").isin(needed))).select("station", "ts", "value"))
        means.append(new.where(day_of("ts").isin(days)), key)
        if len(means.live()) > compact_after:
            levels.append(highest(levels.read()), f"base-{epoch}", kind="base", partition_by=["day"])
            means.append(current_means(means), f"base-{epoch}", kind="base")

    run_until_caught_up(readings, handle, checkpoint)
    if not means.commits():
        return spark.createDataFrame([], "station string, start_ts timestamp_ntz, end_ts timestamp_ntz, hours long, peak_mean double")
    return alerts(current_means(means))


def streaming_pm10_alerts(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the air readings and return the alerts on running 24-hour means above the PM10 limit.

    With a ``state_root``, a later call resumes where the last one stopped.
    """
    out = state_root or new_run_dir(spark, "streaming_pm10_alerts")
    return alert_stream(spark, table_stream(spark, data_dir, "air_readings"), out, f"{out}/_checkpoint")
