"""Continuous dust episodes: episode days and their merged date ranges kept current.

After each micro-batch updates the daily state, the days it recomputed get a fresh
episode status (episode or not) in a delta table; the newest status per day wins, so a
late row can make a day an episode or stop it being one.  Ranges are merged from the
current episode days, one row per calendar day at most, so a range can grow, shrink,
split or merge as days complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import insights
from airshed.plans.incremental import DailyState
from airshed.sources.deltas import SEQ, DeltaTable
from airshed.sources.storage import new_run_dir
from airshed.streaming.common import readings_stream
from airshed.streaming.rollup import daily_stream

STATUS_COLUMNS = ["day", "stations_over_who", "max_pm10", "worst_station", "dust_share_pct", "is_episode"]


def current_episode_days(status: DeltaTable) -> DataFrame | None:
    """Days whose newest status is an episode, with their episode columns."""
    rows = status.read()
    if rows is None:
        return None
    newest = rows.groupBy("day").agg(
        F.max(F.struct(F.col(SEQ).alias("s"), F.struct(*STATUS_COLUMNS).alias("r"))).alias("_n")
    )
    return newest.select("_n.r.*").where(F.col("is_episode")).drop("is_episode")


def episode_stream(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> DataFrame | None:
    """Maintain daily figures and episode status from a readings stream; returns the ranges."""
    status = DeltaTable(spark, f"{out}/episode_status")

    def on_step(state: DailyState, key: str) -> None:
        days = next(c for c in state.daily.commits() if c.key == key).note["days"]
        current = state.current()
        if current is None or not days:
            return
        status.append(insights.episode_day_status(current.where(F.col("day").isin(days))), key)

    daily_stream(spark, readings, out, checkpoint, on_step)
    episodes = current_episode_days(status)
    if episodes is None:
        return spark.createDataFrame([], "start_day date, end_day date")
    return insights.episode_ranges(episodes)


def streaming_episode_sessions(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the long tables, keep daily figures and episode status, and return the episode ranges.

    With a ``state_root``, a later call resumes where the last one stopped.
    """
    out = state_root or new_run_dir(spark, "streaming_episode_sessions")
    return episode_stream(spark, readings_stream(spark, data_dir), out, f"{out}/_checkpoint")
