"""Continuous daily rollup: late rows update their station-day, nothing is dropped.

Each micro-batch is one step of :class:`airshed.plans.incremental.DailyState`: its rows
become partial hourly figures, and only the station-days it touched (plus days a moved
latest-day cut-off frees) are rolled up again.  No watermark drops late rows: a row for
an old day simply reopens that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.rollup import DAILY_SCHEMA
from airshed.operators.staging import pivot_hours
from airshed.plans.incremental import DailyState
from airshed.sources.storage import new_run_dir
from airshed.streaming.common import readings_stream, run_until_caught_up, split_sources


def daily_stream(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str, on_step=None) -> DailyState:
    """Fold a tagged readings stream into the daily state at ``out``."""
    state = DailyState(spark, f"{out}/state")

    def handle(batch: DataFrame, epoch: int) -> None:
        air, weather = split_sources(batch)
        key = f"batch-{epoch}"
        state.apply(pivot_hours(air, weather, state.network), key)
        if on_step is not None:  # also on a replay: the last run may have stopped before it
            on_step(state, key)

    run_until_caught_up(readings, handle, checkpoint)
    return state


def streaming_daily_rollup(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the long tables into the daily state and return the daily table.

    With a ``state_root``, a later call resumes where the last one stopped.
    """
    out = state_root or new_run_dir(spark, "streaming_daily_rollup")
    state = daily_stream(spark, readings_stream(spark, data_dir), out, f"{out}/_checkpoint")
    current = state.current()
    return current if current is not None else spark.createDataFrame([], DAILY_SCHEMA)
