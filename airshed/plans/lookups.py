"""Answers from stored summaries and from tables laid out for lookups.

These jobs pay once, when readings land, so that later questions read little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import sketches
from airshed.operators.history import READINGS_CTE
from airshed.plans.run import Run
from airshed.presets import DEFAULT_FOCUS_STATION
from airshed.sources import tables
from airshed.sources.deltas import DeltaTable
from airshed.sources.storage import new_run_dir, publish_grouped, read_grouped


def stored_station_sketches(spark: SparkSession, air: DataFrame, folder: str) -> DataFrame:
    """The station sketches in ``folder``, after adding those of loads that it lacks."""
    table = DeltaTable(spark, folder)
    known = {load for commit in table.commits() for load in commit.note["loads"]}
    new = sorted({r.load_id for r in air.select("load_id").distinct().collect()} - known)
    if new or not known:
        table.append(sketches.station_sketches(air.where(F.col("load_id").isin(new))), f"loads-{len(table.commits())}", note={"loads": new})
    return table.read().select("load_id", "day", "stations")


def active_stations(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """About how many stations reported air data in the 1, 7 and 30 days up to each day.

    With a ``state_root``, a later call reads only the loads that landed since.
    """
    folder = f"{state_root or new_run_dir(spark, 'active_stations')}/station_sketches"
    return sketches.active_stations(stored_station_sketches(spark, tables.air_readings(spark, data_dir), folder))


def typical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measure, the usual range of hourly values, merged from monthly sketches."""
    run = Run(spark, data_dir, job="typical_levels")
    return sketches.typical_levels(run.publish(sketches.level_sketches(run.staged), "level_sketches"))


def station_readings(spark: SparkSession, data_dir: str, station: str = DEFAULT_FOCUS_STATION, table: str | None = None) -> DataFrame:
    """Every air and weather reading of one station, as delivered.

    The readings are published once, grouped by station; a lookup then opens only the files of
    the station's group.  ``table`` names such a table that a former call has published, which
    is then read as it is.
    """
    if table is None:
        table = f"{new_run_dir(spark, 'station_readings')}/readings_by_station"
    found = read_grouped(spark, table, "station", station)
    if found is None:
        readings = tables.readings_by_source(tables.air_readings(spark, data_dir), tables.weather_readings(spark, data_dir))
        # A station's day stays together: side by side its rows compress well.
        publish_grouped(readings, table, "station", spread=F.substring("ts", 1, 10))
        found = read_grouped(spark, table, "station", station)
    return found


#: DuckDB: the readings of the default station.
STATION_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT source, load_id, loaded_at, station, ts, variable, value FROM readings WHERE station = '{DEFAULT_FOCUS_STATION}'"""
