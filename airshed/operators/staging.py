"""Hourly staging: long readings to one row per station and hour.

Air and weather rows are tagged, unioned and aggregated **once** on (station, hour), with
one conditional ``max`` per variable.  That is a single shuffle with map-side combine,
instead of two pivots and a join; repeated deliveries of the same reading collapse in
the partial aggregate before anything crosses the network.  Grouping on (station, hour)
also spreads a hot station (one that is re-polled all day) over all of its hours.

The latest-day cut-off is the newest date over all air rows: a scalar subquery over the
``ts`` column alone (a one-column scan with a partial max, no shuffle).  Because ``day``
derives from the grouping key, Catalyst pushes ``day < cut-off`` below the aggregate, so
rows of the dropped day never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import day_of, parse_hour
from airshed.presets import DEFAULT_NETWORK, Network

def pivot_hours(air: DataFrame, weather: DataFrame, network: Network = DEFAULT_NETWORK, by: tuple[str, ...] = ()) -> DataFrame:
    """station, ts, day, one column per listed variable, and ``in_air``; apart for every value of ``by``.

    Every (station, hour) present in either source appears once.  ``in_air`` is true when
    the hour has at least one air row (of any variable, null values included).
    """
    air_rows = air.select(
        *by, "station", F.lit(True).alias("is_air"), parse_hour("ts").alias("hour"), "variable", "value"
    )
    weather_vars = list(network.weather_columns)
    weather_rows = weather.where(F.col("variable").isin(weather_vars)).select(
        *by, "station", F.lit(False).alias("is_air"), parse_hour("ts").alias("hour"), "variable", "value"
    )
    rows = air_rows.unionByName(weather_rows)
    measures = [
        F.max(F.when(F.col("is_air") & (F.col("variable") == raw), F.col("value"))).alias(name)
        for raw, name in network.air_columns.items()
    ] + [
        F.max(F.when(~F.col("is_air") & (F.col("variable") == raw), F.col("value"))).alias(name)
        for raw, name in network.weather_columns.items()
    ]
    return (
        rows.groupBy(*by, "station", "hour")
        .agg(F.max("is_air").alias("in_air"), *measures)
        .withColumnRenamed("hour", "ts")
        .withColumn("day", day_of("ts"))
    )


def hourly_staging(air: DataFrame, weather: DataFrame, network: Network = DEFAULT_NETWORK) -> DataFrame:
    """One row per (station, hour) of the air readings, before the newest air date.

    Measures are the largest non-null value delivered for the hour (all loads and
    revisions count); weather hours without air vanish, air hours without weather keep
    null weather columns.
    """
    hours = pivot_hours(air, weather, network).where(F.col("in_air"))
    cutoff = air.agg(F.max(day_of(parse_hour("ts")))).scalar()
    columns = ["station", "ts", "day", *network.air_columns.values(), *network.weather_columns.values()]
    return hours.where(F.col("day") < cutoff).select(*columns)


def _pivot_sql(table: str, columns: dict[str, str]) -> str:
    measures = ",\n        ".join(f"max(value) FILTER (WHERE variable = '{raw}') AS {name}" for raw, name in columns.items())
    return f"""SELECT station, TRY_CAST(ts AS TIMESTAMP) AS ts,
        {measures}
    FROM {table} GROUP BY 1, 2"""


_AIR = ", ".join(f"a.{c}" for c in DEFAULT_NETWORK.air_columns.values())
_WEATHER = ", ".join(f"w.{c}" for c in DEFAULT_NETWORK.weather_columns.values())

#: DuckDB CTEs ending in ``hourly_staging``: the staged table stated in plain SQL.
HOURLY_STAGING_CTE = f"""air_hours AS (
    {_pivot_sql("air_readings", DEFAULT_NETWORK.air_columns)}
), weather_hours AS (
    {_pivot_sql("weather_readings", DEFAULT_NETWORK.weather_columns)}
), hourly_staging AS (
    SELECT a.station, a.ts, CAST(a.ts AS DATE) AS day, {_AIR}, {_WEATHER}
    FROM air_hours a LEFT JOIN weather_hours w ON a.station = w.station AND a.ts = w.ts
    WHERE CAST(a.ts AS DATE) < (SELECT max(CAST(TRY_CAST(ts AS TIMESTAMP) AS DATE)) FROM air_readings)
)"""

HOURLY_STAGING_SQL = f"WITH {HOURLY_STAGING_CTE}\nSELECT * FROM hourly_staging"
