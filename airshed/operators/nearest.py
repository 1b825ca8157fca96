"""What is nearest: the weather nearest in time, and the stations nearest in space.

Neither search compares everything with everything.  Hours are matched inside one station's
day, to which weather from shortly before and after is added.  Stations are found through a
grid over the globe whose cells are as fine as the network is dense around a station; where too
few neighbours report on a day, the next coarser grid is searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import parse_hour
from airshed.operators.staging import pivot_hours
from airshed.presets import DEFAULT_NETWORK, Network
from airshed.sources.storage import checkpoint_root

EARTH_KM = 6371.0
#: Reach of the grids, finest first, as chords of a globe of radius 1; the last one spans it.
REACH = [0.001, 0.004, 0.016, 0.064, 0.25, 2.0]
#: The finest grid that shows a station so many others is searched first.
ENOUGH = 8


def weather_from_nearest_hour(air: DataFrame, weather: DataFrame, hours: int = 3, network: Network = DEFAULT_NETWORK) -> DataFrame:
    """Staged air hours with the station's weather nearest in time, at most ``hours`` away, and its ``weather_ts``.

    Of two equally near weather hours the earlier counts.  All its measures come along, nulls
    included; hours with nulls only are skipped.
    """
    measures = list(network.weather_columns.values())
    near = F.make_dt_interval(F.lit(0), F.lit(hours))
    found = F.when(F.coalesce(*measures).isNotNull(), F.struct(F.col("ts").alias("weather_ts"), *measures))
    rows = pivot_hours(air, weather, network).withColumn("found", found)
    # Weather is also sent to the days that it may be nearest to, so each day is complete in itself.
    days = F.when(F.col("found").isNull(), F.array("day")).otherwise(F.sequence(F.to_date(F.col("ts") - near), F.to_date(F.col("ts") + near)))
    rows = rows.select("*", F.explode(days).alias("_day"))

    by_time = Window.partitionBy("station", "_day").orderBy("ts")
    before = F.last("found", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("found", ignorenulls=True).over(by_time.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumns({"_before": before, "_after": after})
    away = lambda side: F.abs(F.timestamp_diff("MICROSECOND", F.col(side)["weather_ts"], F.col("ts")))
    nearest = F.when(F.col("_after").isNull() | (away("_before") <= away("_after")), F.col("_before")).otherwise(F.col("_after"))
    taken = F.when(F.abs(F.timestamp_diff("MICROSECOND", nearest["weather_ts"], F.col("ts"))) <= hours * 3_600_000_000, nearest)

    cutoff = air.agg(F.max(F.to_date(parse_hour("ts")))).scalar()
    staged = rows.where(F.col("in_air") & (F.col("day") == F.col("_day"))).where(F.col("day") < cutoff).withColumn("_taken", taken)
    return staged.select("station", "ts", "day", *network.air_columns.values(), *[F.col("_taken")[m].alias(m) for m in [*measures, "weather_ts"]])


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance of two points on the globe; exactly 0 for equal coordinates."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    share = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _cells(level: Column, around: bool) -> Column:
    """The grid cell of a point (x, y, z), or all cells of that grid within its reach."""
    reach = F.get(F.array(*map(F.lit, REACH)), level)
    sides = [[F.floor((F.col(axis) + way * reach) / (2 * reach)) for way in ((-1, 1) if around else (0,))] for axis in "xyz"]
    cells = [F.struct(*[c.alias(axis) for c, axis in zip(corner, "xyz")]) for corner in reduce(lambda done, side: [[*d, s] for d in done for s in side], sides, [[]])]
    return F.array_distinct(F.array(*cells))


def neighbour_estimates(daily: DataFrame, dimension: DataFrame, measure: str = "pm10", neighbours: int = 3) -> DataFrame:
    """Every station's daily figure beside an estimate from its nearest neighbours that report that day.

    The estimate is their mean, weighted by one over the distance; neighbours at the very same
    place count alone.  Stations without valid coordinates take no part.
    """
    spark = daily.sparkSession
    checkpoint_root(spark)
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = dimension.where("abs(lat) <= 90 AND abs(lon) <= 180").select(
        "station", "lat", "lon", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))

    levels = F.explode(F.sequence(F.lit(0), F.lit(len(REACH) - 1))).alias("level")
    held = placed.select("x", "y", "z", levels).groupBy("level", F.get(_cells(F.col("level"), False), F.lit(0)).alias("cell")).count()
    seen = placed.select("station", "x", "y", "z", levels).select("station", "level", F.explode(_cells(F.col("level"), True)).alias("cell")).join(held, ["level", "cell"])
    first = seen.groupBy("station", "level").agg(F.sum("count").alias("n")).where((F.col("n") > ENOUGH) | (F.col("level") == len(REACH) - 1)).groupBy("station").agg(F.min("level").alias("level"))

    # The days form one array bounded by the calendar.
    days = daily.agg(F.collect_set("day")).scalar()
    grid = placed.join(first, "station").select("*", F.explode(days).alias("day"))
    grid = grid.join(daily.select("station", "day", F.col(measure).alias("value")), ["station", "day"], "left").checkpoint()
    reporting = grid.where("value IS NOT NULL").drop("level").select("*", levels).select(
        "day", "level", F.get(_cells(F.col("level"), False), F.lit(0)).alias("cell"),
        F.col("station").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.col("value").alias("other_value"))

    place = ["station", "day", "level", "lat", "lon", "x", "y", "z"]
    open_, settled = grid.select(*place), []
    while True:
        pairs = open_.select("*", F.explode(_cells(F.col("level"), True)).alias("cell")).join(reporting, ["day", "level", "cell"]).where("station <> other")
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        # What lies beyond the grid's reach may not be complete.
        chord = 2 * F.sin(F.col("km") / (2 * EARTH_KM))
        within = (chord <= F.get(F.array(*map(F.lit, REACH)), F.col("level"))) | (F.col("level") == len(REACH) - 1)
        order = Window.partitionBy("station", "day").orderBy("km", "other")
        nearest = pairs.withColumn("km", km).where(within).withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours)
        same, weight = F.col("km") == 0, 1 / F.col("km")
        figures = nearest.groupBy("station", "day").agg(
            F.coalesce(F.avg(F.when(same, F.col("other_value"))), F.sum(F.when(~same, F.col("other_value") * weight)) / F.sum(F.when(~same, weight))).alias("estimate"),
            F.count("*").alias("neighbours"), F.min("km").alias("nearest_km"))
        found = open_.join(figures, ["station", "day"], "left").checkpoint()
        done = (F.col("neighbours") == neighbours) | (F.col("level") == len(REACH) - 1)
        settled.append(found.where(done).select("station", "day", "estimate", "neighbours", "nearest_km"))
        open_ = found.where(~F.coalesce(done, F.lit(False))).select(*place).withColumn("level", F.col("level") + 1)
        if open_.isEmpty():
            break
    estimates = reduce(DataFrame.unionByName, settled)
    return grid.join(estimates, ["station", "day"]).select(
        "station", "day", F.col("value").alias(measure), "estimate", F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"), "nearest_km")
