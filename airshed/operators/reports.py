"""Datasets behind the dashboard charts, and the headline record.

Ordered datasets carry an explicit ``row_no`` because a table has no order of its own.
Positions are assigned with :func:`airshed.functions.ordering.number_rows`, which keeps
the work spread over range partitions rather than one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.ordering import number_rows
from airshed.operators.insights import CONTRAST_CTE
from airshed.operators.rollup import DAILY_ROLLUP_CTE
from airshed.operators.summary import ENTITY_SUMMARY_CTE, coverage_summary
from airshed.presets import DEFAULT_FOCUS_STATION


def entity_timeline(daily: DataFrame) -> DataFrame:
    """row_no, station, day, pm10 in station then day order (line-chart data)."""
    rows = daily.select("station", "day", "pm10")
    numbered = number_rows(rows, [F.col("station").asc(), F.col("day").asc()])
    return numbered.select("row_no", "station", "day", "pm10")


def exceedance_ranking(summary: DataFrame) -> DataFrame:
    """Stations by ascending share of days above the PM10 limit (bar-chart data)."""
    rows = summary.select("station", "pct_days_pm10_over_who", "days_pm10_over_who", "days_pm2_5_over_who", "days")
    order = [F.col("pct_days_pm10_over_who").asc_nulls_last(), F.col("station").asc()]
    return number_rows(rows, order).select(
        "row_no", "station", "pct_days_pm10_over_who", "days_pm10_over_who", "days_pm2_5_over_who", "days"
    )


def contrast_ranking(contrast: DataFrame) -> DataFrame:
    """Stations by ascending weekday NO2 with weekend NO2 beside it (bar-chart data)."""
    rows = contrast.select("station", "no2_weekday", "no2_weekend")
    order = [F.col("no2_weekday").asc_nulls_last(), F.col("station").asc()]
    return number_rows(rows, order).select("row_no", "station", "no2_weekday", "no2_weekend")


def series_by_entity_mean(daily: DataFrame, summary: DataFrame) -> DataFrame:
    """Daily PM10 of summarised stations, ordered by the station's mean PM10 (heat-map rows)."""
    rows = daily.select("station", "day", "pm10").join(summary.select("station", "pm10_avg"), "station")
    order = [F.col("pm10_avg").asc_nulls_last(), F.col("station").asc(), F.col("day").asc()]
    return number_rows(rows, order).select("row_no", "station", "day", "pm10", "pm10_avg")


def geo_summary(dimension: DataFrame, summary: DataFrame) -> DataFrame:
    """Coordinates and note of each summarised station with its mean PM10 (map data)."""
    return dimension.select("station", "lat", "lon", "note").join(summary.select("station", "pm10_avg"), "station")


def dense_grid(daily: DataFrame, value: str = "pm10") -> DataFrame:
    """Every observed station against every observed day, null where there is no figure.

    Each station expands the days that occur in the table, one array bounded by the
    calendar, and the figures are left-joined.  The output is stations x days by
    definition; nothing else grows quadratically.
    """
    days = daily.agg(F.collect_set("day")).scalar()
    grid = daily.select("station").distinct().select("station", F.explode(days).alias("day"))
    figures = daily.select("station", "day", F.col(value))
    return grid.join(figures, ["station", "day"], "left").select("station", "day", value)


def worst_entity(summary: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` stations with the highest PM10 exceedance share, each with its worst day."""
    top = summary.orderBy(F.col("pct_days_pm10_over_who").desc_nulls_last(), F.col("station").asc()).limit(k)
    # At most k rows remain, so a global position over them is cheap.
    w = Window.orderBy(F.col("pct_days_pm10_over_who").desc_nulls_last(), F.col("station").asc())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank_no"),
        "station", "pct_days_pm10_over_who", "worst_day", "worst_day_pm10",
    )


def station_lookup(contrast: DataFrame, station: str = DEFAULT_FOCUS_STATION) -> DataFrame:
    """Weekday and weekend NO2 of one station, compared exactly; no rows when absent."""
    return contrast.where(F.col("station") == F.lit(station)).select("station", "no2_weekday", "no2_weekend")


def headline_summary(
    daily: DataFrame,
    episodes: DataFrame,
    summary: DataFrame,
    contrast: DataFrame,
    dimension: DataFrame,
    focus_station: str = DEFAULT_FOCUS_STATION,
) -> DataFrame:
    """One record: coverage, episode counts, the worst station by PM10 exceedance share and
    the NO2 contrast of the focus station.  Each part is a scalar subquery of one row."""
    dimension_rows = dimension.agg(F.count(F.lit(1))).scalar()
    episode_count = episodes.agg(F.count(F.lit(1)).cast("long")).scalar()
    all_over = episodes.where(F.col("stations_over_who") == dimension_rows).agg(F.count(F.lit(1)).cast("long")).scalar()
    worst = (
        summary.orderBy(F.col("pct_days_pm10_over_who").desc_nulls_last(), F.col("station").asc())
        .limit(1)
        .select(F.struct("station", "pct_days_pm10_over_who", "worst_day", "worst_day_pm10"))
        .scalar()
    )
    focus = (
        contrast.where(F.col("station") == F.lit(focus_station))
        .select(F.struct("no2_weekday", "no2_weekend"))
        .scalar()
    )
    return coverage_summary(daily).select(
        "first_day", "last_day", "days", "stations",
        episode_count.alias("dust_episode_days"),
        all_over.alias("all_stations_over_days"),
        worst.alias("worst_station"),
        focus.alias("focus_no2"),
    )


ENTITY_TIMELINE_SQL = f"""WITH {DAILY_ROLLUP_CTE}
SELECT row_number() OVER (ORDER BY station, day) AS row_no, station, day, pm10 FROM daily_rollup"""

EXCEEDANCE_RANKING_SQL = f"""WITH {ENTITY_SUMMARY_CTE}
SELECT row_number() OVER (ORDER BY pct_days_pm10_over_who ASC NULLS LAST, station) AS row_no, station,
    pct_days_pm10_over_who, days_pm10_over_who, days_pm2_5_over_who, days
FROM entity_summary"""

CONTRAST_RANKING_SQL = f"""WITH {CONTRAST_CTE}
SELECT row_number() OVER (ORDER BY no2_weekday ASC NULLS LAST, station) AS row_no, station, no2_weekday, no2_weekend
FROM weekday_weekend_contrast"""

SERIES_BY_ENTITY_MEAN_SQL = f"""WITH {ENTITY_SUMMARY_CTE}
SELECT row_number() OVER (ORDER BY s.pm10_avg ASC NULLS LAST, d.station, d.day) AS row_no, d.station, d.day, d.pm10,
    s.pm10_avg
FROM daily_rollup d JOIN entity_summary s ON d.station = s.station"""

GEO_SUMMARY_SQL = f"""WITH {ENTITY_SUMMARY_CTE}
SELECT v.station, v.lat, v.lon, v.note, s.pm10_avg FROM valid_dimension v JOIN entity_summary s ON v.station = s.station"""

DENSE_GRID_SQL = f"""WITH {DAILY_ROLLUP_CTE}
SELECT s.station, t.day, d.pm10
FROM (SELECT DISTINCT station FROM daily_rollup) s CROSS JOIN (SELECT DISTINCT day FROM daily_rollup) t
LEFT JOIN daily_rollup d ON d.station = s.station AND d.day = t.day"""

WORST_ENTITY_SQL = f"""WITH {ENTITY_SUMMARY_CTE}
SELECT row_number() OVER (ORDER BY pct_days_pm10_over_who DESC NULLS LAST, station) AS rank_no, station,
    pct_days_pm10_over_who, worst_day, worst_day_pm10
FROM entity_summary ORDER BY rank_no LIMIT 1"""

STATION_NO2_LOOKUP_SQL = f"""WITH {CONTRAST_CTE}
SELECT station, no2_weekday, no2_weekend FROM weekday_weekend_contrast WHERE station = '{DEFAULT_FOCUS_STATION}'"""
