"""Daily rollup: staged hours to one row per station and day.

Means and sums are exact (see :mod:`airshed.functions.exact`) and rounded half away
from zero to one decimal.  Guideline flags compare the **unrounded** mean, so a mean of
15.04 is shown as 15.0 and still flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import sqltext as sq
from airshed.functions.calendar import is_weekend
from airshed.functions.exact import round_value, total
from airshed.operators.staging import HOURLY_STAGING_CTE
from airshed.presets import DEFAULT_NETWORK, Network

DAILY_SCHEMA = (
    "station string, day date, hours bigint, pm2_5 double, pm10 double, no2 double, o3_max double, dust double, "
    "temp_c double, wind_max_kmh double, rain_mm double, pm2_5_over_who boolean, pm10_over_who boolean, weekend boolean"
)
DAILY_COLUMNS = [
    "station", "day", "hours", "pm2_5", "pm10", "no2", "o3_max", "dust", "temp_c",
    "wind_max_kmh", "rain_mm", "pm2_5_over_who", "pm10_over_who", "weekend",
]


def _measure(out: str, src: str, stat: str):
    if stat == "mean":
        return total(src).mean().alias(out)
    if stat == "max":
        return round_value(F.max(src)).alias(out)
    if stat == "sum":
        return total(src).rounded().alias(out)
    raise ValueError(f"unknown daily statistic {stat!r} for {out}")


def daily_rollup(staged: DataFrame, network: Network = DEFAULT_NETWORK, count_column: str = "pm2_5", by: tuple[str, ...] = ()) -> DataFrame:
    """station, day, hours (non-null ``count_column`` hours), rounded daily measures,
    exceedance flags and the weekend flag; apart for every value of ``by``."""
    aggs = [F.count(count_column).cast("long").alias("hours")]
    aggs += [_measure(out, src, stat) for out, src, stat in network.daily_measures]
    aggs += [total(src).mean_above(limit).alias(flag) for flag, src, limit in network.daily_limits]
    flags = [flag for flag, _, _ in network.daily_limits]
    measures = [out for out, _, _ in network.daily_measures]
    return (
        staged.groupBy(*by, "station", "day")
        .agg(*aggs)
        .withColumn("weekend", is_weekend("day"))
        .select(*by, "station", "day", "hours", *measures, *flags, "weekend")
    )


def _daily_sql_measure(out: str, src: str, stat: str) -> str:
    if stat == "mean":
        return f"{sq.mean_rounded(src)} AS {out}"
    if stat == "max":
        return f"{sq.round_value(f'max({src})')} AS {out}"
    return f"{sq.round_quotient(f'sum({sq.micros(src)})', str(sq.MICRO), 1)} AS {out}"


_DAILY_SELECT = ",\n        ".join(
    ["count(pm2_5) AS hours"]
    + [_daily_sql_measure(o, s, t) for o, s, t in DEFAULT_NETWORK.daily_measures]
    + [f"{sq.mean_above(src, limit)} AS {flag}" for flag, src, limit in DEFAULT_NETWORK.daily_limits]
    + ["dayofweek(day) IN (0, 6) AS weekend"]
)

#: DuckDB CTEs ending in ``daily_rollup`` (DuckDB numbers Sunday 0 and Saturday 6).
DAILY_ROLLUP_CTE = f"""{HOURLY_STAGING_CTE}, daily_rollup AS (
    SELECT station, day,
        {_DAILY_SELECT}
    FROM hourly_staging GROUP BY station, day
)"""

DAILY_ROLLUP_SQL = f"WITH {DAILY_ROLLUP_CTE}\nSELECT * FROM daily_rollup"
