"""Small summaries of readings that are stored once and merged on demand.

A sketch has a fixed size, whatever it was built from, and two sketches merge into the one that
their rows together would have given.  So a question about any range of days, or any group of
stations, is answered from a few kilobytes a day without reading the readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import day_of, month_start, parse_hour

#: 2**12 counters of 4 kB in all: distinct counts are off by 1.6 % (one standard deviation).
STATION_BITS = 12
#: Quantiles are off by less than 1 % of the ranks, with 99 % confidence.
LEVEL_SIZE = 400
LEVEL_MEASURES = ("pm2_5", "pm10", "no2", "o3", "dust")


def station_sketches(air: DataFrame) -> DataFrame:
    """Per load and day of the air readings: ``load_id, day, stations``, a sketch of the stations reporting.

    Rows whose hour cannot be read are left out, and a missing station name counts as no station.
    """
    return (
        air.select("load_id", day_of(parse_hour("ts")).alias("day"), "station")
        .where("day IS NOT NULL")
        .groupBy("load_id", "day")
        .agg(F.hll_sketch_agg("station", STATION_BITS).alias("stations"))
    )


def _estimate(sketches):
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("long")


def stations_between(sketches: DataFrame, first, last) -> DataFrame:
    """One row ``days, approx_stations`` for the days from ``first`` to ``last``, both included."""
    return sketches.where(F.col("day").between(F.lit(first), F.lit(last))).agg(
        F.countDistinct("day").alias("days"), _estimate("stations").alias("approx_stations")
    )


def active_stations(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per calendar day up to the last one: ``active_<n>``, about how many stations reported in the n days that end then.

    A day without readings has a row as long as a day within the longest span before it has some.
    """
    daily = sketches.groupBy("day").agg(F.hll_union_agg("stations").alias("stations"))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reached = daily.select("day", "stations", later.alias("ago")).select(F.date_add("day", F.col("ago")).alias("day"), "ago", "stations")
    newest = sketches.agg(F.max("day")).scalar()
    return reached.where(F.col("day") <= newest).groupBy("day").agg(
        *[_estimate(F.when(F.col("ago") < span, F.col("stations"))).alias(f"active_{span}") for span in spans]
    )


def level_sketches(staged: DataFrame, measures: tuple[str, ...] = LEVEL_MEASURES) -> DataFrame:
    """Per station, month and measure of the staged hours: ``levels``, a sketch of the non-null values."""
    long = staged.select("station", month_start(day_of("ts")).alias("month"), *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        ["station", "month"], list(measures), "measure", "value"
    )
    return long.where("value IS NOT NULL").groupBy("station", "month", "measure").agg(F.kll_sketch_agg_double("value", LEVEL_SIZE).alias("levels"))


def typical_levels(sketches: DataFrame, by: tuple[str, ...] = ("station", "measure")) -> DataFrame:
    """``hours`` and the values below which 5, 50 and 95 % of them lie, for each group of ``by``."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("levels").alias("levels"))
    quantile = lambda share: F.kll_sketch_get_quantile_double("levels", F.lit(share))
    return merged.select(
        *by, F.kll_sketch_get_n_double("levels").alias("hours"),
        quantile(0.05).alias("low"), quantile(0.5).alias("median"), quantile(0.95).alias("high"),
    )
