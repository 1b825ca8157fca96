"""Judge past fetch runs, each by its own responses alone.

All runs go through the same aggregations at once, with the load as one more key: no loop over
runs, and no run sees another one's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators import ingest, insights, quality, rollup, staging
from airshed.presets import COMPLETENESS_MIN_SHARE, FRESHNESS_MAX_AGE_DAYS, FULL_DAY_HOURS, ORDER_TOLERANCE, VALUE_BOUNDS

RUN = ("load_id",)


def run_backtest(checked: DataFrame, stations: DataFrame) -> DataFrame:
    """Per load of the validated documents ``checked``: what a refresh on that day would have found.

    ``run_day`` is the date of its first response, and stations are expected as its batches
    hold them.  ``failed_checks`` names the checks that would have failed.
    """
    runs = checked.groupBy(*RUN).agg(F.to_date(F.min("fetched_at")).alias("run_day"), F.count_if(~F.col("valid")).alias("invalid_documents"))
    asked = checked.select(*RUN, "batch_id").distinct().join(stations.where("station IS NOT NULL").select("batch_id", "station"), "batch_id")
    expected = asked.groupBy(*RUN).agg(F.countDistinct("station").alias("expected"))

    rows = ingest.flatten_documents(checked, stations)
    from_air = F.col("source") == "air"
    delivered = rows.where("station IS NOT NULL").groupBy(*RUN, "station").agg(F.max(from_air).alias("air"), F.max(~from_air).alias("weather"))
    coverage = delivered.groupBy(*RUN).agg(F.count_if("air").alias("air_stations"), F.count_if("weather").alias("weather_stations"))

    air, weather = rows.where(from_air), rows.where(~from_air)
    cutoff = air.groupBy(*RUN).agg(F.max(F.to_date(F.col("ts").try_cast("timestamp_ntz"))).alias("cutoff"))
    staged = staging.pivot_hours(air, weather, by=RUN).where("in_air").join(cutoff, [*RUN]).where("day < cutoff").checkpoint()
    by_station = staged.groupBy(*RUN, "station").agg(
        F.count("*").alias("n"), F.size(F.collect_set("ts")).alias("hours"), F.count("pm2_5").alias("have"), F.max("day").alias("newest"),
        F.count_if(quality.offends_range(VALUE_BOUNDS)).alias("range"), F.count_if(F.col("pm2_5") > F.col("pm10") + ORDER_TOLERANCE).alias("order"))
    incomplete = F.col("have").cast("decimal(20,0)") < F.lit(COMPLETENESS_MIN_SHARE).cast("decimal(10,6)") * F.col("n")
    hourly = by_station.groupBy(*RUN).agg(
        F.sum(F.col("n") - F.col("hours")).alias("repeated"), F.sum("range").alias("range"), F.sum("order").alias("order"), F.count_if(incomplete).alias("incomplete"), F.max("newest").alias("newest"))

    daily = rollup.daily_rollup(staged, by=RUN)
    by_day = daily.groupBy(*RUN, "day").agg(F.count_if(~F.col("hours").isin(0, FULL_DAY_HOURS)).alias("partial"))
    days = by_day.groupBy(*RUN).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), (F.sum("partial") - F.min_by("partial", "day")).alias("partial"))
    episodes = insights.episode_days(daily, by=RUN).groupBy(*RUN).agg(F.count("*").alias("dust_episode_days"))

    found = runs
    for part in (expected, coverage, hourly, days, episodes):
        found = found.join(part, [*RUN], "left")
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    errors = {
        "check_air_coverage": number("air_stations") != number("expected"),
        "check_weather_coverage": number("weather_stations") != number("expected"),
        "check_unique_key": number("repeated") > 0,
        "check_value_range": number("range") > 0,
        "check_completeness": number("incomplete") > 0,
        "check_freshness": F.coalesce(F.col("newest") < F.date_sub("run_day", FRESHNESS_MAX_AGE_DAYS), F.lit(False)),
    }
    warnings = {"check_column_order": number("order") > 0, "check_full_days": number("partial") > 0}
    names = lambda checks: F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return found.select(
        *RUN, "run_day", "invalid_documents", "first_day", "last_day", number("dust_episode_days").cast("long").alias("dust_episode_days"),
        names(errors).alias("_errors"), names(warnings).alias("_warnings"),
    ).select(
        *RUN, "run_day", "invalid_documents", "first_day", "last_day", "dust_episode_days", (F.size("_errors") == 0).alias("publishable"),
        F.size("_errors").cast("long").alias("errors"), F.size("_warnings").cast("long").alias("warnings"), F.array_sort(F.concat("_errors", "_warnings")).alias("failed_checks"))
