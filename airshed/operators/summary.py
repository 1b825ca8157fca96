"""Per-station summaries of the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import sqltext as sq
from airshed.functions.calendar import is_weekend, month_start
from airshed.functions.exact import round_quotient, total
from airshed.functions.ordering import extreme_with_tiebreak, rank_desc
from airshed.operators.dimension import VALID_DIMENSION_CTE
from airshed.operators.rollup import DAILY_ROLLUP_CTE
from airshed.operators.staging import HOURLY_STAGING_CTE

SUMMARY_COLUMNS = [
    "station", "note", "days", "pm2_5_avg", "pm10_avg", "no2_avg", "days_pm2_5_over_who",
    "days_pm10_over_who", "pct_days_pm10_over_who", "worst_day", "worst_day_pm10", "pm2_5_rank",
]


def _flag_days(flag: str):
    # A sum of all-null flags stays null, unlike count_if.
    return F.sum(F.col(flag).cast("long"))


def _share_pct(part, whole, digits: int = 1):
    return round_quotient(part * F.lit(100), whole, digits)


def enrich_daily(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily rows of registered stations with the station note; other stations drop out."""
    notes = dimension.select("station", "note")
    out = daily.join(notes, "station")
    rest = [c for c in daily.columns if c not in ("station", "day")]
    return out.select("station", "day", "note", *rest)


def entity_summary(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per registered station over the whole window.

    Means of the rounded daily figures, days above each limit (null when every flag is
    null), the PM10 share, the worst PM10 day (earliest on ties) and the PM2.5 rank, where
    the rank orders stations by their unrounded mean daily PM2.5, highest first.
    """
    joined = daily.join(dimension.select("station", "note"), "station")
    worst = extreme_with_tiebreak(F.col("pm10"), F.col("day"))
    grouped = joined.groupBy("station", "note").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        total("pm2_5").mean().alias("pm2_5_avg"),
        total("pm10").mean().alias("pm10_avg"),
        total("no2").mean().alias("no2_avg"),
        _flag_days("pm2_5_over_who").alias("days_pm2_5_over_who"),
        _flag_days("pm10_over_who").alias("days_pm10_over_who"),
        worst.alias("_worst"),
        total("pm2_5").mean_key().alias("_pm2_5_mean"),
    )
    shaped = grouped.select(
        "station", "note", "days", "pm2_5_avg", "pm10_avg", "no2_avg",
        "days_pm2_5_over_who", "days_pm10_over_who",
        _share_pct(F.col("days_pm10_over_who"), F.col("days")).alias("pct_days_pm10_over_who"),
        F.col("_worst.a").alias("worst_day"),
        F.col("_worst.v").alias("worst_day_pm10"),
        "_pm2_5_mean",
    )
    ranked = rank_desc(shaped, "_pm2_5_mean", "station", "pm2_5_rank")
    return ranked.select(*SUMMARY_COLUMNS[:-1], F.col("pm2_5_rank").cast("long").alias("pm2_5_rank"))


def coverage_summary(daily: DataFrame) -> DataFrame:
    """first_day, last_day, days, stations over the daily table (exact distinct counts)."""
    return daily.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").cast("long").alias("days"),
        F.countDistinct("station").cast("long").alias("stations"),
    )


def approx_coverage_summary(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact first and last day; HyperLogLog++ estimates of distinct days and stations.

    One pass with a fixed-size sketch per partition, instead of the exact distinct
    count's extra shuffle of every distinct value.
    """
    return daily.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.approx_count_distinct("day", rsd).cast("long").alias("approx_days"),
        F.approx_count_distinct("station", rsd).cast("long").alias("approx_stations"),
    )


def coverage_by_station(daily: DataFrame) -> DataFrame:
    """Per station: first and last day, days with figures, and calendar days missing between."""
    return daily.groupBy("station").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("long").alias("days"),
    ).select(
        "station", "first_day", "last_day", "days",
        (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("long").alias("missing_days"),
    )


def station_monthly_summary(daily: DataFrame) -> DataFrame:
    """Per station and calendar month: mean levels and days above the PM10 limit."""
    return daily.groupBy("station", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        total("pm2_5").mean().alias("pm2_5_avg"),
        total("pm10").mean().alias("pm10_avg"),
        total("no2").mean().alias("no2_avg"),
        _flag_days("pm10_over_who").alias("days_pm10_over_who"),
    ).withColumn(
        "pct_days_pm10_over_who", _share_pct(F.col("days_pm10_over_who"), F.col("days"))
    )


def completeness_by_station(staged: DataFrame, column: str = "pm2_5", min_share: float = 0.9) -> DataFrame:
    """Per station: staged hours, hours with a value, their share, and whether it meets ``min_share``."""
    agg = staged.groupBy("station").agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.count(column).cast("long").alias(f"{column}_hours"),
    )
    have = F.col(f"{column}_hours")
    return agg.select(
        "station", "hours", have,
        (have / F.col("hours")).alias("share"),
        # Compared in decimals, so exactly min_share passes.
        (have.cast("decimal(20,0)") >= F.lit(min_share).cast("decimal(10,6)") * F.col("hours")).alias("passes"),
    )


def diurnal_profile(staged: DataFrame, measures: tuple[str, ...] = ("pm2_5", "pm10", "no2")) -> DataFrame:
    """Per station, hour of day and weekend flag: staged hours and mean levels.

    The daily cycle of traffic pollutants (rush-hour NO2 peaks, night-time PM build-up)
    is the usual way to tell traffic from dust or heating; weekends are kept apart
    because traffic changes then.  Means are exact, rounded to one decimal.
    """
    keyed = staged.select("station", F.hour("ts").alias("hour"), is_weekend("day").alias("weekend"), *measures)
    return keyed.groupBy("station", "hour", "weekend").agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        *[total(m).mean().alias(m) for m in measures],
    )


#: DuckDB CTEs ending in ``entity_summary``.
ENTITY_SUMMARY_CTE = f"""{DAILY_ROLLUP_CTE}, {VALID_DIMENSION_CTE}, summary_base AS (
    SELECT d.station, v.note, count(*) AS days,
        {sq.mean_rounded('d.pm2_5')} AS pm2_5_avg,
        {sq.mean_rounded('d.pm10')} AS pm10_avg,
        {sq.mean_rounded('d.no2')} AS no2_avg,
        sum(CAST(d.pm2_5_over_who AS BIGINT)) AS days_pm2_5_over_who,
        sum(CAST(d.pm10_over_who AS BIGINT)) AS days_pm10_over_who,
        first(d.day ORDER BY d.pm10 DESC, d.day ASC) FILTER (WHERE d.pm10 IS NOT NULL) AS worst_day,
        max(d.pm10) AS worst_day_pm10,
        CAST(sum({sq.micros('d.pm2_5')}) AS DOUBLE) / count(d.pm2_5) AS mean_pm2_5
    FROM daily_rollup d JOIN valid_dimension v ON d.station = v.station
    GROUP BY d.station, v.note
), entity_summary AS (
    SELECT station, note, days, pm2_5_avg, pm10_avg, no2_avg, days_pm2_5_over_who, days_pm10_over_who,
        {sq.round_quotient('100 * days_pm10_over_who', 'days', 1)} AS pct_days_pm10_over_who,
        worst_day, worst_day_pm10,
        rank() OVER (ORDER BY mean_pm2_5 DESC NULLS LAST) AS pm2_5_rank
    FROM summary_base
)"""

ENTITY_SUMMARY_SQL = f"WITH {ENTITY_SUMMARY_CTE}\nSELECT * FROM entity_summary"

ENRICH_DAILY_SQL = f"""WITH {DAILY_ROLLUP_CTE}, {VALID_DIMENSION_CTE}
SELECT d.station, d.day, v.note, d.hours, d.pm2_5, d.pm10, d.no2, d.o3_max, d.dust, d.temp_c, d.wind_max_kmh,
    d.rain_mm, d.pm2_5_over_who, d.pm10_over_who, d.weekend
FROM daily_rollup d JOIN valid_dimension v ON d.station = v.station"""

COVERAGE_BY_STATION_SQL = f"""WITH {DAILY_ROLLUP_CTE}
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
    (max(day) - min(day) + 1 - count(*)) AS missing_days
FROM daily_rollup GROUP BY station"""

STATION_MONTHLY_SUMMARY_SQL = f"""WITH {DAILY_ROLLUP_CTE}, monthly AS (
    SELECT station, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
        {sq.mean_rounded('pm2_5')} AS pm2_5_avg,
        {sq.mean_rounded('pm10')} AS pm10_avg,
        {sq.mean_rounded('no2')} AS no2_avg,
        sum(CAST(pm10_over_who AS BIGINT)) AS days_pm10_over_who
    FROM daily_rollup GROUP BY 1, 2
)
SELECT *, {sq.round_quotient('100 * days_pm10_over_who', 'days', 1)} AS pct_days_pm10_over_who FROM monthly"""

COMPLETENESS_BY_STATION_SQL = f"""WITH {HOURLY_STAGING_CTE}
SELECT station, count(*) AS hours, count(pm2_5) AS pm2_5_hours,
    count(pm2_5) / count(*) AS share, 10 * count(pm2_5) >= 9 * count(*) AS passes
FROM hourly_staging GROUP BY station"""

DIURNAL_PROFILE_SQL = f"""WITH {HOURLY_STAGING_CTE}
SELECT station, CAST(hour(ts) AS INTEGER) AS hour, dayofweek(day) IN (0, 6) AS weekend, count(*) AS hours,
    {sq.mean_rounded('pm2_5')} AS pm2_5, {sq.mean_rounded('pm10')} AS pm10, {sq.mean_rounded('no2')} AS no2
FROM hourly_staging GROUP BY 1, 2, 3"""
