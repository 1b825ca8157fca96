"""Findings drawn from the daily table: traffic contrast, dust episodes, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import sqltext as sq
from airshed.functions.exact import Total, exact_ratio, round_value, total
from airshed.functions.ordering import extreme_with_tiebreak, number_rows
from airshed.functions.stats import pair_count, pearson
from airshed.operators.rollup import DAILY_ROLLUP_CTE
from airshed.presets import EPISODE_MAX_GAP_DAYS, EPISODE_MIN_SHARE, EPISODE_MIN_STATIONS

DAILY_MEASURE_COLUMNS = ["pm2_5", "pm10", "no2", "o3_max", "dust", "temp_c", "wind_max_kmh", "rain_mm"]


def _weekday_weekend(daily: DataFrame, keys: list[str], measure: str, names: tuple[str, str]) -> DataFrame:
    """Per group the mean of ``measure`` on weekdays and on weekends, and the ratio of the unrounded means."""
    sides = [total(F.when(side, F.col(measure))) for side in (~F.col("weekend"), F.col("weekend"))]
    sums = daily.groupBy(*keys).agg(*sides[0].columns("_weekday"), *sides[1].columns("_weekend"))
    weekday, weekend = Total.of("_weekday"), Total.of("_weekend")
    return sums.select(*keys, weekday.mean().alias(names[0]), weekend.mean().alias(names[1]), weekday.mean_ratio(weekend).alias("ratio"))


def weekday_weekend_contrast(daily: DataFrame, measure: str = "no2") -> DataFrame:
    """Per station: mean daily ``measure`` on weekdays and on weekends, and their ratio."""
    return _weekday_weekend(daily, ["station"], measure, (f"{measure}_weekday", f"{measure}_weekend"))


def weekday_weekend_all_measures(daily: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per station and daily measure: weekday mean, weekend mean and their ratio.

    The daily rows are unpivoted to (station, weekend, measure, value) and aggregated in
    one pass, so adding measures adds rows, not aggregates.
    """
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures or DAILY_MEASURE_COLUMNS])
    long = daily.select("station", "weekend", F.inline(figures))
    return _weekday_weekend(long, ["station", "measure"], "value", ("weekday", "weekend"))


def _network_day_aggregates():
    qualifies = F.col("pm10").isNotNull() & (F.col("pm10") != 0) & F.col("dust").isNotNull()
    ratio = F.when(qualifies, exact_ratio("dust", "pm10"))
    near = F.when(qualifies, F.try_divide("dust", "pm10"))
    return [
        F.count(F.lit(1)).cast("long").alias("stations"),
        F.count_if(F.col("pm10_over_who")).cast("long").alias("stations_over_who"),
        extreme_with_tiebreak(F.col("pm10"), F.col("station")).alias("_worst"),
        # Null if a ratio is missing because a figure is too large for it.
        F.when(F.count(ratio) == F.count(near), F.sum(ratio)).alias("_share_sum"),
        F.sum(near).alias("_share_near"),
        F.count(near).alias("_share_n"),
        *total("pm10").columns("_pm10"),
    ]


def _share_pct():
    # The per-station ratios carry 20 places; Spark rounds decimals half away from zero.
    pct = F.try_divide(F.col("_share_sum") * F.lit(100), F.col("_share_n").cast("decimal(20,0)"))
    return F.coalesce(F.round(pct, 0).cast("double"), round_value(F.try_divide(100 * F.col("_share_near"), "_share_n"), 0))


def daily_network_stats(daily: DataFrame) -> DataFrame:
    """Per day across the network: stations reporting and above the PM10 limit, peak and
    mean PM10, and the dust share of PM10 (mean of per-station ratios), unfiltered."""
    agg = daily.groupBy("day").agg(*_network_day_aggregates())
    return agg.select(
        "day", "stations", "stations_over_who",
        F.col("_worst.v").alias("max_pm10"),
        Total.of("_pm10").mean().alias("mean_pm10"),
        _share_pct().alias("dust_share_pct"),
    )


def _episode_test(min_stations: int, min_share: float):
    exact = F.col("_share_sum") > F.lit(min_share).cast("decimal(10,6)") * F.col("_share_n")
    share_above = F.coalesce(exact, F.col("_share_near") > min_share * F.col("_share_n"))
    return (F.col("stations_over_who") >= min_stations) & (F.col("_share_n") > 0) & share_above


def _episode_columns():
    return [
        "day",
        "stations_over_who",
        F.col("_worst.v").alias("max_pm10"),
        F.col("_worst.a").alias("worst_station"),
        _share_pct().alias("dust_share_pct"),
    ]


def episode_days(
    daily: DataFrame,
    min_stations: int = EPISODE_MIN_STATIONS,
    min_share: float = EPISODE_MIN_SHARE,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Days when at least ``min_stations`` stations exceed the PM10 limit and dust makes up
    more than ``min_share`` of PM10 on average over the stations with both figures; apart for
    every value of ``by``."""
    agg = daily.groupBy(*by, "day").agg(*_network_day_aggregates())
    return agg.where(_episode_test(min_stations, min_share)).select(*by, *_episode_columns())


def episode_day_status(
    daily: DataFrame,
    min_stations: int = EPISODE_MIN_STATIONS,
    min_share: float = EPISODE_MIN_SHARE,
) -> DataFrame:
    """Every day of ``daily`` with ``is_episode`` and the episode columns, for incremental upkeep."""
    agg = daily.groupBy("day").agg(*_network_day_aggregates())
    return agg.select(*_episode_columns(), F.coalesce(_episode_test(min_stations, min_share), F.lit(False)).alias("is_episode"))


def episode_calendar(episodes: DataFrame) -> DataFrame:
    """Episode days in date order: row_no, day (the days that chart shading marks)."""
    return number_rows(episodes.select("day"), [F.col("day").asc()]).select("row_no", "day")


def label_day_ranges(
    days: DataFrame, keys: list[str] | None = None, max_gap: int = EPISODE_MAX_GAP_DAYS, day: str = "day"
) -> DataFrame:
    """Every input row plus ``_range``: the number of its range within its keys.

    A day at most ``max_gap`` days after the previous day (of the same keys) continues that
    day's range; otherwise it opens a new one.  With keys the window is partitioned by
    them; without keys the input holds one row per calendar day, which the calendar
    bounds, so one sorted partition is enough.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy(day)
    gap = F.datediff(F.col(day), F.lag(day).over(w))
    opened = days.withColumn("_new", F.coalesce(gap > max_gap, F.lit(True)).cast("int"))
    return opened.withColumn("_range", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def merge_day_ranges(
    days: DataFrame, keys: list[str] | None = None, max_gap: int = EPISODE_MAX_GAP_DAYS, day: str = "day"
) -> DataFrame:
    """Merge days into inclusive ranges: keys, start_day, end_day, days (rows merged)."""
    keys = keys or []
    labelled = label_day_ranges(days.select(*keys, day), keys, max_gap, day)
    return labelled.groupBy(*keys, "_range").agg(
        F.min(day).alias("start_day"),
        F.max(day).alias("end_day"),
        F.count(F.lit(1)).cast("long").alias("days"),
    ).drop("_range")


def episode_ranges(episodes: DataFrame, max_gap: int = EPISODE_MAX_GAP_DAYS) -> DataFrame:
    """Episode days merged into inclusive date ranges (one quiet day bridged)."""
    return merge_day_ranges(episodes, max_gap=max_gap).select("start_day", "end_day")


def episode_ranges_with_peaks(episodes: DataFrame, max_gap: int = EPISODE_MAX_GAP_DAYS) -> DataFrame:
    """Each merged episode with its number of days and its peak day, value and station."""
    labelled = label_day_ranges(episodes.select("day", "max_pm10", "worst_station"), max_gap=max_gap)
    peak = F.min(F.when(F.col("max_pm10").isNotNull(), F.struct(
        (-F.col("max_pm10")).alias("k"), F.col("day").alias("d"),
        F.col("worst_station").alias("s"), F.col("max_pm10").alias("v"),
    )))
    return labelled.groupBy("_range").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("long").alias("episode_days"),
        peak.alias("_peak"),
    ).select(
        "start_day", "end_day", "episode_days",
        F.col("_peak.v").alias("peak_pm10"),
        F.col("_peak.d").alias("peak_day"),
        F.col("_peak.s").alias("peak_station"),
    )


def exceedance_runs_by_station(daily: DataFrame, max_gap: int = EPISODE_MAX_GAP_DAYS) -> DataFrame:
    """Per station, runs of days above the PM10 limit merged with the episode gap rule."""
    flagged = daily.where(F.col("pm10_over_who")).select("station", "day")
    return merge_day_ranges(flagged, keys=["station"], max_gap=max_gap).select(
        "station", "start_day", "end_day", F.col("days").alias("exceed_days")
    )


def episode_weather(episodes: DataFrame, daily: DataFrame) -> DataFrame:
    """Network weather on each episode day: mean temperature, mean peak wind, mean rain."""
    weather = daily.groupBy("day").agg(
        total("temp_c").mean().alias("temp_c"),
        total("wind_max_kmh").mean().alias("wind_max_kmh"),
        total("rain_mm").mean().alias("rain_mm"),
    )
    return episodes.select("day", "stations_over_who", "dust_share_pct").join(weather, "day", "left")


def measure_correlation(daily: DataFrame, x: str = "dust", y: str = "pm10") -> DataFrame:
    """n_pairs and the Pearson correlation of two daily measures over all station-days."""
    return daily.agg(pair_count(x, y).cast("long").alias("n_pairs"), pearson(x, y).alias("corr"))


def measure_correlation_by_station(daily: DataFrame, x: str = "dust", y: str = "pm10") -> DataFrame:
    """Per station: n_pairs and the Pearson correlation of two daily measures."""
    return daily.groupBy("station").agg(pair_count(x, y).cast("long").alias("n_pairs"), pearson(x, y).alias("corr"))


def worst_days_per_station(daily: DataFrame, k: int = 3, measure: str = "pm10") -> DataFrame:
    """Per station, its ``k`` highest days of ``measure`` (ties: earlier day first)."""
    w = Window.partitionBy("station").orderBy(F.col(measure).desc(), F.col("day").asc())
    # The window is partitioned by station: a station's days are bounded by the calendar.
    return (
        daily.where(F.col(measure).isNotNull())
        .select("station", "day", measure, F.row_number().over(w).cast("long").alias("day_rank"))
        .where(F.col("day_rank") <= k)
        .select("station", "day_rank", "day", measure)
    )


def _contrast_sql(col: str) -> tuple[str, str, str]:
    wd, we = f"NOT weekend", "weekend"
    sw, se = f"sum({sq.micros(col)}) FILTER (WHERE {wd})", f"sum({sq.micros(col)}) FILTER (WHERE {we})"
    nw, ne = f"count({col}) FILTER (WHERE {wd})", f"count({col}) FILTER (WHERE {we})"
    ratio = f"(CASE WHEN {nw} > 0 AND {ne} > 0 THEN {sq.round_quotient(f'{sw} * {ne}', f'{se} * {nw}', 2)} END)"
    return sq.mean_rounded(col, 1, wd), sq.mean_rounded(col, 1, we), ratio


_W = _contrast_sql("no2")

#: DuckDB CTEs ending in ``weekday_weekend_contrast``.
CONTRAST_CTE = f"""{DAILY_ROLLUP_CTE}, weekday_weekend_contrast AS (
    SELECT station, {_W[0]} AS no2_weekday, {_W[1]} AS no2_weekend, {_W[2]} AS ratio
    FROM daily_rollup GROUP BY station
)"""

WEEKDAY_WEEKEND_CONTRAST_SQL = f"WITH {CONTRAST_CTE}\nSELECT * FROM weekday_weekend_contrast"

WEEKDAY_WEEKEND_ALL_MEASURES_SQL = f"WITH {DAILY_ROLLUP_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT station, '{m}' AS measure, {w[0]} AS weekday, {w[1]} AS weekend, {w[2]} AS ratio FROM daily_rollup GROUP BY station"
    for m, w in ((m, _contrast_sql(m)) for m in DAILY_MEASURE_COLUMNS)
)

_E20 = "(CAST(10000000000 AS HUGEINT) * CAST(10000000000 AS HUGEINT))"
_SHARE = f"(CASE WHEN pm10 IS NOT NULL AND pm10 <> 0 AND dust IS NOT NULL THEN ({sq.micros('dust')} * {_E20}) // {sq.micros('pm10')} END)"

#: DuckDB CTEs ending in ``network_days`` (every day) and ``episode_days`` (kept days).
EPISODE_DAYS_CTE = f"""{DAILY_ROLLUP_CTE}, network_days AS (
    SELECT day, count(*) AS stations,
        count(*) FILTER (WHERE pm10_over_who) AS stations_over_who,
        max(pm10) AS max_pm10,
        first(station ORDER BY pm10 DESC, station ASC) FILTER (WHERE pm10 IS NOT NULL) AS worst_station,
        sum({_SHARE}) AS share_sum, count({_SHARE}) AS share_n,
        {sq.mean_rounded('pm10')} AS mean_pm10
    FROM daily_rollup GROUP BY day
), episode_days AS (
    SELECT day, stations_over_who, max_pm10, worst_station,
        {sq.round_quotient('100 * share_sum', f'share_n * {_E20}', 0)} AS dust_share_pct
    FROM network_days
    WHERE stations_over_who >= {EPISODE_MIN_STATIONS} AND share_n > 0
      AND share_sum * 10 > {int(EPISODE_MIN_SHARE * 10)} * {_E20} * share_n
)"""

EPISODE_DAYS_SQL = f"WITH {EPISODE_DAYS_CTE}\nSELECT * FROM episode_days"

DAILY_NETWORK_STATS_SQL = f"""WITH {EPISODE_DAYS_CTE}
SELECT day, stations, stations_over_who, max_pm10, mean_pm10,
    {sq.round_quotient('100 * share_sum', f'share_n * {_E20}', 0)} AS dust_share_pct
FROM network_days"""

_RANGE_CTE = f"""{EPISODE_DAYS_CTE}, episode_marks AS (
    SELECT *, CASE WHEN lag(day) OVER (ORDER BY day) IS NULL OR day - lag(day) OVER (ORDER BY day) > {EPISODE_MAX_GAP_DAYS}
        THEN 1 ELSE 0 END AS opens
    FROM episode_days
), episode_groups AS (
    SELECT *, sum(opens) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS grp FROM episode_marks
)"""

EPISODE_RANGES_SQL = f"""WITH {_RANGE_CTE}
SELECT min(day) AS start_day, max(day) AS end_day FROM episode_groups GROUP BY grp"""

EPISODE_RANGES_WITH_PEAKS_SQL = f"""WITH {_RANGE_CTE}
SELECT min(day) AS start_day, max(day) AS end_day, count(*) AS episode_days, max(max_pm10) AS peak_pm10,
    first(day ORDER BY max_pm10 DESC, day ASC) FILTER (WHERE max_pm10 IS NOT NULL) AS peak_day,
    first(worst_station ORDER BY max_pm10 DESC, day ASC) FILTER (WHERE max_pm10 IS NOT NULL) AS peak_station
FROM episode_groups GROUP BY grp"""

EXCEEDANCE_RUNS_BY_STATION_SQL = f"""WITH {DAILY_ROLLUP_CTE}, flagged AS (
    SELECT station, day, CASE WHEN lag(day) OVER (PARTITION BY station ORDER BY day) IS NULL
        OR day - lag(day) OVER (PARTITION BY station ORDER BY day) > {EPISODE_MAX_GAP_DAYS} THEN 1 ELSE 0 END AS opens
    FROM daily_rollup WHERE pm10_over_who
), grouped AS (
    SELECT *, sum(opens) OVER (PARTITION BY station ORDER BY day ROWS UNBOUNDED PRECEDING) AS grp FROM flagged
)
SELECT station, min(day) AS start_day, max(day) AS end_day, count(*) AS exceed_days FROM grouped GROUP BY station, grp"""

EPISODE_WEATHER_SQL = f"""WITH {EPISODE_DAYS_CTE}, weather AS (
    SELECT day, {sq.mean_rounded('temp_c')} AS temp_c, {sq.mean_rounded('wind_max_kmh')} AS wind_max_kmh,
        {sq.mean_rounded('rain_mm')} AS rain_mm
    FROM daily_rollup GROUP BY day
)
SELECT e.day, e.stations_over_who, e.dust_share_pct, w.temp_c, w.wind_max_kmh, w.rain_mm
FROM episode_days e LEFT JOIN weather w ON e.day = w.day"""

_CORR = """count(*) FILTER (WHERE dust IS NOT NULL AND pm10 IS NOT NULL) AS n_pairs,
    CASE WHEN count(*) FILTER (WHERE dust IS NOT NULL AND pm10 IS NOT NULL) >= 2
          AND var_samp(dust) FILTER (WHERE pm10 IS NOT NULL) > 0
          AND var_samp(pm10) FILTER (WHERE dust IS NOT NULL) > 0
         THEN corr(dust, pm10) END AS corr"""

MEASURE_CORRELATION_SQL = f"WITH {DAILY_ROLLUP_CTE}\nSELECT {_CORR} FROM daily_rollup"

MEASURE_CORRELATION_BY_STATION_SQL = f"WITH {DAILY_ROLLUP_CTE}\nSELECT station, {_CORR} FROM daily_rollup GROUP BY station"

WORST_THREE_DAYS_PER_STATION_SQL = f"""WITH {DAILY_ROLLUP_CTE}, ranked AS (
    SELECT station, row_number() OVER (PARTITION BY station ORDER BY pm10 DESC, day ASC) AS day_rank, day, pm10
    FROM daily_rollup WHERE pm10 IS NOT NULL
)
SELECT * FROM ranked WHERE day_rank <= 3"""
