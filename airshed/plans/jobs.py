"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed tables (``<name>.parquet`` under ``data_dir``), runs its
operators on Spark and returns the result as a DataFrame.  Jobs whose result is a
table of record publish it first, into a fresh run folder on shared storage, and
return the published rows.  Reports that read a stage once write nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import dimension as dim_ops
from airshed.operators import anomalies, backtest, history, ingest, insights, nearest, quality, repair, reports, summary, trends, unreadable
from airshed.plans.incremental import readings_upsert
from airshed.plans.run import Run
from airshed.presets import DEFAULT_FOCUS_STATION, DEFAULT_TODAY
from airshed.sources import archive, tables
from airshed.sources.storage import checkpoint_root, new_run_dir, publish, replace_table, write_json_record

# --- station dimension ----------------------------------------------------------------


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the station table; publish the dimension and quarantine the bad keys."""
    run = Run(spark, data_dir, job="station_dimension")
    publish(dim_ops.station_quarantine(run.stations), run.table("station_quarantine"))
    return run.publish(run.dimension, "station_dimension")


def station_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows whose name is null or shared, with how many rows hold it."""
    return dim_ops.station_key_violations(tables.stations(spark, data_dir))


# --- staging, daily and summaries ---------------------------------------------------------


def hourly_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staged hourly table."""
    return Run(spark, data_dir, job="hourly_staging").staged


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily table."""
    return Run(spark, data_dir, job="daily_rollup").daily


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the per-station summary."""
    return Run(spark, data_dir, job="entity_summary").summary


def enrich_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of registered stations with the station note; other names drop out."""
    run = Run(spark, data_dir, store=False)
    return summary.enrich_daily(run.daily, run.dimension)


def coverage_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last day with figures, days present and calendar days missing."""
    return summary.coverage_by_station(Run(spark, data_dir, store=False).daily)


def approx_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, with sketch estimates of distinct days and stations (one pass)."""
    return summary.approx_coverage_summary(Run(spark, data_dir, store=False).daily)


def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: mean levels and days above the PM10 limit."""
    return summary.station_monthly_summary(Run(spark, data_dir, store=False).daily)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean levels by station, hour of day and weekend flag."""
    return summary.diurnal_profile(Run(spark, data_dir, store=False).staged)


def completeness_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: share of staged hours with a PM2.5 value, and whether it reaches 90%."""
    return summary.completeness_by_station(Run(spark, data_dir, store=False).staged)


# --- insights ---------------------------------------------------------------------------------


def weekday_weekend_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the NO2 weekday/weekend contrast."""
    return Run(spark, data_dir, job="weekday_weekend_contrast").contrast


def weekday_weekend_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and weekend means and their ratio for every daily measure of every station."""
    return insights.weekday_weekend_all_measures(Run(spark, data_dir, store=False).daily)


def episode_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dust episode days."""
    return Run(spark, data_dir, job="episode_days").episodes


def episode_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dust episode days in date order, numbered."""
    return insights.episode_calendar(Run(spark, data_dir, job="episode_calendar").episodes)


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lasting daily history: current figures, and archived ones for other days."""
    run = Run(spark, data_dir, job="daily_history")
    return run.publish(trends.daily_history(run.daily, tables.read_table(spark, data_dir, "daily_archive")), "daily_history")


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each station's monthly mean PM10 against the same month a year before."""
    return trends.station_trend(daily_history(spark, data_dir))


def episode_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dust episode days merged into date ranges, one quiet day bridged."""
    return insights.episode_ranges(Run(spark, data_dir, store=False).episodes)


def episode_ranges_with_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged dust episode with its length and its peak day, value and station."""
    return insights.episode_ranges_with_peaks(Run(spark, data_dir, store=False).episodes)


def episode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network temperature, peak wind and rain on each dust-episode day."""
    run = Run(spark, data_dir, job="episode_weather")
    return insights.episode_weather(run.episodes, run.daily)


def daily_network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stations reporting and above the PM10 limit, peak and mean PM10, dust share."""
    return insights.daily_network_stats(Run(spark, data_dir, store=False).daily)


def exceedance_runs_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, runs of days above the PM10 limit merged with the episode gap rule."""
    return insights.exceedance_runs_by_station(Run(spark, data_dir, store=False).daily)


def measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily dust and PM10 over all station-days."""
    return insights.measure_correlation(Run(spark, data_dir, store=False).daily)


def measure_correlation_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the Pearson correlation of daily dust and PM10."""
    return insights.measure_correlation_by_station(Run(spark, data_dir, store=False).daily)


def worst_three_days_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest daily PM10 days of every station."""
    return insights.worst_days_per_station(Run(spark, data_dir, store=False).daily, k=3)


# --- chart datasets and headline ------------------------------------------------------------


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM10 by station then day, numbered (line-chart data)."""
    return reports.entity_timeline(Run(spark, data_dir, job="entity_timeline").daily)


def exceedance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by ascending share of days above the PM10 limit (bar-chart data)."""
    return reports.exceedance_ranking(Run(spark, data_dir, job="exceedance_ranking").summary)


def contrast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by ascending weekday NO2, weekend NO2 beside it (bar-chart data)."""
    return reports.contrast_ranking(Run(spark, data_dir, job="contrast_ranking").contrast)


def series_by_entity_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM10 ordered from the cleanest to the most polluted station (heat-map rows)."""
    run = Run(spark, data_dir, job="series_by_entity_mean")
    return reports.series_by_entity_mean(run.daily, run.summary)


def geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station coordinates and note with mean PM10 (map data)."""
    run = Run(spark, data_dir, job="geo_summary")
    return reports.geo_summary(run.dimension, run.summary)


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station against every day, null where a figure is missing (heat-map grid)."""
    return reports.dense_grid(Run(spark, data_dir, job="dense_grid").daily)


def worst_entity(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k stations with the highest PM10 exceedance share, each with its worst day."""
    return reports.worst_entity(Run(spark, data_dir, job="worst_entity").summary, k)


def station_no2_lookup(spark: SparkSession, data_dir: str, station: str = DEFAULT_FOCUS_STATION) -> DataFrame:
    """Weekday and weekend NO2 of one named station; no rows when it is absent."""
    return reports.station_lookup(Run(spark, data_dir, store=False).contrast, station)


def _headline(run: Run, focus_station: str) -> DataFrame:
    return reports.headline_summary(run.daily, run.episodes, run.summary, run.contrast, run.dimension, focus_station)


def headline_summary(spark: SparkSession, data_dir: str, focus_station: str = DEFAULT_FOCUS_STATION) -> DataFrame:
    """Publish the headline record as one JSON document and return it."""
    run = Run(spark, data_dir, job="headline_summary")
    record = run.publish(_headline(run, focus_station), "headline_summary")
    write_json_record(record, run.table("headline_summary_json"))
    return record


def chart_frames(run: Run) -> dict[str, DataFrame]:
    """The chart datasets of one refresh, by name."""
    return {
        "entity_timeline": reports.entity_timeline(run.daily),
        "exceedance_ranking": reports.exceedance_ranking(run.summary),
        "contrast_ranking": reports.contrast_ranking(run.contrast),
        "series_by_entity_mean": reports.series_by_entity_mean(run.daily, run.summary),
        "geo_summary": reports.geo_summary(run.dimension, run.summary),
        "dense_grid": reports.dense_grid(run.daily),
        "episode_ranges": insights.episode_ranges(run.episodes),
    }


def publish_charts(run: Run, folder: str) -> DataFrame:
    """Publish every chart dataset under ``folder``; return dataset, rows."""
    counts = []
    for name, frame in chart_frames(run).items():
        written = replace_table(frame, f"{folder}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every chart dataset and report the rows of each."""
    run = Run(spark, data_dir, job="publish_chart_datasets")
    return publish_charts(run, run.table("charts"))


# --- quality ----------------------------------------------------------------------------------


def check_air_coverage(spark: SparkSession, data_dir: str, expected: int | None = None) -> DataFrame:
    """Error check: distinct stations in the air readings differ from the expected count."""
    run = Run(spark, data_dir, job="check_air_coverage")
    return quality.check_station_coverage(run.air, run.expected_stations if expected is None else expected)


def check_weather_coverage(spark: SparkSession, data_dir: str, expected: int | None = None) -> DataFrame:
    """Error check: distinct stations in the weather readings differ from the expected count."""
    run = Run(spark, data_dir, job="check_weather_coverage")
    return quality.check_station_coverage(run.weather, run.expected_stations if expected is None else expected)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error check: a station and hour repeated in the staged table."""
    return quality.check_unique_key(Run(spark, data_dir, store=False).staged)


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error check: staged pollutant values outside their plausible range."""
    return quality.check_value_range(Run(spark, data_dir, store=False).staged)


def check_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: staged hours where PM2.5 exceeds PM10 by more than one unit."""
    return quality.check_column_order(Run(spark, data_dir, store=False).staged)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error check: stations with under 90% of staged hours carrying PM2.5."""
    return quality.check_completeness(Run(spark, data_dir, store=False).staged)


def check_freshness(spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Error check: the newest staged day is more than three days before ``today``."""
    return quality.check_freshness(Run(spark, data_dir, store=False).staged, today)


def check_full_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: days after the first whose PM2.5 hour count is neither 0 nor 24."""
    return quality.check_full_days(Run(spark, data_dir, job="check_full_days").daily)


def quality_report(spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Every check, run to the end: passed and offending rows per check."""
    run = Run(spark, data_dir, job="quality_report", today=today)
    return quality.standard_report(run.air, run.weather, run.staged, run.daily, run.expected_stations, today)


def quality_gate(spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Whether results may be published: blocked exactly when an error check failed."""
    run = Run(spark, data_dir, job="quality_gate", today=today)
    report = quality.standard_report(run.air, run.weather, run.staged, run.daily, run.expected_stations, today)
    return quality.quality_gate(report)


# --- load history -------------------------------------------------------------------------------


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every station, hour and variable across all loads."""
    return history.latest_readings(Run(spark, data_dir).readings, landed=True)


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once, with their loads and distinct values."""
    return history.raw_duplicate_keys(Run(spark, data_dir).readings)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings revised by later loads, with their first and final values."""
    return history.revision_report(Run(spark, data_dir).readings)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and source: rows, stations, hour window, nulls and delivery lag."""
    return history.load_audit(Run(spark, data_dir).readings)


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose station name is not in the station dimension."""
    run = Run(spark, data_dir)
    return history.orphan_station_readings(run.readings, run.dimension)


def unknown_variables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables that reach the long tables but are not pivoted."""
    return history.unknown_variables_report(Run(spark, data_dir).readings)


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the stretches of missing hours inside its air series."""
    return history.hourly_gaps(tables.air_readings(spark, data_dir))


def approx_daily_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, a sketch estimate of the stations reporting air data."""
    return history.approx_daily_station_counts(tables.air_readings(spark, data_dir))


# --- payloads ------------------------------------------------------------------------------------


def _checked_payloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    stations = tables.stations(spark, data_dir)
    checked = ingest.validate_documents(ingest.parse_documents(tables.payload_documents(spark, data_dir)), stations)
    return checked, stations


def _delivered(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The long rows of the landed payloads, stored, so that bodies are parsed once and counting rows costs nothing."""
    checked, stations = _checked_payloads(spark, data_dir)
    return replace_table(ingest.flatten_documents(checked, stations), f"{new_run_dir(spark, job)}/delivered")


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and flatten landed payloads; publish quarantine and long rows per source."""
    run = Run(spark, data_dir, job="ingest_payloads")
    checked, stations = _checked_payloads(spark, data_dir)
    # Parsed once: the quarantine and the long rows both read the persisted documents.
    checked = checked.persist()
    try:
        publish(ingest.quarantine(checked), run.table("payload_quarantine"))
        long = replace_table(ingest.flatten_documents(checked, stations), run.table("raw_readings"), ["source"])
    finally:
        checked.unpersist()
    publish(long.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("rows")), run.table("load_counts"))
    return long.select(*ingest.LONG_COLUMNS)


def payload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed document: valid or the first rule broken, items and long rows."""
    checked, _ = _checked_payloads(spark, data_dir)
    return ingest.payload_validation_report(checked)


def validate_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose item count differs from their batch's station count."""
    checked, _ = _checked_payloads(spark, data_dir)
    return ingest.validate_location_count(checked)


def validate_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable arrays whose length differs from the time array."""
    checked, stations = _checked_payloads(spark, data_dir)
    return ingest.validate_array_lengths(checked, stations)


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses delivered more than once with identical bodies."""
    return ingest.duplicate_payloads(tables.payloads(spark, data_dir))


def raw_archive(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every body by source, read the archive back and report what it holds.

    An archive that is already in ``folder`` is replaced as a whole.
    """
    folder = folder or f"{new_run_dir(spark, 'raw_archive')}/archive"
    archive.write_archive(tables.payloads(spark, data_dir), folder)
    return archive.archive_stats(archive.read_archive(spark, folder))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecast hours were from the values delivered for them once observed."""
    return trends.forecast_skill(_delivered(spark, data_dir, "forecast_skill"))


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a replay of the landed responses would add to the stored history, change in it, or lack."""
    return history.history_reconciliation(_delivered(spark, data_dir, "history_reconciliation"), Run(spark, data_dir).readings)


def unreadable_readings_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Count readings whose time or value cannot be read, and keep them with the reason.

    In strict mode any such reading raises instead.
    """
    run = Run(spark, data_dir, job="unreadable_readings_report")
    columns = ["source", "load_id", "station", "ts", "variable", F.col("value").cast("string").alias("value")]
    landed = [table.select(F.lit(f"{source}_readings").alias("table_name"), F.lit(source).alias("source"), *columns[1:]) for source, table in (("air", run.air), ("weather", run.weather))]
    checked, stations = _checked_payloads(spark, data_dir)
    delivered = ingest.delivered_readings(checked, stations).select(F.lit("payloads").alias("table_name"), *columns)
    marked = unreadable.mark_unreadable(landed[0].unionByName(landed[1]).unionByName(delivered))
    bad = replace_table(unreadable.unreadable_rows(marked), run.table("unreadable_readings"))
    if strict and (found := bad.first()):
        raise ValueError(f"load {found.load_id} of {found.table_name} has an unreadable {found.reason}: {found.ts!r}, {found.value!r}")
    return unreadable.unreadable_report(marked)


# --- neighbours and anomalies ----------------------------------------------------------------------


def weather_from_nearest_hour(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    """Staged air hours with the weather nearest in time, at most ``hours`` away."""
    return nearest.weather_from_nearest_hour(tables.air_readings(spark, data_dir), tables.weather_readings(spark, data_dir), hours)


def neighbour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM10 of every station beside an estimate from its three nearest neighbours."""
    run = Run(spark, data_dir, job="neighbour_estimates")
    return nearest.neighbour_estimates(run.daily, run.dimension)


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values that are unusual for their own station."""
    return anomalies.unusual_readings(Run(spark, data_dir, job="unusual_readings").staged)


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each station's PM10 level shifts most against the network."""
    return anomalies.level_shifts(daily_history(spark, data_dir))


def dust_pm10_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of dust with the PM10 of up to a day earlier or later, per station and delay."""
    return anomalies.measure_delays(Run(spark, data_dir, store=False).staged)


# --- repair ------------------------------------------------------------------------------------------


def orphan_readings_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both long tables with station ids, misspelt names matched; return what became of each orphan name.

    Readings that match no station, or several, are kept apart with the reason.
    """
    run = Run(spark, data_dir, job="orphan_readings_repair")
    matches = run.publish(repair.match_orphans(run.readings, run.stations), "orphan_names")
    marked = repair.with_station_id(run.readings, run.stations, matches)
    publish(marked.where("station_id IS NOT NULL").drop("reason"), run.table("readings"), ["source"])
    publish(marked.where("station_id IS NULL"), run.table("readings_quarantine"), ["source"])
    return matches


def refetch_plan(spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Request batches and days to fetch again before the data source stops serving them."""
    return repair.refetch_plan(readings_upsert(spark, data_dir), tables.stations(spark, data_dir), today)


def run_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past fetch run judged by its own responses: what it covered and which checks failed."""
    checkpoint_root(spark)
    checked, stations = _checked_payloads(spark, data_dir)
    return backtest.run_backtest(checked.checkpoint(), stations)
