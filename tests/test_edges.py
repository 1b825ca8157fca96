"""Inputs at the edges: fill values, invalid JSON, outages, stops, and figures over long spans."""

from __future__ import annotations

import datetime as dt

import pytest
import synthetic as syn

from airshed.operators import  rollup, trends
from airshed.plans import refresh
from airshed.streaming import episodes

STAGED = "station string, ts timestamp_ntz, day date, pm2_5 double, pm10 double, no2 double, o3 double, dust double, eaqi double, temp_c double, wind_kmh double, rain_mm double"


def staged(spark, values):
    day = dt.date(2026, 1, 5)
    rows = [("A", dt.datetime(2026, 1, 5, h), day, v, 20.0, None, None, None, None, None, None, None) for h, v in enumerate(values)]
    return spark.createDataFrame(rows, STAGED)


def test_limits_are_compared_with_the_exact_mean(spark):
    assert rollup.daily_rollup(staged(spark, [15.0000004])).first().pm2_5_over_who is True
    assert rollup.daily_rollup(staged(spark, [14.0, 16.0])).first().pm2_5_over_who is False


def test_an_outage_blocks_publication_instead_of_raising(spark, tmp_path):
    _, stations = syn.frames(spark, dt.date(2026, 1, 5), 2, [10, 20, 30])
    payloads = spark.createDataFrame([(1, 1, "air", 1, dt.datetime(2026, 1, 5), "Bad gateway")], syn.PAYLOAD_SCHEMA)
    report = {r.check: r.passed for r in refresh.refresh_from_payloads(spark, payloads, stations, str(tmp_path / "work"), str(tmp_path / "out")).collect()}
    assert len(report) == 8 and not report["check_air_coverage"]
    assert not (tmp_path / "out").exists()


def test_history_keeps_days_that_left_the_window(spark):
    columns = ", ".join(f"{c} double" for c in ("pm2_5", "pm10", "no2", "o3_max", "dust", "temp_c", "wind_max_kmh", "rain_mm"))
    values = f"hours long, {columns}, pm2_5_over_who boolean, pm10_over_who boolean"
    day = lambda pm10: (24, None, pm10, *[None] * 6, None, None)
    current = spark.createDataFrame([("A", dt.date(2026, 9, 5), *day(None), True)], f"station string, day date, {values}, weekend boolean")
    at = dt.datetime(2026, 1, 1)
    old = [
        (1, at, "A", dt.date(2026, 9, 5), *day(7.0)), (1, at, "A", dt.date(2026, 8, 1), *day(30.0)), (1, at, "A", dt.date(2026, 8, 1), *day(20.0)),
        (1, at, "B", dt.date(2026, 8, 3), *day(9.0)), (2, at, "B", dt.date(2026, 8, 3), *day(None)), (1, at, "A", dt.date(2025, 8, 31), *day(10.0)),
    ]
    history = trends.daily_history(current, spark.createDataFrame(old, f"run_id long, stored_at timestamp_ntz, station string, day date, {values}"))
    assert {(r.station, str(r.day)): (r.pm10, r.weekend) for r in history.collect()} == {
        ("A", "2026-09-05"): (None, True), ("A", "2026-08-01"): (30.0, True), ("B", "2026-08-03"): (None, False), ("A", "2025-08-31"): (10.0, True)}
    assert [tuple(r) for r in trends.station_trend(history).collect()] == [("A", dt.date(2026, 8, 1), 1, 1, 30.0, 10.0, 20.0)]


def test_forecasts_are_compared_with_later_observations(spark):
    rows = [  # document, fetched, hour, value
        (1, 1, "2026-01-01T00:00", 5.0), (1, 1, "2026-01-02T00:00", 10.0), (1, 1, "2026-01-02T01:00", 20.0), (2, 2, "2026-01-02T00:00", 13.0),
        (2, 2, "2026-01-02T01:00", 16.0), (2, 2, "2026-01-03T00:00", 1.0), (3, 3, "2026-01-02T01:00", None), (3, 3, "2026-01-04T00:00", None),
    ]
    table = spark.createDataFrame([(d, "air", "A", "pm10", dt.datetime(2026, 1, at), ts, v) for d, at, ts, v in rows], "doc_id long, source string, station string, variable string, fetched_at timestamp_ntz, ts string, value double")
    skill = trends.forecast_skill(table)
    assert "REPARTITION_BY_COL" in skill._jdf.queryExecution().executedPlan().toString()  # plain rows, dealt by station and day
    r = skill.first()
    assert (r.hours, r.mean_forecast, r.mean_observed, r.bias, r.mae) == (2, 15.0, 14.5, 0.5, 3.5) and abs(r.rmse**2 - 12.5) < 1e-9
