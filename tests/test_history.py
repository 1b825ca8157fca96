"""Load history, runs of days and station keys on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airshed.operators import dimension, insights, reports

READINGS = "source string, load_id long, loaded_at timestamp_ntz, station string, ts string, variable string, value double"
D = dt.date


def _at(day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def _hour(hour: int, day: int = 1) -> str:
    return f"2026-01-{day:02}T{hour:02}:00"


def _deliveries(spark):
    return spark.createDataFrame(
        [
            ("air", 1, _at(2), "A", _hour(0), "pm10", 5.0),
            ("air", 2, _at(3), "A", _hour(0), "pm10", 7.0),
            ("air", 2, _at(3), "A", _hour(0), "pm10", 6.0),  # same load: the larger value counts
            ("air", 1, _at(2), "A", _hour(1), "pm10", 9.0),
            ("air", 2, _at(3), "A", _hour(1), "pm10", None),  # a later null replaces a number
            ("air", 1, _at(2), "a", _hour(5), "pm10", 1.0),  # another station: names are compared exactly
        ],
        READINGS,
    )


def test_station_names_must_be_present_and_single(spark):
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B"), (4, None)], "station_id long, station string")
    for column, kind in {"lat": "double", "lon": "double", "note": "string", "batch_id": "long", "pos": "int"}.items():
        rows = rows.withColumn(column, F.lit(None).cast(kind))
    assert {r.station_id for r in dimension.station_key_violations(rows).collect()} == {2, 3, 4}


def _daily(spark, levels: dict[int, float], station: str = "A"):
    return spark.createDataFrame([(station, D(2026, 1, day), x, x > 45) for day, x in levels.items()], "station string, day date, pm10 double, pm10_over_who boolean")


def test_runs_above_the_limit_bridge_one_day(spark):
    daily = _daily(spark, {1: 50.0, 2: 10.0, 3: 60.0, 4: 10.0, 5: 10.0, 6: 70.0})
    runs = sorted((r.start_day, r.end_day) for r in insights.exceedance_runs_by_station(daily).collect())
    assert runs == [(D(2026, 1, 1), D(2026, 1, 3)), (D(2026, 1, 6), D(2026, 1, 6))]


def test_three_worst_days(spark):
    worst = insights.worst_days_per_station(_daily(spark, {1: 5.0, 2: 9.0, 3: 9.0, 4: 1.0, 5: 7.0}), k=3)
    assert sorted(r.day.day for r in worst.collect()) == [2, 3, 5]


def test_one_far_date_adds_one_grid_column(spark):
    far = spark.createDataFrame([("B", D(1, 1, 1), 2.0, False)], "station string, day date, pm10 double, pm10_over_who boolean")
    grid = {(r.station, r.day): r.pm10 for r in reports.dense_grid(_daily(spark, {1: 5.0}).unionByName(far)).collect()}
    assert grid == {("A", D(2026, 1, 1)): 5.0, ("A", D(1, 1, 1)): None, ("B", D(2026, 1, 1)): None, ("B", D(1, 1, 1)): 2.0}
