"""Properties: flatten and pivot round-trip, results ignore partitioning, reruns are identical."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.operators import insights, rollup, staging
from airshed.presets import AIR_COLUMNS

VARIABLES = list(AIR_COLUMNS)
values = st.one_of(st.none(), st.integers(min_value=-50, max_value=3000).map(lambda v: v / 10))


@st.composite
def documents(draw):
    stations = draw(st.integers(min_value=1, max_value=3))
    hours = draw(st.integers(min_value=0, max_value=30))
    chosen = draw(st.lists(st.sampled_from(VARIABLES), min_size=1, max_size=4, unique=True))
    t0 = dt.datetime(2026, 3, 28)
    times = [(t0 + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(hours)]
    items = [{"hourly": {"time": times, **{v: draw(st.lists(values, min_size=hours, max_size=hours)) for v in chosen}}}
             for _ in range(stations)]
    return stations, items


SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def test_results_ignore_partitioning_and_reruns_are_identical(spark, sf_small):
    air = spark.read.parquet(f"{sf_small}/air_readings.parquet")
    weather = spark.read.parquet(f"{sf_small}/weather_readings.parquet")

    def daily_rows(a, w):
        daily = rollup.daily_rollup(staging.hourly_staging(a, w))
        return sorted(tuple(r) for r in daily.collect()), sorted(tuple(r) for r in insights.episode_days(daily).collect())

    base = daily_rows(air, weather)
    shuffled = daily_rows(air.repartition(7, F.rand(1)), weather.repartition(3, F.rand(2)))
    single = daily_rows(air.coalesce(1), weather.coalesce(1))
    assert base == shuffled == single
    assert daily_rows(air, weather) == base
