"""Nearest weather and nearest stations against plain comparisons; all readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

from airshed.operators import nearest, staging

LONG = "station string, ts string, variable string, value double"


def test_weather_from_nearest_hour(spark):
    rnd, start = random.Random(4), dt.datetime(2026, 3, 1)
    at = lambda hour, minute=0: (start + dt.timedelta(hours=hour, minutes=minute)).isoformat(timespec="minutes")
    air = [(s, at(h), "pm10", float(h)) for s in "AB" for h in range(100) if rnd.random() < 0.8]
    weather = [(s, at(h, rnd.choice([0, 0, 30])), rnd.choice(["temperature_2m", "precipitation"]), rnd.choice([None, 1.0, float(h)])) for s in "ABC" for h in range(-9, 110) if rnd.random() < 0.25]
    frames = spark.createDataFrame(air, LONG).repartition(3), spark.createDataFrame(weather, LONG)
    hours = {}
    for station, ts, variable, value in weather:
        if value is not None:
            hours.setdefault((station, dt.datetime.fromisoformat(ts)), {})[variable] = value
    rows = nearest.weather_from_nearest_hour(*frames).collect()
    assert len(rows) == staging.hourly_staging(*frames).count()
    for r in rows:
        near = [(abs(ts - r.ts), ts, found) for (station, ts), found in hours.items() if station == r.station and abs(ts - r.ts) <= dt.timedelta(hours=3)]
        _, ts, found = min(near, key=lambda x: x[:2], default=(None, None, {}))
        assert (r.weather_ts, r.temp_c, r.rain_mm, r.wind_kmh) == (ts, found.get("temperature_2m"), found.get("precipitation"), None)
    assert any(r.weather_ts is None for r in rows) and any(r.weather_ts and r.weather_ts.date() != r.day for r in rows)


def km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    x = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def test_neighbour_estimates(spark):
    rnd = random.Random(9)
    town = lambda lat, lon, spread: (lat + rnd.gauss(0, spread), lon + rnd.gauss(0, spread))
    places = [town(36, 10, 0.02) for _ in range(40)] + [town(52, 13, 2) for _ in range(25)] + [(89.9, 170.0), (89.8, -10.0), (-17.0, 179.9), (-17.0, -179.9), (36.0, 10.0), (36.0, 10.0), (-60.0, -70.0)]
    stations = {f"S{i:02}": p for i, p in enumerate(places)}
    odd = [("no lat", None, 5.0), ("far", 91.0, 0.0), ("nan", float("nan"), 0.0)]
    days = [dt.date(2026, 1, d) for d in range(1, 5)]
    share = dict(zip(days, [0.9, 0.4, 0.03, 0.0]))
    daily = [(s, day, rnd.choice([None, float(rnd.randint(1, 99))]) if rnd.random() < 0.1 else float(rnd.randint(1, 99))) for day in days for s in stations if rnd.random() < share[day]]
    daily += [("far", days[3], 5.0), ("unknown", days[0], 7.0)]
    value = {(s, d): v for s, d, v in daily if v is not None and s in stations}

    dimension = spark.createDataFrame([(s, *p) for s, p in stations.items()] + odd, "station string, lat double, lon double")
    rows = nearest.neighbour_estimates(spark.createDataFrame(daily, "station string, day date, pm10 double"), dimension).collect()
    assert {(r.station, r.day) for r in rows} == {(s, d) for s in stations for d in days} and len(rows) == len(stations) * 4
    for r in rows:
        near = sorted((km(stations[r.station], p), s) for s, p in stations.items() if s != r.station and (s, r.day) in value)[:3]
        assert (r.pm10, r.neighbours) == (value.get((r.station, r.day)), len(near))
        same = [value[s, r.day] for d, s in near if d == 0]
        weight = sum(1 / d for d, _ in near if d)
        wanted = sum(same) / len(same) if same else sum(value[s, r.day] / d for d, s in near) / weight if near else None
        assert r.estimate == wanted or math.isclose(r.estimate, wanted, rel_tol=1e-6)
        assert (r.nearest_km is None) == (not near) and (not near or math.isclose(r.nearest_km, near[0][0], rel_tol=1e-6))
