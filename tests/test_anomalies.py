"""Unusual values, level shifts and delays; all readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from airshed.operators import anomalies

START = dt.datetime(2026, 3, 1)


def test_unusual_readings(spark):
    rnd = np.random.default_rng(2)
    values = {s: rnd.normal(20 * (i + 1), 3, 200).round(1) for i, s in enumerate("ABC")}
    values["A"][50], values["B"][50], values["C"][7] = 400, 0, 0
    rows = [(s, START + dt.timedelta(hours=h), float(v), None, None, 1.0) for s, column in values.items() for h, v in enumerate(column)]
    frame = spark.createDataFrame(rows, "station string, ts timestamp_ntz, pm2_5 double, pm10 double, no2 double, o3 double")
    wanted = {}
    for s, column in values.items():
        q1, q3 = np.quantile(column, [0.25, 0.75])
        for h in np.flatnonzero((column < q1 - 3 * (q3 - q1)) | (column > q3 + 3 * (q3 - q1))):
            wanted[s, START + dt.timedelta(hours=int(h))] = column[h], pytest.approx(q1 - 3 * (q3 - q1)), pytest.approx(q3 + 3 * (q3 - q1))
    got = anomalies.unusual_readings(frame).collect()
    assert {(r.station, r.ts): (r.value, r.low, r.high) for r in got} == wanted and {r.measure for r in got} == {"pm2_5"}
    assert {(r.station, r.stations_unusual) for r in got} == {("A", 2), ("B", 2), ("C", 1)}


def test_delay_is_found(spark):
    rnd = random.Random(1)
    dust = [rnd.random() if rnd.random() < 0.9 else None for _ in range(300)]
    rows = [("A", START + dt.timedelta(hours=h), dust[h], 2 * dust[h - 3] + 5 if h >= 3 and dust[h - 3] is not None else None) for h in range(300)]
    rows += [("B", START + dt.timedelta(hours=h), float(h), 1.0) for h in range(3)]
    got = {(r.station, r.delay_hours): r for r in anomalies.measure_delays(spark.createDataFrame(rows, "station string, ts timestamp_ntz, dust double, pm10 double")).collect()}
    best = max((r for r in got.values() if r.station == "A"), key=lambda r: r["corr"])
    assert best.delay_hours == 3 and best["corr"] == pytest.approx(1) and len([k for k in got if k[0] == "A"]) == 49
    assert best.pairs == sum(d is not None for d in dust[:297])
    assert {k[1]: (r.pairs, r["corr"]) for k, r in got.items() if k[0] == "B"} == {d: (3 - abs(d), None) for d in range(-2, 3)}


def test_delays_match_a_plain_count(spark):
    rnd = random.Random(5)
    some = lambda: round(rnd.uniform(1, 90), 1) if rnd.random() < 0.8 else None
    rows = [(s, START + dt.timedelta(hours=h, minutes=30 * (h % 7 == 0)), some(), some()) for s in ("A", None) for h in range(120)]
    rows += rows[:40]  # hours may repeat
    frame = spark.createDataFrame(rows, "station string, ts timestamp_ntz, dust double, pm10 double")
    delays = anomalies.measure_delays(frame)
    # One sorted pass over a station's hours for each delay costs far more than the readings themselves.
    assert "Window" not in delays._jdf.queryExecution().executedPlan().toString()
    got = {(r.station, r.delay_hours): (r.pairs, r["corr"]) for r in delays.collect()}
    wanted = {}
    for s in ("A", None):
        level = {}
        for station, ts, _, pm10 in rows:
            if station == s and pm10 is not None:
                level[ts] = max(pm10, level.get(ts, pm10))
        for d in range(-24, 25):
            pairs = [(dust, level[ts + dt.timedelta(hours=d)]) for station, ts, dust, _ in rows if station == s and dust is not None and ts + dt.timedelta(hours=d) in level]
            wanted[s, d] = len(pairs), pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])
    assert got == wanted


def test_level_shifts(spark):
    rnd = np.random.default_rng(3)
    day = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    common = rnd.normal(30, 8, 60).round(1)
    level = {"shifts": np.where(np.arange(60) < 23, 0, 12.5), "steady": np.zeros(60), "noisy": rnd.normal(0, 1, 60).round(1), "low": np.full(60, -40.3), "short": np.zeros(27)}
    rows = [(s, day[i], float(round(common[i] + v, 1))) for s, values in level.items() for i, v in enumerate(values)] + [("steady", dt.date(2027, 1, 1), None)]
    got = {r.station: r for r in anomalies.level_shifts(spark.createDataFrame(rows, "station string, day date, pm10 double")).collect()}
    assert set(got) == set(level) - {"short"}
    r = got["shifts"]
    assert (r.shift_day, r.days_before, r.days_after) == (day[23], 23, 37) and r.explained > 0.9 and r.after_avg - r.before_avg == pytest.approx(12.5, abs=0.6)

    usual = {d: np.median([v for s, x, v in rows if x == d and v is not None]) for d in day}
    offsets = np.array([v - usual[d] for s, d, v in rows if s == "noisy"])
    left = [((offsets[:k] - offsets[:k].mean()) ** 2).sum() + ((offsets[k:] - offsets[k:].mean()) ** 2).sum() for k in range(14, 47)]
    k = int(np.argmin(left)) + 14
    assert got["noisy"].shift_day == day[k] and got["noisy"].explained == pytest.approx(1 - min(left) / ((offsets - offsets.mean()) ** 2).sum())


def test_constant_offsets_explain_nothing(spark):
    rows = [(s, dt.date(2026, 1, 1) + dt.timedelta(days=i), round(i * 0.1 + x, 1)) for s, x in (("a", 0.1), ("b", 0.4), ("c", 0.3)) for i in range(30)]
    got = anomalies.level_shifts(spark.createDataFrame(rows, "station string, day date, pm10 double")).collect()
    assert {(r.station, r.explained, r.days_before) for r in got} == {(s, 0.0, 14) for s in "abc"}
