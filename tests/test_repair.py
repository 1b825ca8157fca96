"""Alerts, name matches and refetch plans against plain Python; all readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from airshed.sources.storage import new_run_dir
from airshed.streaming.alerts import alert_stream

STATIONS = "station_id long, station string, lat double, lon double, note string, batch_id long, pos int"
AIR = "station string, ts string, variable string, value double"


def plain_alerts(rows):
    """Alerts by the definition, station by station, with fractions."""
    levels = {}
    for station, ts, variable, value in rows:
        if variable == "pm10" and value is not None:
            at = levels.setdefault(station, {})
            ts = dt.datetime.fromisoformat(ts)
            at[ts] = max(at.get(ts, value), value)
    out, day = [], dt.timedelta(days=1)
    for station, at in levels.items():
        last = None
        for ts in sorted(at):
            near = [Fraction(str(v)) for t, v in at.items() if ts - day < t <= ts]
            mean = sum(near) / len(near)
            if mean > 45:
                if last is None or ts - last >= day:
                    out.append([station, ts, ts, 0, 0.0])
                out[-1][2:] = ts, out[-1][3] + 1, max(out[-1][4], float(mean))
                last = ts
            else:
                last = None
    return sorted((s, a, b, n, round(m, 6)) for s, a, b, n, m in out)


def test_alerts_do_not_depend_on_arrival(spark):
    rnd, start = random.Random(5), dt.datetime(2026, 2, 1)
    rows = []
    for station in "ABC":
        level = 45.0
        for hour in range(24 * 9):
            level = min(80.0, max(10.0, level + rnd.choice([-6, 0, 6])))
            if rnd.random() < (0.9 if hour % 97 < 60 else 0.02):
                rows += [(station, (start + dt.timedelta(hours=hour)).isoformat(timespec="minutes"), rnd.choice(["pm10", "pm10", "PM10"]), x) for x in (level, rnd.choice([None, level - 5]))]
    rows += [("D", f"2026-02-01T{h:02}:00", "pm10", v) for h, v in enumerate([45.0, 45.0, 45.1, 44.9, 45.0])] + [("D", "no time", "pm10", 900.0)]
    wanted = plain_alerts([r for r in rows if r[1] != "no time"])
    rnd.shuffle(rows)
    landing, out = new_run_dir(spark, "alert-landing"), new_run_dir(spark, "alerts")
    stream = lambda: spark.readStream.schema(AIR).option("maxFilesPerTrigger", 1).parquet(landing)
    for part in range(4):
        spark.createDataFrame(rows[part::4], AIR).coalesce(1).write.mode("append").parquet(landing)
        if part in (1, 3):  # stopped and taken up again
            found = alert_stream(spark, stream(), out, f"{out}/_checkpoint", compact_after=2)
    assert sorted((r.station, r.start_ts, r.end_ts, r.hours, round(r.peak_mean, 6)) for r in found.collect()) == wanted
    assert len(wanted) > 5
