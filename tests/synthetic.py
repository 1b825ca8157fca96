"""Made-up responses of a small station network, in the shape of the landed payloads.

Levels swing through the day and are balanced over its 24 hours, so a day's mean is the
level that the test asks for.
"""

from __future__ import annotations

import datetime as dt
import json

PAYLOAD_SCHEMA = "doc_id long, load_id long, source string, batch_id long, fetched_at timestamp_ntz, body string"
STATION_SCHEMA = "station_id long, station string, lat double, lon double, note string, batch_id long, pos int"
STATIONS = ["Alpha", "Beta", "Gamma"]


def series(first: dt.date, days: int, **day_means) -> dict:
    """An ``hourly`` block; each variable's daily mean is a number or a function of the date."""
    out = {"time": [], **{name: [] for name in day_means}}
    for date in (first + dt.timedelta(n) for n in range(days)):
        for hour in range(24):
            out["time"].append(f"{date}T{hour:02}:00")
            for name, mean in day_means.items():
                level = mean(date) if callable(mean) else mean
                out[name].append(level * (1 + (0.25 if hour % 2 else -0.25)))
    return out


def frames(spark, start: dt.date, days: int, levels: list[float], dust_share: float = 0.1, edit=None):
    """(payloads, stations) of one batch whose stations have these PM10 levels; ``edit`` may change the air items."""
    traffic = lambda date: 5.0 if date.weekday() < 5 else 3.0
    air = [{"hourly": series(start, days, pm10=x, pm2_5=0.4 * x, dust=dust_share * x, nitrogen_dioxide=traffic, ozone=64.0, european_aqi=40)} for x in levels]
    weather = [{"hourly": series(start, days, temperature_2m=20.0, wind_speed_10m=8.0, precipitation=0)} for _ in levels]
    if edit:
        edit(air)
    at = dt.datetime(2026, 1, 1, 6)
    payloads = spark.createDataFrame([(i, 1, kind, 1, at, json.dumps(items)) for i, (kind, items) in enumerate([("air", air), ("weather", weather)], 1)], PAYLOAD_SCHEMA)
    stations = spark.createDataFrame([(pos + 1, name, None, None, None, 1, pos) for pos, name in enumerate(STATIONS[: len(levels)])], STATION_SCHEMA)
    return payloads, stations
