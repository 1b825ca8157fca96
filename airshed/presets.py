"""Air-quality defaults: raw variable names, wide column names, guideline limits, check bounds.

Every operator takes these as parameters; this module only holds the values used by
the standard air-quality network.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Raw air variables in pivot order, each with its column in the hourly table.
AIR_COLUMNS: dict[str, str] = {
    "pm2_5": "pm2_5",
    "pm10": "pm10",
    "nitrogen_dioxide": "no2",
    "ozone": "o3",
    "dust": "dust",
    "european_aqi": "eaqi",
}

# Raw weather variables in pivot order, each with its column in the hourly table.
WEATHER_COLUMNS: dict[str, str] = {
    "temperature_2m": "temp_c",
    "wind_speed_10m": "wind_kmh",
    "precipitation": "rain_mm",
}

# Daily figures: output column, hourly column, statistic.  eaqi is not rolled up.
DAILY_MEASURES: list[tuple[str, str, str]] = [
    ("pm2_5", "pm2_5", "mean"),
    ("pm10", "pm10", "mean"),
    ("no2", "no2", "mean"),
    ("o3_max", "o3", "max"),
    ("dust", "dust", "mean"),
    ("temp_c", "temp_c", "mean"),
    ("wind_max_kmh", "wind_kmh", "max"),
    ("rain_mm", "rain_mm", "sum"),
]

# WHO 2021 guideline limits for 24-hour means, in ug/m3: flag column, hourly column, limit.
DAILY_LIMITS: list[tuple[str, str, float]] = [
    ("pm2_5_over_who", "pm2_5", 15.0),
    ("pm10_over_who", "pm10", 45.0),
]

# Plausible range of staged pollutant values: column -> (lowest, highest); None = unbounded.
VALUE_BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "pm2_5": (0.0, 2000.0),
    "pm10": (0.0, 2000.0),
    "no2": (0.0, None),
    "o3": (0.0, None),
}

# Dust episode thresholds: stations above the PM10 limit, and dust share of PM10.
EPISODE_MIN_STATIONS = 3
EPISODE_MIN_SHARE = 0.3
# Two flagged days at most this many days apart belong to one range (one quiet day bridged).
EPISODE_MAX_GAP_DAYS = 2

# Quality checks.
COMPLETENESS_MIN_SHARE = 0.9
FRESHNESS_MAX_AGE_DAYS = 3
FULL_DAY_HOURS = 24
ORDER_TOLERANCE = 1.0

# Run date of the standard archive and the station featured in the headline.
DEFAULT_TODAY = date(2026, 12, 2)
DEFAULT_FOCUS_STATION = "Qalvoran Central"


@dataclass(frozen=True)
class Network:
    """Parameters of one monitoring network; the defaults describe the air-quality feed."""

    air_columns: dict[str, str] = field(default_factory=lambda: dict(AIR_COLUMNS))
    weather_columns: dict[str, str] = field(default_factory=lambda: dict(WEATHER_COLUMNS))
    daily_measures: list[tuple[str, str, str]] = field(default_factory=lambda: list(DAILY_MEASURES))
    daily_limits: list[tuple[str, str, float]] = field(default_factory=lambda: list(DAILY_LIMITS))
    value_bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=lambda: dict(VALUE_BOUNDS))


DEFAULT_NETWORK = Network()
